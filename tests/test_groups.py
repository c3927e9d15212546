"""Cluster quality against all pairs, and newcomer predictions against the film mean."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from reelkit.operators.clusters import with_silhouettes
from reelkit.plans.ratings import RATINGS_UPSERT_SQL


def silhouettes(x, cluster):
    """Mean squared distances from every row to every other row."""
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = []
    for i, own in enumerate(cluster):
        mean = {c: d[i, (cluster == c) & (np.arange(len(x)) != i)] for c in set(cluster.tolist())}
        others = [m.mean() for c, m in mean.items() if c != own]
        if not len(mean[own]) or not others or mean[own].mean() == min(others):
            out.append(0.0)
        else:
            a, b = mean[own].mean(), min(others)
            out.append((b - a) / max(a, b))
    return out


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    for cluster in (rng.integers(0, 4, 60) * 3, np.zeros(60, int), np.where(np.arange(60) == 7, 1, 0)):
        rows = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, cluster))], "i int, vec array<double>, cluster int")
        found = [r.silhouette for r in sorted(with_silhouettes(rows).collect())]
        assert np.allclose(found, silhouettes(x, cluster), atol=1e-9)

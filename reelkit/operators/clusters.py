"""How well rows sit in their clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def with_silhouettes(rows: DataFrame, vec: str = "vec", cluster: str = "cluster") -> DataFrame:
    """``rows`` with each row's ``silhouette`` under squared Euclidean distance.

    (b - a) / max(a, b), where a is the mean distance to the other rows of the
    row's own cluster and b the smallest mean distance to another cluster; 0
    for a row alone in its cluster, for a single cluster, and where a = b.
    Mean squared distances follow from each cluster's size, sum and sum of
    squares, so no pair of rows is ever compared.
    """
    square = F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x)
    totals = rows.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"), F.sum(square).alias("squares"), Summarizer.sum(array_to_vector(vec)).alias("sum")
    )
    totals = totals.select(cluster, "n", "squares", vector_to_array("sum").alias("sum")).orderBy(cluster).toPandas()
    if not len(totals):
        return rows.withColumn("silhouette", F.lit(None).cast("double"))
    names, n, squares = (totals[c].to_numpy() for c in (cluster, "n", "squares"))
    sums = np.vstack(totals["sum"].to_numpy())

    @pandas_udf(DoubleType())
    def silhouette(vectors: pd.Series, own: pd.Series) -> pd.Series:
        x = np.vstack(vectors.to_numpy()).astype(float)
        at, row = np.searchsorted(names, own.to_numpy()), np.arange(len(x))
        distances = np.maximum(n * (x * x).sum(1)[:, None] + squares - 2 * x @ sums.T, 0.0)
        a = distances[row, at] / np.maximum(n[at] - 1, 1)
        distances = distances / n
        distances[row, at] = np.inf
        b = distances.min(axis=1)
        lone = (n[at] == 1) | np.isinf(b) | (a == b)
        return pd.Series(np.where(lone, 0.0, (np.where(lone, 0.0, b) - a) / np.where(lone, 1.0, np.maximum(a, b))))

    return rows.withColumn("silhouette", silhouette(vec, cluster))

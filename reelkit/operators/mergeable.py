"""Aggregates with a state of their own that is merged from task to task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# State rows a task holds before it passes them on.
HELD_ROWS = 500_000


def merged_states(rows: DataFrame, key: str, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Fold ``rows`` into one state per ``key``, first in every task and then across tasks.

    A state is one or more rows of the same columns as ``rows``.  ``merge``
    combines the states of many keys at once; it must give the same result
    however the rows were merged before.  Only merged states are shuffled, and
    a key's states are merged as they stream in, so no group is ever held
    whole.
    """

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(merge(batch))
            if sum(map(len, held)) > HELD_ROWS:
                state = merge(pd.concat(held))
                held = [state]
                if len(state) > HELD_ROWS // 2:
                    yield held.pop()
        if held:
            yield merge(pd.concat(held))

    def final(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key = None
        for batch in batches:
            if not len(batch):
                continue
            state = merge(batch if open_key is None else pd.concat([open_key, batch]))
            last = state[key] == batch[key].iloc[-1]
            open_key = state[last]
            yield state[~last]
        if open_key is not None:
            yield open_key

    states = rows.mapInPandas(partial, rows.schema)
    return states.repartition(key).sortWithinPartitions(key).mapInPandas(final, rows.schema)

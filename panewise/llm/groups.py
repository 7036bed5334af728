"""Groups of a sorted Arrow stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(df: DataFrame, keys: list[str], of_group, schema: str, least: int = 2) -> DataFrame:
    """Apply ``of_group`` (Arrow table to record batch) to the rows of each
    combination of the ``keys``, which are non-null integers.

    Meant for very many small groups: they stream through a task in sorted
    order, which costs far less for each than a grouped map.  Groups of fewer
    than ``least`` rows are passed over.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the group that may go on in the next batch
        last = None
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
            cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if held and (values[:, a] != last).any():
                    if sum(map(len, held)) >= least:
                        yield of_group(pa.Table.from_batches(held))
                    held = []
                last = values[:, a]
                held.append(batch.slice(a, b - a))
        if sum(map(len, held)) >= least:
            yield of_group(pa.Table.from_batches(held))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)

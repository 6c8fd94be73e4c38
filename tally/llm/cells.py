"""Fixed-size counts over hashed values, summed across tasks.

A table of ``2**bits`` counters holds how often hashed values fell into each
cell. It never undercounts a value, its size doesn't depend on the data, and
tables from different tasks add up, so it can be broadcast at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters that travel as one row, and the branches of the first merging step.
BLOCK, BRANCHES = 1 << 15, 16


def place(values: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each unsigned 64-bit value."""
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def count_cells(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """Counters over the hashed values that ``values`` draws from each batch of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.uint32)
        branch = 0
        for batch in batches:
            found = values(batch)
            branch += len(found)
            cells += np.bincount(place(found, bits), minlength=1 << bits).astype(np.uint32)
        if branch:
            blocks = [(k, cells[k : k + BLOCK]) for k in range(0, 1 << bits, BLOCK)]
            blocks = [(k, b) for k, b in blocks if b.any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in blocks], pa.int64()), pa.array([branch % BRANCHES] * len(blocks), pa.int32()),
                 pa.array([b.tobytes() for _, b in blocks], pa.binary())],
                names=["block", "branch", "counts"],
            )

    def add(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, first = np.zeros(BLOCK, np.uint32), None
        for group in groups:
            for row in group.itertuples():
                part = np.frombuffer(row.counts, np.uint32)
                total[: len(part)] += part
                first = row if first is None else first
        yield pd.DataFrame([(first.block, 0, total.tobytes())], columns=["block", "branch", "counts"])

    schema = "block long, branch int, counts binary"
    merged = rows.mapInArrow(count, schema).groupBy("block", "branch").applyInPandas(add, schema)
    merged = merged.groupBy("block").applyInPandas(add, schema)
    cells = np.zeros(max(1 << bits, BLOCK), np.uint32)
    for row in merged.select("block", "counts").collect():
        cells[row.block : row.block + BLOCK] = np.frombuffer(row.counts, np.uint32)
    return cells[: 1 << bits]

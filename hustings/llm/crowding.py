"""Fixed-memory hot key detection for handling data skew.

Hashed keys are counted across the full dataset in a fixed number of cells (hash buckets), and the
cells with the highest counts are flagged as hot. A key outside them accounts for at most
1 / `MAX_HOT_CELLS` of all occurrences. Operators use this only to choose an execution strategy,
so it never affects their results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal

NUM_CELLS = 1 << 16
MAX_HOT_CELLS = NUM_CELLS // 32


def key_to_cell(key: Column) -> Column:
    """Map a hashed key to its cell index."""
    return key.bitwiseAND(NUM_CELLS - 1)


def keys_to_cells(keys: np.ndarray) -> np.ndarray:
    """Map an array of hashed keys to cell indices; the NumPy equivalent of `key_to_cell`."""
    return keys.view(np.int64) & (NUM_CELLS - 1)


def find_hot_cells(counts: DataFrame) -> np.ndarray:
    """Return a boolean mask of the hot cells, given rows of `cell` and count `n`."""
    totals = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    top_cells = totals.orderBy(F.desc("n"), "cell").limit(MAX_HOT_CELLS).collect()
    return np.isin(np.arange(NUM_CELLS), [row.cell for row in top_cells])


def is_in_hot_cell(key: Column, hot_mask: np.ndarray) -> Column:
    """Check whether a hashed key falls in a hot cell."""
    bitmap = nested_literal(
        np.packbits(hot_mask, bitorder="little").view("<i8").tolist(), "array<bigint>"
    )
    cell = key_to_cell(key).cast("int")
    return F.bit_get(bitmap[F.shiftright(cell, 6)], cell % 64) == 1

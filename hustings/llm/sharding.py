"""Balance shards by byte, word and row count using vector bin packing.

Documents are grouped by text. Each heavy group is its own packing item, while the remaining groups
are hashed into buckets, so the item count depends on the shard count rather than the data size.
Items are packed largest first, using the dot-product heuristic (Panigrahy, Talwar, Uyeda and
Wieder, 2011).
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.tasks import to_utf8_bytes
from hustings.llm.words import word_count
from hustings.workspace import StagingSlot

ID_BYTES = 8
_LOAD_COLUMNS = ("bytes", "words", "rows")


def stored_size(text: Column | str) -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its id."""
    return F.octet_length(to_utf8_bytes(text)).cast("long") + ID_BYTES


def pack_bins(loads: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a bin index for each row of `loads`.

    Each bin's capacity is an equal share of each column's total. Among the bins with enough
    capacity in the first column, an item is assigned to the one that maximises its dot product
    with the residual capacity. If none fits, the bin with the most capacity left in that column
    is used.
    """
    demands = loads * n_bins / np.maximum(loads.sum(axis=0), 1)
    residual = np.ones((n_bins, loads.shape[1]))
    bins = np.zeros(len(loads), np.int32)
    for item in np.argsort(-demands.sum(axis=1), kind="stable"):
        fits = residual[:, 0] >= demands[item, 0]
        scores = (
            np.where(fits, residual @ demands[item], -np.inf)
            if fits.any()
            else residual[:, 0]
        )
        bins[item] = np.argmax(scores)
        residual[bins[item]] -= demands[item]
    return bins


def _assign_lots_to_shards(lot_loads: pa.Table, n_shards: int) -> pa.Table:
    """Assign a `shard` and starting offset (`first_slot`) to each lot.

    A group's lots are packed separately only if the group is larger than one shard.
    """
    pdf = lot_loads.to_pandas().sort_values(["item", "lot"], ignore_index=True)
    is_oversized = (
        pdf.groupby("item")["bytes"].transform("sum") * n_shards > pdf["bytes"].sum()
    )
    items = pdf.groupby([pdf["item"], pdf["lot"].where(is_oversized, 0)])
    pdf["shard"] = pack_bins(
        items[list(_LOAD_COLUMNS)].sum().to_numpy(float), n_shards
    )[items.ngroup()]
    pdf["first_slot"] = pdf.groupby("shard")["rows"].cumsum() - pdf["rows"]
    return pa.Table.from_pandas(
        pdf[["item", "lot", "shard", "first_slot"]], preserve_index=False
    )


def _add_lot_columns(
    df: DataFrame, heavy_groups: DataFrame, n_buckets: int, prefix: str = ""
) -> DataFrame:
    """Add the packing key (`item`) and salt (`lot`) to a DataFrame with a `group` column.

    All three column names are prefixed with `prefix`.
    """
    group = F.col(f"{prefix}group")
    n_lots = F.col(f"{prefix}n_lots")
    # The square root spreads bucket sizes from zero to twice the mean, so that small buckets can
    # fill leftover shard capacity.
    bucket = F.floor(F.sqrt(F.pmod(group, F.lit(1 << 52)) / (1 << 52)) * n_buckets)
    heavy_groups = F.broadcast(heavy_groups.toDF(f"{prefix}group", f"{prefix}n_lots"))
    return df.join(heavy_groups, f"{prefix}group", "left").withColumns(
        {
            f"{prefix}item": F.when(n_lots.isNull(), bucket).otherwise(group),
            f"{prefix}lot": F.pmod(F.xxhash64("doc_id"), F.coalesce(n_lots, F.lit(1))),
        }
    )


def _plan_shards(
    documents: DataFrame, n_shards: int, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the heavy groups and the lot-to-shard assignments.

    These have at most `3 * n_buckets` and `7 * n_buckets` rows respectively.
    """
    spark = documents.sparkSession
    sum_exprs = [F.sum(name).alias(name) for name in _LOAD_COLUMNS]
    with StagingSlot(spark) as slot:
        load_exprs = (
            F.xxhash64("text"),
            stored_size("text"),
            word_count("text"),
            F.lit(1),
        )
        loads = slot.stage(
            documents.select("doc_id", *load_exprs).toDF(
                "doc_id", "group", *_LOAD_COLUMNS
            )
        )
        totals = loads.agg(*sum_exprs).first()
        weight = (
            F.greatest(*(F.col(name) / (totals[name] or 1) for name in _LOAD_COLUMNS))
            * n_buckets
        )
        heavy_groups = (
            loads.groupBy("group")
            .agg(*sum_exprs)
            .where(weight > 1)
            .select("group", F.ceil(weight))
        )
        heavy_groups = spark.createDataFrame(
            heavy_groups.toDF("group", "n_lots").toArrow()
        )
        lot_loads = (
            _add_lot_columns(loads, heavy_groups, n_buckets)
            .groupBy("item", "lot")
            .agg(*sum_exprs)
            .toArrow()
        )
    return heavy_groups, spark.createDataFrame(
        _assign_lots_to_shards(lot_loads, n_shards)
    )


def assign_shards(
    documents: DataFrame, n_shards: int, buckets_per_shard: int = 256
) -> DataFrame:
    """Add `shard` and `slot` columns to `documents` (`doc_id`, `text`).

    `slot` is a contiguous, zero-based row index within each shard. Shards are balanced primarily
    by bytes, then by word and row count. Identical texts are co-located unless their combined size
    exceeds one shard, in which case they are distributed by id.

    Null texts form one group and empty texts another. A single text is never split, even if it is
    larger than a shard. Duplicate rows and rows with a null id each get their own slot, ties are
    broken by lowest shard number, and empty input returns no rows. Other columns are preserved,
    but existing `shard` or `slot` columns are overwritten.
    """
    n_buckets = n_shards * buckets_per_shard
    heavy_groups, shard_plan = _plan_shards(documents, n_shards, n_buckets)

    prefix = f"_{uuid.uuid4().hex[:8]}_"
    lot_keys = [f"{prefix}item", f"{prefix}lot"]
    keyed = _add_lot_columns(
        documents.withColumn(f"{prefix}group", F.xxhash64("text")),
        heavy_groups,
        n_buckets,
        prefix,
    )
    assigned = keyed.join(
        F.broadcast(shard_plan.toDF(*(prefix + name for name in shard_plan.columns))),
        lot_keys,
    )
    rank = F.row_number().over(
        Window.partitionBy(lot_keys).orderBy(f"{prefix}group", "doc_id")
    )
    assigned = assigned.withColumns(
        {
            "shard": F.col(f"{prefix}shard"),
            "slot": F.col(f"{prefix}first_slot") + rank - 1,
        }
    )
    return assigned.drop(
        *(name for name in assigned.columns if name.startswith(prefix))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`.

    Reading a shard's files in filename order returns its rows sorted by `slot`.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with equal word counts. The van der Corput sequence, mapped through the sources'
cumulative weights, determines which source fills each slot of the mix. This keeps every contiguous
range of slots close to the target proportions, as well as the mix as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal
from hustings.llm.words import word_count
from hustings.workspace import stage

# Each source's shuffled order is computed in buckets of about this many documents.
DOCUMENTS_PER_BUCKET = 50_000
MIN_BUCKETS = 1024


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code-point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return nested_literal(list(weights), "array<double>")[source_index % len(weights)]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to `default_weight`."""
    weight = F.try_element_at(
        nested_literal(weights, "map<string, double>"), F.col("source")
    )
    return F.coalesce(weight, F.lit(default_weight))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _exclusive_prefix_sum(value: Column | str, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add `target` to a table with one row of `source`, `source_size` and `weight` per source.

    The budget is allocated by water-filling: sources reach their caps in order of cap-to-weight
    ratio. Assuming all preceding sources are capped, the remaining budget gives each source a
    candidate level in words per unit weight. The final level is the maximum of these.
    """
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    cap_ratio_asc = Window.orderBy(F.try_divide(cap, weight), "source")
    cap_ratio_desc = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    remaining_budget = F.sum("source_size").over(
        all_rows
    ) * share - _exclusive_prefix_sum(cap, cap_ratio_asc)
    level = F.try_divide(remaining_budget, F.sum(weight).over(cap_ratio_desc))
    target = F.least(cap.cast("double"), weight * F.max("level").over(all_rows))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _van_der_corput_rank(point: Column, bound: Column, n_bits: int) -> Column:
    """Count the points below `bound` that precede `point` in the van der Corput sequence.

    The preceding points form one arithmetic progression per set bit of `point`, so they can be
    counted without sorting any source's slots.
    """

    def count_progression_terms(bit: int) -> Column:
        first_term = point.bitwiseAND((1 << bit) - 1)
        n_terms = F.shiftright(bound - first_term + ((2 << bit) - 1), bit + 1)
        return F.bit_get(point, F.lit(bit)) * n_terms

    return sum(map(count_progression_terms, range(n_bits)), F.lit(0).cast("long"))


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Assign each consecutive `slot` a `source_no` and a `block`, its rank within that source.

    `sources` gives the number of `blocks` per `source_no`, and each source gets exactly that many
    slots. Sequence points are scaled to integers, and those beyond the last source are skipped.
    """
    n_sources, n_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    n_bits = max(n_slots - 1, 0).bit_length()
    reversed_bits = (
        F.bit_get("id", F.lit(b)).cast("long") * (1 << n_bits - 1 - b)
        for b in range(n_bits)
    )
    points = sources.sparkSession.range(1 << n_bits)
    points = points.select(sum(reversed_bits, F.lit(0).cast("long")).alias("point"))

    # Binning into as many cells as there are sources turns the interval lookup into an equi-join.
    cell_width = max(1, n_slots // max(n_sources, 1))
    point = F.col("point")
    low = F.col("low")
    high = F.col("low") + F.col("blocks")
    intervals = (
        sources.filter("blocks > 0")
        .select("source_no", "blocks")
        .withColumn("low", _exclusive_prefix_sum("blocks", Window.orderBy("source_no")))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _integer_divide(low, cell_width),
                    _integer_divide(high - 1, cell_width),
                )
            ),
        )
    )
    in_interval = (
        (_integer_divide(point, cell_width) == F.col("cell"))
        & (low <= point)
        & (point < high)
    )
    return points.join(stage(intervals), in_interval).select(
        _van_der_corput_rank(point, F.lit(n_slots), n_bits).alias("slot"),
        "source_no",
        (
            _van_der_corput_rank(point, high, n_bits)
            - _van_der_corput_rank(point, low, n_bits)
        ).alias("block"),
    )


def _shuffled_stream(documents: DataFrame, seed: int) -> DataFrame:
    """Return a row per document and `epoch`, with its word offset `start` in the source's stream."""
    epochs = F.sequence(
        F.lit(0), _integer_divide(F.col("quota") - 1, F.col("source_size")).cast("int")
    )
    n_buckets = F.greatest(
        _integer_divide(F.col("n_documents"), DOCUMENTS_PER_BUCKET), F.lit(MIN_BUCKETS)
    )
    document_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn("lane", F.pmod("draw", n_buckets))
        .select("source_no", "epoch", "lane", "draw", "doc_id", "size", "quota")
    )
    bucket_keys = ["source_no", "epoch", "lane"]
    bucket_start = _exclusive_prefix_sum(
        "words", Window.partitionBy("source_no").orderBy("epoch", "lane")
    )
    buckets = document_epochs.groupBy(bucket_keys).agg(F.sum("size").alias("words"))
    buckets = buckets.select(*bucket_keys, bucket_start.alias("lane_start"))
    offset_in_bucket = _exclusive_prefix_sum(
        "size", Window.partitionBy(bucket_keys).orderBy("draw", "doc_id", "size")
    )
    return document_epochs.join(buckets, bucket_keys).withColumn(
        "start", F.col("lane_start") + offset_in_bucket
    )


def _split_into_blocks(stream: DataFrame, block_words: int) -> DataFrame:
    """Split documents into chunks at `block` boundaries, truncating each source at its quota."""
    start, block = F.col("start"), F.col("block")
    end = F.least(start + F.col("size"), F.col("quota"))
    chunk_start = F.greatest(start, block * block_words)
    chunk_end = F.least(end, (block + 1) * block_words)
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    return (
        stream.filter(start < F.col("quota"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": chunk_start % block_words,
                "first_word": chunk_start - start,
                "n_words": chunk_end - chunk_start,
            }
        )
    )


@dataclass(frozen=True)
class Mix:
    """A data mix and the documents it was sampled from.

    Each row of `pieces` describes one chunk: `n_words` words of `doc_id` starting at `first_word`,
    placed at `offset` in block number `slot`, for one `epoch` of its `source`. `size` is the
    document's total word count.
    """

    pieces: DataFrame
    documents: DataFrame

    def usage(self) -> DataFrame:
        """Return words `taken` per `doc_id`, with `size`, `source_size`, `target` and `source`."""
        # A struct join key makes the comparison null-safe for a null source.
        document_key = F.struct("doc_id", "source", "size").alias("document")
        sampled_counts = self.pieces.groupBy(document_key).agg(
            F.sum("n_words").alias("taken")
        )
        document_usage = self.documents.select("*", document_key).join(
            sampled_counts, "document", "left"
        )
        document_usage = document_usage.fillna(0, "taken")
        return document_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Build a mix of `documents` (`doc_id`, `source`, `text`) with `share` times their word count.

    `weight` is an expression over `source` and `source_size`. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed by weight. Each source contributes
    exactly its rounded target, so its last document and block may be truncated.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows are deduplicated on id, source and size, rows
    with a null id are dropped, other columns are ignored, and empty input produces an empty mix.
    The order depends only on `seed` and the ids. One row per source must fit in a single task.
    """
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    sizes = stage(sizes.dropna(subset="doc_id").distinct())
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = stage(
        compute_source_targets(sources.withColumn("weight", weight), share, max_epochs)
        .withColumn("source_no", F.row_number().over(Window.orderBy("source")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", _integer_divide(F.col("quota") + (block_words - 1), block_words)
        )
    )
    renamed_sources = sources.withColumnRenamed("source", "name")
    document_stats = sizes.join(
        renamed_sources, F.col("source").eqNullSafe(F.col("name"))
    )
    chunks = (
        _split_into_blocks(_shuffled_stream(document_stats, seed), block_words)
        .join(build_source_schedule(sources), ["source_no", "block"])
        .join(sources.select("source_no", "source"), "source_no")
        .select(
            "slot",
            "offset",
            "source",
            "epoch",
            "doc_id",
            "size",
            "first_word",
            "n_words",
        )
    )
    return Mix(chunks, document_stats)


def resample_by_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Emit each full row of `documents` once for every time the mix samples at least half of it.

    Rows that share an id get the same repeat count, based on the sampled fraction of their
    combined words.
    """
    n_repeats = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("readings")
    sampled_ids = mix.usage().filter("size > 0").groupBy("doc_id").agg(n_repeats)
    sampled_ids = sampled_ids.select(
        F.explode(F.array_repeat("doc_id", F.col("readings"))).alias("doc_id")
    )
    return documents.join(stage(sampled_ids), "doc_id").to(documents.schema)

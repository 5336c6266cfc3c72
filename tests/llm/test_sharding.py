"""Tests for shard balancing, group co-location and slot assignment."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq

from hustings.llm.jobs import shard_manifest
from hustings.llm.sharding import assign_shards, pack_bins, write_shards
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    stored,
    words_of,
)


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def compute_skew_ratio(pdf, load_col):
    totals = pdf.groupby("shard")[load_col].sum()
    return totals.max() / totals.min()


def test_sample_shards_are_balanced_by_bytes_words_and_rows(spark, large_sample_data):
    texts = dict(stored(large_sample_data, "documents", "doc_id", "text"))
    manifest = shard_manifest(spark, large_sample_data).toArrow()
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()
    ]
    assert_rows(manifest.select(["doc_id", "size", "text_crc32"]), expected)

    pdf = manifest.to_pandas().assign(rows=1, text=lambda df: df["doc_id"].map(texts))
    pdf["words"] = pdf["text"].map(words_of).map(len)
    assert sorted(set(pdf["shard"])) == list(range(24))
    assert pdf.groupby("text")["shard"].nunique().max() == 1
    assert_contiguous_slots(pdf)
    assert compute_skew_ratio(pdf, "size") < 1.005
    assert compute_skew_ratio(pdf, "words") < 1.1
    assert compute_skew_ratio(pdf, "rows") < 1.3


def test_oversized_group_is_split_across_shards(spark, as_if_large):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(2000)] + [
        "hot " * 30
    ] * 1000
    pdf = assign_shards(documents(spark, list(enumerate(texts))), 8).toPandas()
    assert compute_skew_ratio(pdf.assign(size=pdf["text"].str.len() + 8), "size") < 1.01
    assert_contiguous_slots(pdf)


def test_edge_case_rows_keep_columns_and_are_written_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        (3, "one"),
        (None, "no id"),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, 3)
    assert_rows(
        sharded_df.drop("shard", "slot"), collect_sorted_rows(docs_df.drop("slot"))
    )
    assert_rows(
        assign_shards(docs_df.repartition(2), 3), collect_sorted_rows(sharded_df)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        parts = map(pq.read_table, sorted(shard_dir.glob("part-*")))
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_dot_product_bin_packing_pairs_complementary_items():
    few_rows = [10.0, 10.0, 1.0]
    many_rows = [10.0, 10.0, 9.0]
    loads = np.array([few_rows, many_rows, few_rows, many_rows])
    assert loads[pack_bins(loads, 2) == 0].sum(axis=0).tolist() == [20, 20, 10]


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0

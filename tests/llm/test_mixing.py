"""Tests for source mixing targets and scheduling against pure-Python reference implementations."""

import random
from bisect import bisect
from collections import Counter
from itertools import accumulate, cycle

import pytest

from hustings.llm.jobs import source_mix
from hustings.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    resample_by_mix,
    build_source_schedule,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, runs_python, stored, table, words_of

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def compute_capped_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle((5, 2, 1)))), {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        targets |= {name: 3 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_usage_matches_targets(usage, rows):
    sizes, sampled_word_counts = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    targets = compute_capped_targets(sizes)
    expected = [
        (i, len(words_of(t)), sizes[s], float(targets[s]), s) for i, s, t in rows
    ]
    assert_rows(usage.drop_columns("taken"), expected)
    for row in usage.to_pylist():
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_word_counts[row["source"]] += row["taken"]
    assert sampled_word_counts == pytest.approx(targets, abs=0.501)


def test_sample_documents(spark, sample_data):
    usage_df = source_mix(spark, sample_data)
    assert not runs_python(usage_df)
    assert_usage_matches_targets(
        usage_df.toArrow(), stored(sample_data, "documents", "doc_id", "source", "text")
    )


def test_edge_case_rows_are_mixed_into_deterministic_blocks(spark, as_if_large):
    rng = random.Random(3)
    sources = ["hot"] * 200 + ["Z", "", "é", "\U0001f600", "～", None] * 8 + ["tiny"]
    rows = [(source, "w " * rng.randrange(60)) for source in sources]
    rows += [
        ("hot", "long " * 5000),
        ("silent", ""),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = table(spark, [*rows, *rows[:5], (None, "hot", "no id")], DOCUMENT_SCHEMA)

    mix = mix_sources(docs_df, cyclic_weights((5, 2, 1)), block_words=64)
    assert_usage_matches_targets(mix.usage().toArrow(), rows)

    pieces = sorted(collect_sorted_rows(mix.pieces), key=lambda piece: piece[:2])
    words_per_slot, source_by_slot = Counter(), {}
    for slot, offset, source, *_, n_words in pieces:
        assert (
            offset == words_per_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_per_slot[slot] += n_words
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    last_slots = set({source: slot for slot, source in source_by_slot.items()}.values())
    assert all(
        n_words == 64 or slot in last_slots for slot, n_words in words_per_slot.items()
    )

    repartitioned_mix = mix_sources(
        docs_df.repartition(2), cyclic_weights((5, 2, 1)), block_words=64
    )
    assert_rows(repartitioned_mix.pieces, pieces)


def test_unweighted_sources_are_not_sampled(spark):
    docs_df = table(
        spark, [(1, "a", "x y"), (2, "b", "x y"), (3, None, "x y")], DOCUMENT_SCHEMA
    )
    usage_df = mix_sources(docs_df, named_weights({"a": 1}), max_epochs=2).usage()
    assert_rows(usage_df.select("doc_id", "taken"), [(1, 4), (2, 0), (3, 0)])


def test_distinct_documents_with_same_id_are_counted_separately(spark):
    rows = [(1, None, "x"), (1, None, "x " * 9), (2, None, "x y")]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    mix = mix_sources(docs_df, cyclic_weights([1]), share=3.0)
    assert_rows(
        mix.usage().select("doc_id", "size", "taken"),
        [(1, 1, 3), (1, 9, 27), (2, 2, 6)],
    )
    assert_rows(
        resample_by_mix(docs_df, mix).select("doc_id", "source", "text"), rows * 3
    )


def test_schedule_matches_van_der_corput_sequence(spark):
    block_counts = [300, 0, 1, 120, 57]
    bounds = list(accumulate(block_counts))
    used_blocks = Counter()
    expected = []
    for point in (int(f"{index:09b}"[::-1], 2) for index in range(512)):
        if point < bounds[-1]:
            source = bisect(bounds, point)
            expected.append((len(expected), source, used_blocks[source]))
            used_blocks[source] += 1
            assert (
                abs(
                    used_blocks[source]
                    - len(expected) * block_counts[source] / bounds[-1]
                )
                < 4
            )
    sources_df = table(
        spark, list(enumerate(block_counts)), "source_no int, blocks long"
    )
    assert_rows(build_source_schedule(sources_df), expected)


def test_empty_input(spark):
    assert (
        mix_sources(table(spark, [], DOCUMENT_SCHEMA), cyclic_weights([1]))
        .usage()
        .count()
        == 0
    )

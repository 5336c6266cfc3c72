"""Test the suffix automaton and decontamination against a brute-force n-gram index."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.decontamination import (
    ContaminationThresholds,
    remove_benchmark_spans,
    find_contamination,
)
from hustings.llm.jobs import benchmark_overlap
from hustings.llm.suffix_automaton import WindowAutomaton
from hustings.llm.window_screen import WindowBloomFilter
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_words,
    stored,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def normal(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def build_ngrams(items, width):
    ngrams = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngrams[tuple(words[start : start + width])].add(item_id)
    return ngrams, {len(ngram) for ngram in ngrams}


def occurrences(words, ngrams, widths):
    spans = [(start, start + n) for n in widths for start in range(len(words) - n + 1)]
    return [
        (i, j, ngrams[tuple(words[i:j])])
        for i, j in spans
        if tuple(words[i:j]) in ngrams
    ]


def compute_expected_contamination(rows, items):
    ngram_index = build_ngrams([(item_id, normal(text)) for item_id, text in items], 13)
    results = []
    for doc_id, text in rows:
        matches = occurrences(words := normal(text), *ngram_index)
        num_matched = len(
            {pos for start, stop, _ in matches for pos in range(start, stop)}
        )
        ids = sorted(
            {
                str(item_id)
                for *_, item_ids in matches
                for item_id in item_ids
                if item_id is not None
            }
        )
        results.append(
            (
                doc_id,
                len(words),
                num_matched,
                ids,
                num_matched > 0 and 20 * num_matched >= len(words),
            )
        )
    return results


@given(
    st.lists(st.text("abc", max_size=9), max_size=6), st.text("abcd"), st.integers(1, 5)
)
def test_automaton_matches_brute_force_search(items, text, width):
    matches = WindowAutomaton(enumerate(items), width).occurrences(text)
    assert sorted(matches) == sorted(
        occurrences(text, *build_ngrams(enumerate(items), width))
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 250])
def test_edge_cases_with_one_or_multiple_automata(spark, as_if_large, automaton_bytes):
    rng = random.Random(7)
    long_item = generate_words(rng, 40)
    short_item = generate_words(rng, 13)
    items = [
        (2, long_item),
        (10, long_item[5:25]),
        (10, short_item),
        (None, ["no", "id"]),
        (3, ["One"]),
        (4, []),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [
        (5, None),
        (6, "?!"),
        (3, "one"),
    ]
    texts = [
        long_item,
        long_item[:12],
        long_item[8:21],
        long_item[:14] + short_item,
        ["no", "id", "one"],
    ]
    texts += [short_item + generate_words(rng, n) for n in (247, 248)] + [
        generate_words(rng, 100_000) + short_item
    ]
    rows = list(
        enumerate([*(", ".join(words).upper() for words in texts), *EDGE_CASE_TEXTS])
    )
    rows += [rows[0], (None, "one")]

    tables = documents(spark, rows), table(spark, items, ITEM_SCHEMA)
    result = find_contamination(*tables, automaton_bytes=automaton_bytes)
    assert result.columns == [*tables[0].columns, "contamination"]
    result = result.select("doc_id", "contamination.*").drop("spans", "cut_text")
    assert_rows(result, compute_expected_contamination(rows, items))


def test_multiple_automata_scan_documents_only_twice(spark):
    rng = random.Random(8)
    items = [(n, " ".join(generate_words(rng, 30))) for n in range(8)]
    rows = [
        (n, " ".join([*generate_words(rng, 50), items[n % 8][1] * (n < 8)]))
        for n in range(20)
    ]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs_df = documents(spark, rows).select("doc_id", "text")
    tables = docs_df.mapInArrow(count_rows, docs_df.schema), table(
        spark, items, ITEM_SCHEMA
    )
    result = find_contamination(*tables, automaton_bytes=100).select(
        "doc_id", "contamination.*"
    )
    assert_rows(
        result.drop("spans", "cut_text").toArrow(),
        compute_expected_contamination(rows, items),
    )
    assert rows_scanned.value == 2 * len(rows)


def test_large_benchmark_automata_are_built_on_executors(spark, monkeypatch):
    rng = random.Random(11)
    items_indexed_on_driver = []
    original_init = WindowAutomaton.__init__

    def spy_init(self, items, window_words):
        items_indexed_on_driver.extend(items := list(items))
        original_init(self, items, window_words)

    monkeypatch.setattr(WindowAutomaton, "__init__", spy_init)
    items = [(n, " ".join(generate_words(rng, 30))) for n in range(8)]
    # The first item is quoted so often that the work for its shard is split across several tasks.
    rows = [
        (n, " ".join([*generate_words(rng, 20), items[n * (n < 8)][1]]))
        for n in range(150)
    ]
    tables = documents(spark, rows), table(spark, items, ITEM_SCHEMA)
    result = find_contamination(*tables, automaton_bytes=250).select(
        "doc_id", "contamination.*"
    )
    assert_rows(
        result.drop("spans", "cut_text"), compute_expected_contamination(rows, items)
    )
    assert items_indexed_on_driver == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(9)
    *items, filler = (
        [w.encode() for w in generate_words(rng, n)] for n in (0, 3, 13, 500, 20_000)
    )
    items_df = spark.createDataFrame(
        [(words,) for words in items], "words array<binary>"
    )
    bloom_filter = WindowBloomFilter.of(items_df, 13)
    spans = bloom_filter.suspect_spans([*items[1], *items[3][100:120], *filler])
    candidate_positions = {pos for start, stop in spans for pos in range(start, stop)}
    assert candidate_positions >= set(range(23)) and len(candidate_positions) < 100
    assert (
        bloom_filter.suspect_spans([]) == bloom_filter.suspect_spans(filler[:2]) == []
    )


def test_removes_spans_by_length_or_coverage_threshold(spark):
    items_df = table(spark, [(1, "a b c d e")], ITEM_SCHEMA)
    filler = " é" * 20
    rows = [
        (1, f"(A, b; c d)!{filler}"),
        (2, f"a b{filler}"),
        (3, "x: a b."),
        (4, None),
    ]
    thresholds = ContaminationThresholds(
        window_words=2, coverage_percent=50, span_words=4
    )
    result = remove_benchmark_spans(
        documents(spark, rows), items_df, thresholds
    ).select("doc_id", "text")
    assert_rows(result, [(1, f"()!{filler}"), rows[1], (3, "x: ."), rows[3]])


def test_sample_documents(spark, sample_data):
    rows = stored(sample_data, "documents", "doc_id", "text")
    contamination = compute_expected_contamination(
        rows, stored(sample_data, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in contamination
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, sample_data), expected)


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert tuple(result.first().contamination) == (2, 0, [], False, [], None)
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )

"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.jobs import repeated_passages
from hustings.llm.substring_dedup import remove_repeated_passages
from hustings.llm.words import sliding_minimum
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    stored,
    words_of,
)


def compute_expected_dedup(rows, width):
    first_id_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (
                first_id_by_window.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(50, 1 << 20), (50, 300), (3, 2000), (1, 999)]
)
def test_dedup_matches_brute_force(spark, as_if_large, width, bucket_bytes):
    rng = random.Random(6)
    passage = generate_words(rng, 120)
    line = generate_words(rng, 12)
    long_doc = generate_words(rng, 6000)
    texts = [
        generate_words(rng, 9) + passage[: rng.choice((49, 50, 51, 120))]
        for _ in range(30)
    ]
    texts += [
        generate_words(rng, 40) + line + generate_words(rng, 40) for _ in range(30)
    ]
    texts += [
        long_doc,
        edited(rng, long_doc, 30),
        generate_words(rng, 60) * 2,
        ["la"] * 3000,
        ["la"] * 50,
    ]
    texts += [[word.upper() for word in passage], *[passage] * 20]
    texts = [
        rng.choice((" ", "\n", " \t")).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += rows[:10]

    null_id_text = " ".join(passage)
    docs_df = documents(spark, [*rows, (None, null_id_text)])
    deduped_df = remove_repeated_passages(docs_df, width, bucket_bytes)
    assert_rows(
        deduped_df.drop("removed"),
        [*compute_expected_dedup(rows, width), (None, 120, 0, null_id_text)],
    )


def test_removed_spans_are_word_positions(spark):
    rows = [(1, "a b c x d e f"), (2, "y a b c d e f z a b c")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 2").first()
    )
    assert (list(map(tuple, result.removed)), result.kept_text) == (
        [(1, 7), (8, 11)],
        "y z",
    )


def test_sample_documents(spark, sample_data):
    deduped_rows = compute_expected_dedup(
        stored(sample_data, "documents", "doc_id", "text"), 50
    )
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest()) for *row, text in deduped_rows
    ]
    assert_rows(repeated_passages(spark, sample_data), expected)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@given(st.lists(st.integers(0, 99)), st.integers(1, 20))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_minimum(np.array(values), width).tolist() == expected

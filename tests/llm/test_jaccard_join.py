"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.components import find_connected_components
from hustings.llm.jaccard_join import (
    JaccardJoin,
    build_bitmaps,
    drop_near_duplicates,
    overlap_upper_bounds,
)
from hustings.llm.jobs import near_duplicate_groups
from hustings.llm.shingles import JaccardSimilarity, size_to_band, band_max_size
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    lower_ascii,
    generate_words,
    stored,
    words_of,
)


def compute_expected_groups_and_links(rows, width, percent):
    """Compute the expected near-duplicate groups and links by comparing all pairs of shingle sets."""
    shingle_sets, first_id_by_set = {}, {}
    for doc_id, text in sorted(row for row in set(rows) if row[0] is not None):
        words = words_of(lower_ascii(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = frozenset(tuple(words[i : i + width]) for i in starts)
        if words:
            first_id_by_set.setdefault(shingle_sets[doc_id], doc_id)
    links, labels = [], {doc_id: doc_id for doc_id in shingle_sets}
    for (left, left_id), (right, right_id) in combinations(first_id_by_set.items(), 2):
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= percent * (
                union_size := len(left) + len(right) - overlap
            ):
                links.append((left_id, right_id, overlap / union_size))
                low, high = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    set_ids = {
        doc_id: first_id_by_set.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    non_null_ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    return [
        (i, len(shingle_sets[i]), labels[set_ids[i]], set_ids[i]) for i in non_null_ids
    ], links


def generate_edge_case_rows():
    rng = random.Random(1)
    texts = [
        generate_words(rng, n)
        for n in (2, 3, 4, 5, 8, 20, 45, 64, 90, 128, 181, 400, 30_000)
    ]
    texts += [
        edited(rng, text, edits) for text in list(texts) for edits in (0, 1, 1, 2, 4)
    ]
    # Add many near-duplicates (some below the threshold), a chain of edits, and shared boilerplate.
    original = generate_words(rng, 130)
    boilerplate = generate_words(rng, 70)
    texts += [edited(rng, original, rng.choice((1, 1, 2, 3, 5))) for _ in range(150)]
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 1))
    texts += [
        boilerplate + generate_words(rng, rng.randrange(3, 60)) for _ in range(60)
    ]
    texts += [generate_words(rng, 40, vocabulary=2) for _ in range(30)]
    # Boundary case: sharing 17 of 20 four-word shingles gives exactly 85% similarity.
    texts += [[f"t{n}" for n in range(size)] for size in (23, 20)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    return rows + rows[:25]


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(4, 85, 16), (2, 50, 128)]
)
def test_groups_and_links_match_brute_force(
    spark, as_if_large, width, percent, block_sets
):
    rows = generate_edge_case_rows()
    groups, links = compute_expected_groups_and_links(rows, width, percent)
    docs_df = documents(spark, [*rows, (None, "one")])
    join = JaccardJoin(docs_df, JaccardSimilarity(width, percent), block_sets)
    assert_rows(join.groups(), [*groups, (None, 1, None, None)])
    assert_rows(join.links(), links)


def test_sample_documents(spark, sample_data):
    groups, links = compute_expected_groups_and_links(
        stored(sample_data, "documents", "doc_id", "text"), 4, 85
    )
    assert links
    assert_rows(near_duplicate_groups(spark, sample_data), groups)


def test_dedup_keeps_one_row_per_group_with_duplicate_rows(spark):
    expected = [
        (1, "a b c"),
        (3, "d e"),
        (4, ""),
        (4, ""),
        (None, "a b c"),
        (None, "a b c"),
    ]
    docs_df = documents(
        spark, [*expected, (1, "a b c"), (2, "A B C"), (2, "A B C"), (3, "d e")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).groups().count() == 0


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_do_not_depend_on_links_per_task(
    spark, configure, links_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    chain = random.Random(2).sample(range(40), 40)
    links = [
        *zip(chain, chain[1:], strict=False),
        (70, 60),
        (60, 80),
        (60, 80),
        (90, 90),
    ]
    links += [(200, spoke) for spoke in range(100, 200)]
    links_df = spark.createDataFrame(links, "a long, b long").repartition(7)
    expected = [*((n, 0) for n in range(40)), (60, 60), (70, 60), (80, 60), (90, 90)]
    expected += [(n, 100) for n in range(100, 201)]
    assert_rows(find_connected_components(links_df, links_per_task), expected)


@given(
    st.sets(st.integers(0, 500), min_size=1), st.sets(st.integers(0, 500), min_size=1)
)
def test_bitmaps_never_underestimate_overlap(left, right):
    signatures = build_bitmaps(
        [np.array(sorted(s), np.uint64) for s in (left, right)], 64
    )
    (bound,) = overlap_upper_bounds(
        signatures[0], signatures[1:], len(left) + len(right)
    )
    assert bound >= len(left & right)


@given(st.integers(1, 10**7), st.integers(1, 100))
def test_probed_bands_include_smallest_candidate_size(size, percent):
    max_candidate_size = size * 100 // percent
    assert size_to_band(size) in JaccardSimilarity(1, percent).bands(max_candidate_size)
    assert (
        band_max_size(size_to_band(size) - 1)
        < size
        <= band_max_size(size_to_band(size))
    )

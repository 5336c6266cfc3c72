"""Tests for text segmentation, the lexicon and context POS taggers, and topic modeling."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from hustings.operators import lookups, pos, segmentation, themes
from hustings.operators.context_tagger import ContextTagger
from hustings.operators.themes import Themes
from hustings.plans.streams_sql import STREAM_CANDIDATE_MENTIONS
from hustings.plans.syntax import candidate_context_terms, context_pos_tagging
from hustings.plans.syntax_sql import TERM_OCCURRENCES, TOKEN_COUNTS, MOST_FREQUENT_TAGS
from hustings.plans.words import candidate_themes
from hustings.sources.tables import SCHEMAS, Tables
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.helpers import get_final_plan, read_part_lines


def test_blank_segments_are_dropped_before_numbering(spark):
    rows = [(1, "\n\nHi. Go!?\r\n \r\n\nOk. "), (2, " ")]
    files = spark.createDataFrame(rows, "file int, text string")
    assert_rows(
        segmentation.segment_corpus(files, "token"),
        [
            (1, 1, 1, 1, "Hi"),
            (1, 1, 1, 2, "."),
            (1, 1, 2, 1, "Go"),
            (1, 1, 2, 2, "!?"),
            (1, 2, 1, 1, "Ok"),
            (1, 2, 1, 2, "."),
        ],
    )


def test_out_of_vocabulary_tokens_are_tagged_by_shape_and_suffix(spark, odd_data):
    text = spark.createDataFrame(
        [("Cats say Gask gladly hated 12 famous Plan* ?",)], "text string"
    )
    tagged = pos.tag_pos(text, "text", Tables(spark, odd_data).read("tag_lexicon"))
    tags = [row.tag for row in tagged.orderBy("position").collect()]
    assert tags == "NNS NN NNP RB VBD CD JJ NN SYM .".split()


def test_context_tagger_disambiguates_words_by_context(spark):
    texts = [f"the/DT n{i}/NN is/VBZ" for i in range(150)]
    texts += [f"they/PRP v{i}/VBP it/PRP" for i in range(150)]
    texts += [f"the/DT Name{i}/NNP is/VBZ" for i in range(50)]
    texts += ["the/DT plan/NN is/VBZ", "they/PRP plan/VBP it/PRP"]
    rows = [(0, [tuple(pair.split("/")) for pair in text.split()]) for text in texts]
    sentences = spark.createDataFrame(rows, SCHEMAS["tagged_sentences"])
    lexicon = spark.createDataFrame(
        [("vote", "NN"), ("plan", "NN")], SCHEMAS["tag_lexicon"]
    )
    expected = {
        "the vote is": "NN",
        "they vote it": "VBP",
        "the zorp is": "NN",
        "they zorp it": "VBP",
        "the Gask is": "NNP",
        ". Gask is": "NNP",
    }
    comments = spark.createDataFrame(
        [(text, text) for text in expected], ["key", "text"]
    )

    tagger = ContextTagger.train(sentences, lexicon)
    middle_tokens = tagger.tag(tagger.contexts(comments, "text")).filter(
        F.col("position") == 2
    )
    assert_rows(middle_tokens.select("key", "tag"), list(expected.items()))


def test_context_tagger_outperforms_lexicon_on_held_out_sentences(spark, sample_data):
    tables = Tables(spark, sample_data)
    is_held_out = F.xxhash64("tokens.token") % 4 == 0
    sentences = tables.read("tagged_sentences")
    lexicon = tables.read("tag_lexicon")
    test_df = sentences.filter(is_held_out).withColumn(
        "text", F.array_join("tokens.token", " ")
    )
    gold_tags = {
        (row.sentence_id, position, token): tag
        for row in test_df.collect()
        for position, (token, tag) in enumerate(row.tokens or [], 1)
        if tag
    }
    texts = test_df.drop("tokens")
    join_keys = ["sentence_id", "position", "token"]
    tagger = ContextTagger.train(sentences.filter(~is_held_out), lexicon)
    baseline = pos.tag_pos(texts, "text", lexicon).select(
        *join_keys, F.col("tag").alias("guess")
    )
    rows = (
        tagger.tag(tagger.contexts(texts, "text")).join(baseline, join_keys).collect()
    )
    labeled = [(row, gold_tags[row[:3]]) for row in rows if row[:3] in gold_tags]

    token_tag_counts = Counter((row.token, tag) for row, tag in labeled)
    tags_per_token = Counter(
        token for (token, _), n in token_tag_counts.items() if n >= 3
    )
    ambiguous = [(row, tag) for row, tag in labeled if tags_per_token[row.token] > 1]
    oov_cases = [
        (row, tag) for row, tag in labeled if not row.listed_tag and row.token.isalpha()
    ]

    def compute_accuracy(cases, column="tag"):
        return sum(row[column] == tag for row, tag in cases) / len(cases)

    assert len(labeled) > 5000 and len(ambiguous) > 300
    assert compute_accuracy(labeled) > 0.9 and compute_accuracy(oov_cases) > 0.85
    assert compute_accuracy(ambiguous) > compute_accuracy(ambiguous, "guess") + 0.1


def test_context_tagger_tags_every_token_in_raw_comment_bodies(spark, odd_data):
    tagged = context_pos_tagging(spark, odd_data).dropna(subset="tag")
    assert_rows(
        tagged.groupBy("word").sum("n"),
        collect_sorted_rows(run_sql(TOKEN_COUNTS, odd_data)),
    )


def test_candidate_context_terms_match_most_frequent_tags(
    spark, large_sample_data, tmp_path
):
    terms = candidate_context_terms(spark, large_sample_data, k=1, output=str(tmp_path))
    occurrences = collect_sorted_rows(run_sql(TERM_OCCURRENCES, large_sample_data))
    assert_rows(terms.select("candidate", "word", "occurrences"), occurrences)

    most_frequent_tags = dict(
        collect_sorted_rows(run_sql(MOST_FREQUENT_TAGS, large_sample_data))
    )
    counts = [
        (row[kind], row.occurrences * (most_frequent_tags[row.word] == tag))
        for row in terms.collect()
        for kind, tag in pos.TERM_TAGS.items()
        if row.word in most_frequent_tags
    ]
    correct, (predicted, expected) = sum(map(min, counts)), map(
        sum, zip(*counts, strict=True)
    )
    assert correct / predicted >= 0.97 and correct / expected >= 0.97
    exported = read_part_lines(tmp_path / "top_terms")
    assert sum(line.startswith("Orvel Gask,") for line in exported) == len(
        pos.TERM_TAGS
    )


def test_detects_minority_theme_of_rare_words_in_large_vocabulary(spark):
    rng = Random(5)
    vocab_sizes = {"tax": 1600, "ward": 1600, "visa": 1600}
    rows = [
        (
            theme,
            " ".join(f"{theme}{rng.randrange(vocab_sizes[theme])}" for _ in range(25)),
        )
        for theme in rng.choices(list(vocab_sizes), weights=[2, 2, 1], k=3000)
    ]
    texts = spark.createDataFrame(rows, ["planted", "text"])
    model = Themes.fit(
        texts, "text", spark.createDataFrame([("the",)], ["word"]), themes=3
    )
    shares = {
        (row.planted, row.theme): row.share
        for row in model.shares(["planted"]).collect()
    }
    assert shares["visa", 3] > 0.95 and model.passes < 50


def test_recovers_known_themes_from_synthetic_texts(spark):
    rng = Random(4)
    true_themes = ["tax", "ward", "visa"]
    rows = [
        (
            theme,
            " ".join(
                [f"{theme}{rng.randrange(10)}" for _ in range(4)]
                + [f"filler{rng.randrange(60)}" for _ in range(8)]
                + ["the"]
            ),
        )
        for theme in rng.choices(true_themes, weights=[3, 2, 1], k=900)
    ]
    texts = spark.createDataFrame(
        [*rows, ("none", ""), ("none", None)], ["planted", "text"]
    )
    model = Themes.fit(
        texts, "text", spark.createDataFrame([("the",)], ["word"]), themes=3
    )

    stems = [
        {word.rstrip("0123456789") for word in words.split()}
        for words in model.top_words
    ]
    assert stems == [{theme} for theme in true_themes]
    shares = {
        (row.planted, row.theme): row.share
        for row in model.shares(["planted"]).collect()
    }
    assert all(
        shares[theme, theme_id] > 0.95 for theme_id, theme in enumerate(true_themes, 1)
    )
    assert shares["none", 1] == pytest.approx(0.5, abs=0.05)


@pytest.fixture
def fit_themes(spark):
    """Return a function that fits a two-pass model on texts where all but one share words."""
    rows = [(n, f"tax{n % 2} ward{n % 5} the once{n}") for n in range(30)] + [
        (30, "all alone")
    ]
    texts = spark.createDataFrame(rows, ["id", "text"])
    stopwords = spark.createDataFrame([("the",)], ["word"])
    return lambda: Themes.fit(texts, "text", stopwords, themes=2, max_passes=2)


def test_training_pass_does_not_shuffle(spark, fit_themes, as_if_large, monkeypatch):
    plans, original_reweigh = [], themes._reweighed

    def reweigh_and_record_plan(*args):
        weights = original_reweigh(*args)
        plans.append(get_final_plan(weights))
        return weights

    monkeypatch.setattr(themes, "_reweighed", reweigh_and_record_plan)
    fit_themes()
    assert len(plans) == 2 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_themes_are_independent_of_bucket_count_and_join_strategy(
    fit_themes, monkeypatch
):
    baseline = fit_themes()
    monkeypatch.setattr(themes, "LEAST_BUCKET_WORDS", 30)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 5)
    bucketed = fit_themes()
    expected = {
        row.id: pytest.approx(row.weights) for row in baseline.weighted_texts.collect()
    }
    assert dict(bucketed.weighted_texts.collect()) == expected
    assert bucketed.top_words == baseline.top_words and "once" in " ".join(
        bucketed.top_words
    )


def test_each_mention_has_one_theme_and_shares_sum_to_one(spark, odd_data):
    posts = defaultdict(int)
    shares = defaultdict(float)
    for row in candidate_themes(spark, odd_data, themes=2).collect():
        posts[row.candidate, row.year] += row.posts
        shares[row.candidate, row.year] += row.share
    mentions = collect_sorted_rows(run_sql(STREAM_CANDIDATE_MENTIONS, odd_data))
    assert posts == {
        (candidate, year): count for candidate, year, count, *_ in mentions
    }
    assert shares == pytest.approx(dict.fromkeys(posts, 1.0))

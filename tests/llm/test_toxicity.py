"""Tests for the abuse grammar and the toxicity scores derived from it. All insults are synthetic."""

import random
from string import ascii_lowercase

import pytest

from hustings.llm import jobs, toxicity
from hustings.llm.abuse_grammar import AbuseGrammar
from hustings.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, stored, table

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("what an idiot", [("insult", 1.0)]),
        ("You IDIOT!", [("insult", 2.0)]),
        ("he is not an idiot", [("insult", 0.1)]),
        ("they called me an idiot", [("insult", 0.2)]),
        ('the sign read "you idiot"', [("insult", 0.4)]),
        ("I will hurt you", [("threat", 3.0)]),
        ("I will never hurt you", [("threat", 0.3)]),
        ("the shoes hurt", []),
        ("She said hello. Moron, I'll stab you.", [("insult", 1.0), ("threat", 3.0)]),
    ],
)
def test_clause_weight_is_product_of_pattern_weights(text, clauses):
    actual = [
        (kind, round(weight, 9)) for _, _, kind, weight in AbuseGrammar().clauses(text)
    ]
    assert actual == clauses


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    toxic_text = "You stupid idiot, I will hurt you."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, toxic_text),
        (20, toxic_text),
    ]
    rows += [
        (21, "calm words. " * 100_000 + toxic_text),
        (22, "They said he is no idiot."),
    ]
    docs_df = documents(spark, rows)
    model = ToxicityModel()

    scores = score_toxicity(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert sorted(doc_id for doc_id, score in scores if score >= 0.7) == [20, 20, 21]
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(rows) - 3,
    )


def test_falls_back_to_default_model_without_training_data(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(
        empty_df, table(spark, [(1, None), (None, 1), (2, 7)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
    assert score_toxicity(empty_df, model).count() == 0


def test_negation_and_reported_speech_also_discount_learned_terms(spark):
    rng = random.Random(4)
    rows = [
        (n, " ".join(generate_words(rng, 30)) + " you zarnok" * (n % 4 == 0))
        for n in range(200)
    ]
    labels_df = table(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA)
    model = train_toxicity(documents(spark, rows), labels_df)

    unseen_texts = ["you zarnok", "he is no zarnok", "they said zarnok", "you there"]
    scored_df = score_toxicity(documents(spark, list(enumerate(unseen_texts))), model)
    assert [row.score >= 0.7 for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        *[False] * 3,
    ]


def test_learns_rare_insult_despite_many_long_toxic_near_duplicates(spark):
    rng = random.Random(5)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=11)) for _ in range(400)
    )
    rows = [
        (n, " ".join(generate_words(rng, 30)) + " you" + " zarnok" * (n < 12))
        for n in range(200)
    ]
    rows += [(n, f"{long_text} {'you grelbin ' * 15}{n}") for n in range(200, 300)]
    labels_df = table(
        spark, [(n, int(n < 12 or n >= 200)) for n in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity(documents(spark, rows), labels_df)

    assert model.terms == ("grelbin", "zarnok")
    filtered_df = drop_toxic(
        documents(spark, [(1, "you zarnok"), (2, "you there")]), model, 0.7
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_learned_terms_do_not_depend_on_batch_size(spark, monkeypatch):
    rng = random.Random(6)
    insults = [
        "zarnok",
        "zarnoks",
        "zarnul",
        "grelbin",
        "grelbins",
        "vumpt",
        "skorf",
        "quozz",
    ]
    rows = [
        (n, " ".join(generate_words(rng, 9) + rng.choices(insults, k=3 * (n < 40))))
        for n in range(99)
    ]
    tables = documents(spark, rows), table(
        spark, [(n, int(n < 40)) for n in range(99)], LABEL_SCHEMA
    )
    single_batch_model = train_toxicity(*tables)
    monkeypatch.setattr(toxicity, "TERMS_PER_BATCH", 2)
    assert (
        len(single_batch_model.terms) > 2
        and train_toxicity(*tables) == single_batch_model
    )


def test_held_out_precision_and_recall(spark, large_sample_data):
    labels = dict(stored(large_sample_data, "labels", "doc_id", "toxic"))
    held_out = (
        jobs.toxicity_scores(spark, large_sample_data).filter("held_out").collect()
    )
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in held_out if row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 20
    assert true_positives / (true_positives + false_positives) > 0.9
    assert true_positives / (true_positives + false_negatives) > 0.9

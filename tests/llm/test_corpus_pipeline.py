"""Test that each corpus pipeline stage is applied to the output. The toxic text is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hustings.llm.tables import TABLE_COLUMNS
from hustings.workspace import stage
from tests.llm.corpora import generate_words, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, folder, document_rows, benchmark_rows):
    docs_df = table(spark, document_rows, DOCUMENT_SCHEMA)
    tables = {
        "documents": docs_df.withColumns(
            {"lang": F.lit("en"), "n_chars": F.length("text")}
        ),
        "labels": table(spark, [], "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(40)]
    benchmark_text = " ".join(generate_words(rng, 20))
    rows = [(n, text, "a" if n < 10 else "b") for n, text in enumerate(texts)]
    rows += [
        (50, None, None),
        (51, "", "b"),
        (52, "", None),
        (None, "no id", "a"),
        (51, "", "b"),
    ]
    rows += [
        (60, "You stupid idiot, I will hurt you.", "a"),
        (61, texts[0].upper(), "b"),
        (62, f"{texts[1]} and more", "b"),
        (63, f"The answer: {benchmark_text}", "a"),
        (64, f"{benchmark_text} " * 20_000, "a"),
    ]
    docs_df = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    input_dtypes = docs_df.dtypes
    id_counts = [Counter(doc_id for doc_id, *_ in rows)]
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(stage_fn(spark, docs_df, str(tmp_path)))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    removed_ids = [
        set(before - after)
        for before, after in zip(id_counts, id_counts[1:4], strict=False)
    ]
    assert removed_ids == [{60}, {61, 62}, {63, 64}]
    # The target mix allocates 5/7 of the 4,000 words to source a and the rest to source b.
    assert sum(id_counts[4][n] for n in range(10)) == pytest.approx(28.6, abs=0.5)
    assert sum(id_counts[4][n] for n in range(10, 40)) == pytest.approx(11.4, abs=0.5)
    assert id_counts[5] == id_counts[4] and id_counts[4].total() == 40
    assert docs_df.select("shard", "slot").distinct().count() == 40


def test_run_on_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        [*TABLE_COLUMNS["documents"], "shard", "slot"],
        0,
    )

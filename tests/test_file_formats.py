"""Round-trip tests for CSV files, corpora, snapshots, logs and saved tables, using synthetic text."""

import csv
import json
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hustings.plans import archive, communities, labels, raw_files, sentiment
from hustings.sources.csv_files import load_labeled_csv, read_csv, write_csv
from hustings.sources.lines import read_lines
from hustings.sources.snapshots import load_snapshots, read_snapshots, write_snapshots
from hustings.sources.stopwords import load_english_stopwords, read_stopwords
from tests.comparison import assert_rows, collect_sorted_rows
from tests.helpers import read_part_lines, parse_naive_utc, parse_utc, write_files
from tests.odd_tables import write_tables

LOG = """early\t5\t0.9
Fri Apr 15 09:10:11 CDT 2016
hashtags\t2
tweets\t3
perfect #vote\t9\t1
great rally #vote\t3\t0.5
Fri Apr 15 10:10:
bad
debate #news\t1\t-0.7
"""
SNAPSHOT_FILES = {
    "keywords/k-1460729411000/part-00000": "rally\t4\ndebate\t1\ncut\n\n",
    "keywords/k-1460729411000/part-00000.bak": "rally\t4\n",
    "hashtags/h-1460729411000/part-00000": "#vote\t3\n",
    "tweets/t-1460729411000/part-00000": "great\rrally #vote\t3 \n",
    "tweets/t-1460733011000/part-00000": "later #vote\t8 \n",
}


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(8)
    fragments = [*',"\\\n\r\t \0#é🙂a\ufeff\u2028', "\r\n", '""', "null"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(4000)]
    rows = list(enumerate([*texts, None, "", "long, " * 100_000]))
    df = spark.createDataFrame(rows, "position bigint, text string")
    write_csv(df, f"{tmp_path}/sheet")
    assert_rows(read_csv(spark, f"{tmp_path}/sheet", df.schema), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_labeled_csv_columns_are_read_by_position(spark, tmp_path, line_end):
    lines = [
        "0,1",
        '1,"a,\r\nb"',
        "0.0, plain",
        ",none",
        "NaN,nan",
        "Inf,inf",
        "maybe,word",
        "2,",
    ]
    csv_dir = write_files(
        tmp_path / "sheet", {"sheet.csv": line_end.join(lines) + line_end}
    )
    valid_df = load_labeled_csv(spark, csv_dir, report=str(tmp_path))
    assert_rows(valid_df, [(1.0, "a,\r\nb"), (0.0, " plain"), (2.0, None)])
    assert_rows(spark.read.parquet(f"{tmp_path}/row_counts"), [(7, 3)])


def test_exported_csv_round_trips_with_annotator_labels(spark, tmp_path):
    texts = [
        (9, 'same, "text"\n'),
        (4, 'same, "text"\n'),
        (5, ""),
        (7, " é\\"),
        (8, "unsure"),
    ]
    rows = [(sample_id, 0.0, None, text) for sample_id, text in texts]
    data_dir = write_tables(tmp_path / "data", {"labeled_texts": rows})
    export_dir = tmp_path / "export"
    labels.relabeling_export(spark, data_dir, output=str(export_dir))

    (csv_path,) = export_dir.glob("sheet/part-*")
    with csv_path.open(newline="") as source, (tmp_path / "filled.csv").open(
        "w"
    ) as target:
        header, *unlabeled = csv.reader(source)
        annotated = [
            [*row[:2], label]
            for row, label in zip(unlabeled, [1, -1, "", 0], strict=True)
        ]
        csv.writer(target).writerows([header, *reversed(annotated)])

    assert_rows(
        raw_files.load_annotated_sheet(
            spark, f"{tmp_path}/filled.csv", str(export_dir)
        ),
        [(0, *texts[1], 1.0), (1, *texts[3], -1.0), (3, *texts[0], 0.0)],
    )
    with pytest.raises(ValueError, match="must have the columns"):
        raw_files.load_labels(spark, f"{tmp_path}/filled.csv")


@pytest.mark.parametrize(
    "content", ["a,b\n1,x\n", "a,b,c,d\n", "a,b,c\n0,x,1\n1,x,y,1\n"]
)
def test_annotated_csv_with_wrong_column_count_is_rejected(spark, tmp_path, content):
    csv_dir = write_files(tmp_path, {"sheet.csv": content})
    with pytest.raises(ValueError, match="must have the columns"):
        raw_files.load_annotated_sheet(spark, csv_dir, csv_dir)


def test_read_stopwords_normalizes_and_deduplicates(spark, tmp_path):
    root = write_files(tmp_path, {"stop.txt": "The\r\n\n  a\tTHE it's \n"})
    assert_rows(
        read_stopwords(spark, f"{root}/stop.txt"), [("the",), ("a",), ("it's",)]
    )


def test_load_english_stopwords(spark):
    assert {("the",), ("not",), ("themselves",)} < set(
        collect_sorted_rows(load_english_stopwords(spark))
    )


def test_load_documents_reads_whole_files_with_paths_relative_to_root(spark, tmp_path):
    files = {
        "pos/a b%.txt": "é🙂\r\n\n",
        "neg/x/1.txt": " ",
        "2.txt": "t",
        "3.txt": "",
        "4.md": "m",
    }
    root = write_files(tmp_path / "pos/my corpus+", files)
    assert_rows(
        raw_files.load_documents(spark, f"{root}/", f"{tmp_path}/out"),
        [
            ("pos/a b%.txt", "pos", "é🙂\r\n\n", 5),
            ("neg/x/1.txt", "neg", " ", 1),
            ("2.txt", None, "t", 1),
        ],
    )


def test_large_snapshot_is_sorted_across_multiple_part_files(spark, tmp_path):
    counts = [(f"a\t{i}\n", i * 10**8) for i in range(300, 0, -1)]
    rows = [(parse_utc("2016-04-15 12:00"), "tweets", *count) for count in counts]
    snapshots = spark.createDataFrame(rows[::-1], ["window_end", "kind", "item", "n"])
    write_snapshots(snapshots, str(tmp_path))

    partition_dir = tmp_path / "kind=tweets/window_ms=1460721600000"
    sanitized = [(item.replace("\t", " ").replace("\n", " "), n) for item, n in counts]
    assert len(list(partition_dir.glob("part-*"))) > 1
    assert read_part_lines(partition_dir) == [f"{item}\t{n} " for item, n in sanitized]
    assert_rows(
        read_snapshots(spark, str(tmp_path)).drop("path"),
        [
            ("tweets", parse_naive_utc("2016-04-15 12:00"), *count)
            for count in sanitized
        ],
    )


def test_reloading_snapshot_file_replaces_only_its_rows(spark, tmp_path):
    root = write_files(tmp_path / "first", SNAPSHOT_FILES)
    table_path = f"{tmp_path}/table"
    assert load_snapshots(read_lines(spark, root), table_path) == 3
    assert_rows(spark.read.parquet(f"{table_path}/loads").select("skipped"), [(3,)])

    updated_files = {
        "keywords/k-1460729411000/part-00000": "rally\t6\n",
        "hashtags/h-1460729411000/part-00000": "no count\n",
    }
    write_files(tmp_path / "first", updated_files)
    for _ in range(2):
        loaded_df = raw_files.load_snapshot_files(
            spark, [f"{root}/{name}" for name in updated_files], table_path
        )
        assert_rows(
            loaded_df.select("kind", "item", "n"),
            [
                ("keywords", "rally", 6),
                ("tweets", "great\rrally #vote", 3),
                ("tweets", "later #vote", 8),
            ],
        )


def test_reloading_log_file_replaces_its_entries(spark, tmp_path):
    root = write_files(tmp_path / "logs", {"a": LOG, "b": LOG})
    table_path = f"{tmp_path}/table"
    raw_files.load_log_files(spark, [root], table_path)
    write_files(
        tmp_path / "logs", {"a": LOG.replace("0.5", "0.25").replace("-0.7", "")}
    )
    entries = raw_files.load_log_files(spark, [f"{root}/a"], table_path)
    timestamp = parse_naive_utc("2016-04-15 14:10:11")
    assert_rows(
        entries.drop("path"),
        [(6, timestamp, 3, 0.25), (6, timestamp, 3, 0.5), (9, timestamp, 1, -0.7)],
    )


def test_trend_report_from_raw_files(spark, tmp_path):
    snapshot_dir = write_files(tmp_path / "snapshots", SNAPSHOT_FILES)
    log_dir = write_files(tmp_path / "logs", {"counts.txt": LOG})
    assert_rows(
        raw_files.report_trends(spark, snapshot_dir, log_dir, f"{tmp_path}/report"),
        [
            (parse_naive_utc("2016-04-15 14:00"), 3, 0.2, "rally", "#vote", None),
            (parse_naive_utc("2016-04-15 15:00"), 8, 0.0, None, None, None),
        ],
    )

    def read_report(name, *columns):
        return spark.read.csv(f"{tmp_path}/report/{name}", header=True).select(
            "rank", *columns
        )

    assert_rows(
        read_report("daily_top_keywords", "keyword"), [("1", "rally"), ("2", "debate")]
    )
    assert_rows(
        read_report("peak_hours", "label", "volume"),
        [("1", "Apr 15 2pm-3pm", "8"), ("2", "Apr 15 1pm-2pm", "3")],
    )
    for name in ("most_positive_hours", "most_negative_hours"):
        assert_rows(
            read_report(name, "keywords", "hashtags"),
            [("1", "rally:4 debate:1", "#vote:3")],
        )


def test_timeline_outputs_are_sorted_chronologically(
    spark, odd_data, as_if_large, tmp_path
):
    timeline = sentiment.sentiment_timeline(
        spark,
        odd_data,
        texts_output=f"{tmp_path}/texts",
        scores_output=f"{tmp_path}/scores",
    )
    texts = [
        tuple(json.loads(line).values()) for line in read_part_lines(tmp_path / "texts")
    ]
    scores = [
        tuple(json.loads(line).values())
        for line in read_part_lines(tmp_path / "scores")
    ]
    assert_rows(timeline.select("created", "body", "score"), texts)
    assert scores == [(created, score) for created, _, score in texts]
    assert scores == sorted(scores, key=lambda entry: entry[0])


def test_saving_subset_overwrites_table_and_keeps_other_files(
    spark, odd_data, tmp_path
):
    output = write_files(tmp_path, {"notes.txt": "mine"})
    communities.politics_subset_table(spark, odd_data, output=output)
    assert (tmp_path / "comments/year=2012").is_dir()
    overwritten_df = communities.politics_subset_table(
        spark, odd_data, community="none", output=output
    )
    assert overwritten_df.isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_labeling_export_does_not_overwrite_existing_csv(spark, odd_data, tmp_path):
    output = write_files(
        tmp_path, {"sheet/annotated.csv": "position,body,label\n0,x,1\n"}
    )
    with pytest.raises(AnalysisException, match="already exists"):
        labels.labeling_sample_export(spark, odd_data, output=output)
    assert (tmp_path / "sheet/annotated.csv").exists()


def test_candidate_export_overwrites_both_csv_outputs(
    spark, odd_data, as_if_large, tmp_path
):
    archive.candidate_csv_export(spark, odd_data, output=str(tmp_path))
    export_df = archive.candidate_csv_export(
        spark, odd_data, years=[2012], k=1, output=str(tmp_path)
    )
    header, *lines = read_part_lines(tmp_path / "volume")
    volume_lines = [line for line in lines if line != header]
    assert header == "year,candidate,posts"
    assert len(volume_lines) == 10
    assert volume_lines == sorted(volume_lines)
    keyword_counts = (
        export_df.filter(F.col("section") == "keywords").groupBy("candidate").count()
    )
    assert {count for _, count in collect_sorted_rows(keyword_counts)} == {1}

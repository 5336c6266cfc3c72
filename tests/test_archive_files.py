"""Tests for reading and ingesting archive files, using synthetic valid and malformed comments."""

import json
from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.plans import raw_files
from hustings.plans.archive import monthly_file_summary
from hustings.sources.archive import parse_lines, read_comments
from hustings.sources.comment_store import CommentStore
from hustings.sources.lines import read_numbered_lines
from hustings.sources.monthly_table import MonthlyTable
from hustings.sources.tables import COMMENT_SCHEMA
from tests.comparison import assert_rows
from tests.helpers import get_final_plan, write_files

APRIL, MAY = 1333300000, 1336000000


def comment(id_, created=MAY, body="Ann Lee", **fields):
    record = {"id": id_, "subreddit": "politics", "created_utc": created, "body": body}
    return json.dumps(record | fields) + "\n"


def stored(id_, retrieved_on, body, author="ann"):
    return id_, None, author, "politics", str(MAY), retrieved_on, body


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", line) for line in lines], "path string, line string"
    )


def create_parsed_df(spark, lines):
    return parse_lines(
        spark.createDataFrame([("f", line) for line in lines], ["path", "line"])
    )


@pytest.fixture
def archive(tmp_path):
    files = {
        "2012/RC_2012-04.json": comment(1, APRIL) + "\n" + comment(2, None),
        "2012/RC_2012-05.json": comment(3) * 2
        + '{"id": 4, "bo\n'
        + comment(5, str(APRIL)),
        "2012/notes.txt": comment(6),
    }
    return write_files(tmp_path / "an archive+1", files)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a callable that makes the next update fail just before writing its commit marker."""
    create_marker = filesystem.create_marker

    def fail_on_commit(spark, path):
        if path.endswith(".completed"):
            monkeypatch.undo()
            raise InterruptedError
        create_marker(spark, path)

    return lambda: monkeypatch.setattr(filesystem, "create_marker", fail_on_commit)


def test_corrupted_lines_are_records_only_when_a_single_json_object(spark):
    rng = Random(6)
    valid = '{"id":12,"body":"a\\"b\\\\","x":[1.5,{"id":null}],"author":"c"}'
    lines = [
        valid + suffix
        for suffix in ("", ",", f",{valid}", '],"seal":1}', '],"records":[{}', " //")
    ]
    lines += ['{"x":NaN}', "{'id':1}", '{"id":01}', "null", '""', "[]"]
    for _ in range(3000):
        offset = rng.randrange(len(valid) + 1)
        noise = "".join(rng.choices('{}[]",:\\1e \t', k=rng.randint(0, 2)))
        lines.append(
            valid[:offset] + noise + valid[offset + rng.choice([0, 1, 1, 2, 99]) :]
        )

    def expected_status(line):
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            return "rejected" if line.strip() else "blank"
        return "record" if isinstance(value, dict) else "rejected"

    assert_rows(
        create_parsed_df(spark, lines).select("line", "status"),
        [(x, expected_status(x)) for x in lines],
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        '"id": 9223372036854775807, "created_utc": 12': (2**63 - 1, "12"),
        '"id": 9223372036854775808, "created_utc": " 12"': (None, " 12"),
        '"id": "1", "created_utc" : 1336000000.50': (None, "1336000000.50"),
        '"id": 1.0, "x": {"created_utc": 2.5}, "created_utc": 1e3': (None, "1e3"),
        '"id": {"id": 1}, "created_utc": null': (None, None),
        '"\\u0069d": -4': (-4, None),
        '"id": 2, "created_utc": -0': (2, "-0"),
        '"id": 3e0, "created_utc": 1e400': (None, "1e400"),
        '"id": 1, "parent_id": {"a": 1, "a": 2}': (1, None),
    }
    records = create_parsed_df(
        spark, [f'{{{text}, "body": "\\u00e9"}}' for text in cases]
    )
    expected = [(*row, "é") for row in cases.values()]
    assert_rows(records.select("id", "created_utc", "body"), expected)


def test_read_comments_accepts_path_list_or_glob(spark, archive):
    april = f"{archive}/2012/RC_2012-04.json"
    may = f"{archive}/2012/RC_2012-05.json"
    assert_rows(
        read_comments(spark, april).select("path").distinct(), [(f"file:{april}",)]
    )
    assert read_comments(spark, [april, may]).count() == 5
    assert read_comments(spark, f"{archive}/*/RC_*").count() == 5
    with pytest.raises(PySparkException, match="Not a JSON object"):
        read_comments(spark, may, strict=True).collect()


def test_monthly_summary_from_raw_files(spark, odd_data, archive):
    summary = monthly_file_summary(spark, odd_data, files=[f"{archive}/*/RC_*"])
    assert_rows(summary.drop("path"), [(2, 2, "ann:2 lee:2"), (3, 2, "ann:3 lee:3")])


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "a": [f"line\r{n}" * (n % 3) for n in range(900)],
        "b": ["x", "", "y"],
        "c": ["z"],
    }
    root = write_files(
        tmp_path, {name: "\n".join(lines) + "\n" for name, lines in files.items()}
    )
    expected = [
        (f"file:{root}/{name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    numbered_df = read_numbered_lines(spark, root)
    assert_rows(numbered_df, expected)
    assert_rows(numbered_df.filter(F.col("line") == "y").select("line_no"), [(3,)])
    assert_rows(
        numbered_df.filter(F.col("path").endswith("c")).select("line_no"), [(1,)]
    )


def test_ingest_loads_each_month_once(spark, archive, tmp_path):
    table = MonthlyTable(spark, f"{tmp_path}/table")
    assert table.ingest_folder(archive, ["2012-04", "2030-01"]) == ["2012-04"]
    assert table.ingest_folder(archive) == ["2012-05"]
    assert table.ingest_folder(archive) == []

    assert_rows(table.summary(), [("2012-04", 2, 0, 1, 1), ("2012-05", 3, 1, 0, 0)])
    assert_rows(table.comments().select("id"), [(1,), (2,), (3,), (3,), (5,)])
    assert_rows(
        table.quarantine(),
        [(f"file:{archive}/2012/RC_2012-05.json", '{"id": 4, "bo', "2012-05")],
    )


def test_ingest_recovers_partially_loaded_month_without_duplicates(
    spark, archive, tmp_path
):
    partial_df = spark.createDataFrame([(3, str(MAY))], ["id", "created_utc"])
    partial_df.write.parquet(f"{tmp_path}/table/lines/status=record/month=2012-05")
    summary = raw_files.ingest_archive(
        spark, archive, f"{tmp_path}/table", months=["2012-05"]
    )
    assert_rows(summary, [("2012-05", 3, 1, 0, 0)])


def test_strict_ingest_loads_nothing_if_a_line_is_rejected(spark, archive, tmp_path):
    table = MonthlyTable(spark, f"{tmp_path}/table")
    with pytest.raises(PySparkException, match="Not a JSON object"):
        table.ingest_folder(archive, strict=True)
    assert table.loaded_months() == set()
    assert table.comments().isEmpty()


def test_invalid_lines_are_quarantined_and_counted(spark, archive, tmp_path):
    invalid_df = raw_files.check_archive(
        spark, [f"{archive}/*/RC_*"], f"{tmp_path}/check"
    )
    assert_rows(
        invalid_df.select("line_no", "line", "fault"),
        [
            (3, comment(2, None).strip(), "bad_time"),
            (2, comment(3).strip(), "repeat"),
            (3, '{"id": 4, "bo', "malformed"),
            (4, comment(5, str(APRIL)).strip(), "wrong_month"),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/check/fault_counts").select("lines"), [(1,)] * 4
    )


def test_merge_is_atomic_idempotent_and_ignores_stale_updates(
    spark, tmp_path, stop_before_commit
):
    batches = {
        "first": comment(1, body="old", retrieved_on=5)
        + comment(2, body="kept", retrieved_on=5),
        "second": comment(1, body=None, retrieved_on=6)
        + comment(2, body="stale", retrieved_on=4)
        + comment(3, body="new")
        + comment("x")
        + "oops\n\n",
    }
    root = write_files(tmp_path, batches)
    store_path = f"{tmp_path}/store"
    store = CommentStore(spark, store_path)
    raw_files.merge_delivery(spark, [f"{root}/first"], store_path)

    stop_before_commit()
    with pytest.raises(InterruptedError):
        raw_files.merge_delivery(spark, [f"{root}/second"], store_path)
    assert_rows(store.comments().select("id", "body"), [(1, "old"), (2, "kept")])

    for batch in ("second", "second", "first"):
        merged_df = raw_files.merge_delivery(spark, [f"{root}/{batch}"], store_path)
        assert_rows(
            merged_df.select("id", "body"), [(1, None), (2, "kept"), (3, "new")]
        )
    assert_rows(store.quarantine().select("fault"), [("malformed",), ("no_id",)])


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    store = CommentStore(spark, str(tmp_path), range_ids=10)
    update = comment(12, retrieved_on=5, body="edited")
    for lines in (
        [comment(1), comment(11), comment(12)],
        [comment(1), update],
        [comment(1), update],
    ):
        store.merge(
            spark.createDataFrame([("f", line) for line in lines], ["path", "line"])
        )

    partition_counts = [
        len(list(tmp_path.glob(f"comments/commit={n}/part=*"))) for n in (1, 2, 3)
    ]
    assert partition_counts == [2, 1, 0]
    bodies = store.comments().select("id", "body")
    assert_rows(bodies, [(1, "Ann Lee"), (11, "Ann Lee"), (12, "edited")])
    assert "Join" not in get_final_plan(bodies)


def test_initial_load_reads_input_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def read_row(id_):
        read_count.add(1)
        return stored(id_, 5, "text")

    comments = (
        spark.sparkContext.range(30, numSlices=2).map(read_row).toDF(COMMENT_SCHEMA)
    )
    store = CommentStore(spark, str(tmp_path), range_ids=10)
    store.add_stored(comments)
    assert read_count.value == store.comments().count() == 30


def test_initial_load_deduplicates_comments_with_null_fields(spark, tmp_path):
    retained = [
        stored(1, 5, None),
        stored(2, None, ""),
        stored(-13, 5, "a"),
        (24, *[None] * 6),
    ]
    superseded = [
        stored(1, None, "a"),
        stored(2, None, None),
        stored(-13, 5, "a", author=None),
    ]
    store = CommentStore(spark, str(tmp_path), range_ids=10)
    store.add_stored(spark.createDataFrame(superseded + retained * 2, COMMENT_SCHEMA))
    assert_rows(store.comments(), [(*row, "stored") for row in retained])


def test_large_merge_scans_table_once(
    spark, tmp_path, as_if_large, configure, monkeypatch
):
    store = CommentStore(spark, str(tmp_path), range_ids=10)
    store.add_stored(
        spark.createDataFrame([stored(n, 5, "a") for n in range(30)], COMMENT_SCHEMA)
    )
    plan_lines = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plan_lines.extend(get_final_plan(writer._df).split("\n"))
        write_parquet(writer, path)

    configure("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    store.merge(
        create_lines_df(spark, [comment(1), comment(12, retrieved_on=6), comment(31)])
    )

    assert (
        sum("FileScan" in line and "/comments/commit=" in line for line in plan_lines)
        == 1
    )
    assert sum("LeftSemi" in line for line in plan_lines) == 1
    assert store.comments().count() == 31


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_merge_handles_ties_duplicates_and_nulls(
    spark, tmp_path, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    unchanged = [
        stored(1, 5, None),
        (2, *[None] * 6),
        stored(11, 5, ""),
        stored(21, None, "a"),
    ]
    replaced = [stored(3, 5, "z"), stored(4, None, "z"), stored(-13, 5, "z")]
    store = CommentStore(spark, str(tmp_path), range_ids=10, partitions=8)
    store.add_stored(spark.createDataFrame(unchanged + replaced, COMMENT_SCHEMA))

    upserts = [(3, 5, "b"), (4, None, None), (-13, 6, ""), (31, None, None)]
    superseded = [(1, None, "z"), (3, 5, "a"), (3, 5, None), (11, 4, "z")]
    lines = [
        comment(id_, body=body, retrieved_on=retrieved_on, author="ann")
        for id_, retrieved_on, body in upserts + superseded
    ] + [comment(None), "oops", ""]
    expected = [(*row, "stored") for row in unchanged] + [
        (*stored(*row), "archive") for row in upserts
    ]
    for batch in (lines * 2, lines, []):
        store.merge(create_lines_df(spark, batch))
        assert_rows(store.comments(), expected)

    written_partitions = [
        {p.name for p in tmp_path.glob(f"comments/commit={n}/part=*")}
        for n in (2, 3, 4)
    ]
    assert written_partitions == [{"part=0", "part=3", "part=7"}, set(), set()]
    assert_rows(store.quarantine().select("fault"), [("malformed",), ("no_id",)])


def test_monthly_files_are_discovered_recursively(spark, tmp_path):
    files = {"RC_2012-04.json": comment(1), "disk/2/2012/RC_2012-05.json": comment(2)}
    table = MonthlyTable(spark, f"{tmp_path}/table")
    assert table.ingest_folder(write_files(tmp_path / "archive", files)) == [
        "2012-04",
        "2012-05",
    ]


def test_files_are_counted_exactly_once_after_failure(
    spark, archive, tmp_path, stop_before_commit
):
    def run_count(pattern):
        files = f"{archive}/{pattern}"
        volume_path = f"{tmp_path}/volume"
        return raw_files.count_new_files(spark, files, volume_path, ["Ann Lee"])

    assert_rows(run_count("*/RC_2012-04.json"), [("Ann Lee", date(2012, 4, 1), 1)])
    stop_before_commit()
    with pytest.raises(InterruptedError):
        run_count("*/RC_*")
    for _ in range(2):
        assert_rows(
            run_count("*/RC_*"),
            [("Ann Lee", date(2012, month, 1), 2) for month in (4, 5)],
        )

"""Tests for the CLI and the shared workspace folder."""

from datetime import date
from types import SimpleNamespace

import pytest

from hustings import cli, workspace
from hustings.plans.communities import community_ranking
from hustings.plans.reports import daily_top_keywords
from tests.comparison import assert_rows
from tests.helpers import write_files


def test_cli_runs_job_with_options_and_saves_result(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = (
        "--community none --first-month 2012-01-15 --last-month 2012-02-01".split()
    )
    cli.main(["monthly_growth", odd_data, *options, "--save", f"{tmp_path}/growth"])
    saved_df = spark.read.parquet(f"{tmp_path}/growth")
    assert_rows(saved_df.select("posts", "previous_posts"), [(0, None), (0, 0)])


def test_cli_builds_data_folder_from_raw_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    # A synthetic comment and a snapshot taken at 02:00 UTC on 15 April 2016.
    files = {
        "RC_2012-05.json": '{"id": 1, "subreddit": "news"}\n',
        "keywords/k-1460685600000/part-00000": "rally\t4\n",
    }
    raw_dir = write_files(tmp_path / "raw", files)
    data_dir = f"{tmp_path}/data"
    cli.main(
        [
            "load_comments",
            f"{raw_dir}/RC_*",
            "--save",
            f"{data_dir}/forum_comments.parquet",
        ]
    )
    cli.main(
        [
            "load_lines",
            f"{raw_dir}/keywords",
            "--save",
            f"{data_dir}/snapshot_lines.parquet",
        ]
    )

    assert_rows(community_ranking(spark, data_dir), [(1, "news", 1, 1, 1)])
    chicago_keywords = daily_top_keywords(spark, data_dir, zone="America/Chicago")
    assert_rows(chicago_keywords, [(date(2016, 4, 14), 1, "rally", 4)])


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        ("yearly_mentions data --years 2011 2012", "years", [2011, 2012]),
        ("ingest_archive source target --strict", "strict", True),
        ("ingest_archive source target", "months", None),
        ("external_scorer_batches data --scorer builtins:sorted", "scorer", sorted),
    ],
)
def test_cli_options_are_parsed_to_parameter_types(command, name, value):
    assert getattr(cli.build_parser().parse_args(command.split()), name) == value


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (workspace.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert spark.conf.get(workspace.CHECKPOINT_SETTING, "hustings-") in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

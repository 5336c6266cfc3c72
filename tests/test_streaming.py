"""Tests that streaming results are consistent across batching, late data, replays and failures."""

import json
import os
import re
import shutil
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hustings.functions.times import HOUR
from hustings.operators import mentions, trends
from hustings.operators.filters import filter_by_tracked_terms
from hustings.operators.sentiment import Lexicon, score_sentiment
from hustings.operators.trends import Windows
from hustings.plans import raw_files, streams, streams_sql
from hustings.sources.sentiment_log import read_sentiment_log
from hustings.sources.tables import Tables
from hustings.streaming.feed import read_comment_stream, read_post_stream
from hustings.streaming.rollups import HourlyKeywords, TweetCapture
from hustings.streaming.saved_state import PaneStore
from hustings.streaming.stateful import MentionTotals
from hustings.streaming.trend_stream import TrendStream
from hustings.streaming.windows import ClosingWindows, FinalWindows, WindowCounts
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.helpers import read_part_lines, parse_naive_utc, parse_utc, write_files

STREAMED_TABLES = ("tweets", "forum_comments", "snapshot_lines")


def tweet(text, posted, received=None):
    """Return a JSON line for a synthetic tweet dated 15 April 2016."""
    times = {
        "ts": f"2016-04-15T{posted}Z",
        "received_at": f"2016-04-15T{received or posted}Z",
    }
    return json.dumps({"id": 1, "text": text, **times}) + "\n"


def copy_stream_batch(src_dir: str, dst_dir: Path, part: int) -> None:
    """Copy one of the two part files of each streamed table into a data folder."""
    for name in STREAMED_TABLES:
        shutil.copy(
            f"{src_dir}/{name}.parquet/{part}.parquet",
            dst_dir / f"{name}.parquet/new{part}",
        )


@pytest.mark.parametrize(
    "name",
    [
        "trend_log_stream",
        "stream_to_peak_hours",
        "stream_top_hashtags",
        "stream_top_places",
        "stream_window_cardinalities",
        "stream_hourly_keywords",
        "stream_tweet_capture",
        "stream_classified_tweets",
        "stream_daily_keyword_rollup",
        "stream_candidate_mentions",
    ],
)
def test_restart_with_late_rows_matches_single_run(spark, odd_data, tmp_path, name):
    static_tables = odd_tables.generate_edge_case_tables() | dict.fromkeys(
        STREAMED_TABLES, ()
    )
    data_dir = odd_tables.write_tables(tmp_path / "data", static_tables)
    for part in (0, 1):
        copy_stream_batch(odd_data, Path(data_dir), part)
        result = getattr(streams, name)(spark, data_dir, output=f"{tmp_path}/job")
    assert_matches_sql(result, getattr(streams_sql, name.upper()), odd_data)


@pytest.mark.parametrize(("length", "slide"), [(3, 3), (12, 1), (5, 2)])
def test_window_counts_match_brute_force(spark, length, slide):
    seconds = [-7, 0, 0, 1, 5, 6, 30]
    tweets = spark.createDataFrame(
        [(second, "#a") for second in seconds], ["second", "text"]
    )
    windows = Windows(length, slide, time="ts")
    panes = trends.pane_counts(
        tweets.withColumn("ts", F.timestamp_seconds("second")),
        windows,
        kinds=["hashtags"],
    )
    expected = Counter(
        end
        for second in seconds
        for end in range(-60, 60, slide)
        if end - length <= second < end
    )
    counts = trends.window_counts(panes, windows)
    assert_rows(
        counts.select(F.unix_seconds("window_end"), "n"), list(expected.items())
    )
    pane_starts = [second - second % windows.pane_length for second in seconds]
    assert windows.ends_holding(pane_starts) == set(expected)


@pytest.fixture
def odd_panes(spark):
    """Return pane counts with gaps, ties, duplicate rows, zeros and nulls."""
    rng = Random(3)
    values = (
        [None, *range(-20, 60)],
        [None, *"abcdefg"],
        [0, 1, 1, 2],
        [None, None, 0, 5],
    )
    rows = [tuple(map(rng.choice, values)) for _ in range(150)]
    panes = spark.createDataFrame(
        rows + rows[:20], "pane long, item string, n long, tags long"
    )
    return panes.withColumn("pane", F.timestamp_seconds("pane"))


@pytest.mark.parametrize(("length", "slide"), [(1, 1), (12, 1), (5, 2)])
def test_running_totals_match_pane_sums_per_window(odd_panes, length, slide):
    windows = Windows(length, slide)
    expected = windows.assign(odd_panes).groupBy("window_end", "item").sum("n", "tags")
    assert_rows(
        windows.totals(odd_panes, ["item"], ["n", "tags"]),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize(("length", "slide"), [(12, 1), (25, 10)])
def test_early_pruning_preserves_top_items(spark, length, slide):
    rng, windows = Random(7), Windows(length, slide)
    values = (
        range(0, 30, 5),
        ["hashtags", "tweets"],
        [f"item{n}" for n in range(200)],
        [1, 1, 2],
    )
    rows = [tuple(map(rng.choice, values)) for _ in range(600)]
    panes = spark.createDataFrame(rows, "pane long, kind string, item string, n long")
    panes = panes.withColumn("pane", F.timestamp_seconds("pane"))
    full = trends.window_counts(panes, windows)
    pruned = trends.window_counts(panes, windows, top=3)
    assert pruned.count() < full.count() / 2
    expected = collect_sorted_rows(trends.window_top_items(full, "tweets", 3))
    assert_rows(trends.window_top_items(pruned, "tweets", 3), expected)


def test_late_tweet_rewrites_only_affected_partitions(spark, tmp_path):
    windows = Windows(3 * HOUR, HOUR)
    job = WindowCounts(spark, f"{tmp_path}/job", windows=windows, kinds=["hashtags"])
    on_time_tweets = tweet("gask #a", "01:30:00") + tweet("gask #a", "05:00:00")
    on_time_tweets += tweet("gask #b", "20:00:00")
    feed = write_files(
        tmp_path / "feed", {"1.json": on_time_tweets, "2.json": "not a tweet\n"}
    )
    job.run(read_post_stream(spark, feed, ["gask"], files_per_batch=1))
    initial_files = set(tmp_path.glob("job/table/*/part-*"))

    write_files(tmp_path / "feed", {"3.json": tweet("gask #a", "03:59:59")})
    os.utime(tmp_path / "feed/3.json", (0, 0))
    counts = job.refreshed(read_post_stream(spark, feed, ["gask"]))
    counts_by_hour = {end.hour: n for end, _, _, n in collect_sorted_rows(counts)}
    assert counts_by_hour == {
        2: 1,
        3: 1,
        4: 2,
        5: 1,
        6: 2,
        7: 1,
        8: 1,
        21: 1,
        22: 1,
        23: 1,
    }
    assert len(initial_files - set(tmp_path.glob("job/table/*/part-*"))) == 2
    assert_rows(job.quarantine().select("line"), [("not a tweet",)])


@pytest.mark.parametrize("published", [False, True])
def test_failed_batch_is_replayed_without_duplicates(
    spark, odd_data, tmp_path, published
):
    class FailingWindowCounts(WindowCounts):
        def publish(self, panes, periods):
            if published:
                super().publish(panes, periods)
            raise InterruptedError

    tables = Tables(spark, odd_data)
    with pytest.raises(StreamingQueryException):
        FailingWindowCounts(spark, str(tmp_path)).run(tables.stream("tweets"))
    counts = WindowCounts(spark, str(tmp_path)).refreshed(tables.stream("tweets"))
    expected = trends.window_counts(
        trends.pane_counts(tables.read("tweets"), Windows()), Windows()
    )
    assert_rows(counts, collect_sorted_rows(expected))


def test_replayed_batch_merges_into_previous_pane_state(spark, tmp_path):
    job = ClosingWindows(
        spark, str(tmp_path), windows=Windows(HOUR, HOUR), kinds=["hashtags"]
    )
    for batch_id, hour in [(0, 1), (1, 1), (1, 1), (2, 5), (2, 5)]:
        received_at = F.lit(parse_utc(f"2016-04-15 {hour:02}:30")).alias("received_at")
        job.process(
            spark.range(1).select(received_at, F.lit("#a").alias("text")), batch_id
        )
    assert_rows(
        job.read().select("window_end", "n"), [(parse_naive_utc("2016-04-15 02:00"), 2)]
    )


def test_backlog_is_partitioned_by_day_and_later_batches_write_only_updated_panes(
    spark, tmp_path
):
    store = PaneStore(spark, str(tmp_path), "pane timestamp, n bigint")
    pane_starts = set(range(-24 * 3600, 48 * 3600, 3600))

    def write_batch(batch_id, panes, n):
        df = spark.createDataFrame(
            [(start, n) for start in panes], "start bigint, n bigint"
        )
        df = df.select(F.timestamp_seconds("start").alias("pane"), "n")
        store.write(df, batch_id, spared=store.newest(panes, batch_id))

    def read_state_before(batch_id):
        versions = store.newest({-3600, 0, 7200, 48 * 3600}, batch_id)
        return store.read(versions).select(F.unix_seconds("pane"), "n")

    for _ in range(2):
        write_batch(0, pane_starts, 1)
    backlog_files = set(tmp_path.rglob("part-*"))
    assert len(backlog_files) == 3
    for _ in range(2):
        write_batch(1, {0}, 5)
    assert len(set(tmp_path.rglob("part-*")) ^ backlog_files) == 1
    assert_rows(read_state_before(0), [])
    assert_rows(read_state_before(1), [(-3600, 1), (0, 1), (7200, 1)])
    assert_rows(read_state_before(2), [(-3600, 1), (0, 5), (7200, 1)])


def test_micro_batches_limit_file_reads_and_write_each_window_once(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    written_periods, input_file_counts = [], []

    class TrendStreamSpy(TrendStream):
        def publish(self, panes, periods):
            written_periods.extend(periods)
            input_file_counts.append(len(panes.inputFiles()))
            super().publish(panes, periods)

    for i in range(30):
        name = f"{i:02}.json"
        time = f"{i // 6:02}:{i % 6}0:00"
        feed = write_files(tmp_path / "feed", {name: tweet("gask #a", time)})
        os.utime(tmp_path / "feed" / name, (i, i))
    job = TrendStreamSpy(
        spark, f"{tmp_path}/job", windows=Windows(2 * HOUR, HOUR), kinds=["hashtags"]
    )
    counts = job.refreshed(read_post_stream(spark, feed, ["gask"], files_per_batch=1))

    assert [n for *_, n in collect_sorted_rows(counts)] == [6, 12, 12, 12, 12, 6]
    assert len(written_periods) == len(set(written_periods)) == 6
    assert max(input_file_counts) <= 4
    assert len(list(tmp_path.glob("job/panes/*/*/part-*"))) == 2 * 5


def test_tweet_capture_rewrites_only_affected_hourly_partition(spark, tmp_path):
    job = TweetCapture(spark, f"{tmp_path}/job")
    files_by_run = []
    for i, times in enumerate([["09:00:00", "10:00:00"], ["10:30:00"]]):
        content = "".join(tweet("gask", time) for time in times)
        feed = write_files(tmp_path / "feed", {f"{i}.json": content})
        job.run(read_post_stream(spark, feed, ["gask"]))
        files_by_run.append(set(tmp_path.glob("job/table/*/part-*")))
    assert (len(files_by_run[0] & files_by_run[1]), job.read().count()) == (1, 3)


def test_trend_stream_writes_snapshots_and_parseable_log(spark, odd_data, tmp_path):
    batches = [
        tweet("The GOOD\tGask #a #b", "14:10:00") + tweet("no tag, gask", "14:20:00"),
        tweet("gask bad #b", "14:59:59") + tweet("untracked #c", "14:30:00"),
    ]
    for i, content in enumerate(batches):
        root = write_files(tmp_path, {f"feed/{i}.json": content, "stop.txt": "THE\n"})
        raw_files.follow_trends(
            spark,
            f"{root}/feed",
            f"{root}/stop.txt",
            f"{root}/job",
            length=HOUR,
            lexicon=f"{odd_data}/sentiment_lexicon.parquet",
        )

    def read_snapshot(kind):
        return read_part_lines(
            tmp_path / f"job/snapshots/kind={kind}/window_ms=1460732400000"
        )

    assert read_snapshot("hashtags") == ["#b\t2", "#a\t1"]
    assert read_snapshot("keywords") == ["good\t2", "bad\t1"]
    assert read_snapshot("places") == ["None\t3"]
    assert read_snapshot("tweets") == ["the good gask #a #b\t2 ", "gask bad #b\t1 "]
    assert read_part_lines(tmp_path / "job/log") == [
        "Fri Apr 15 10:00:00 CDT 2016",
        *["hashtags\t2", "places\t1", "keywords\t2", "tweets\t2"],
        "the good gask #a #b\t2\t0.458831",
        "gask bad #b\t1\t-0.458831",
    ]
    entries = read_sentiment_log(spark, f"{root}/job/log").select("logged_at", "n")
    assert_rows(
        entries,
        [
            (parse_naive_utc("2016-04-15 15:00"), 2),
            (parse_naive_utc("2016-04-15 15:00"), 1),
        ],
    )


def test_late_tweet_updates_snapshots_of_all_overlapping_windows(spark, tmp_path):
    windows = Windows(3 * HOUR, HOUR)
    job = TrendStream(spark, f"{tmp_path}/job", windows=windows, kinds=["hashtags"])
    on_time_tweets = tweet("gask #a", "01:30:00") + tweet("gask #a", "05:00:00")
    for i, content in enumerate([on_time_tweets, tweet("gask #a", "03:59:59")]):
        feed = write_files(tmp_path / "feed", {f"{i}.json": content})
        job.run(read_post_stream(spark, feed, ["gask"]))
    expected_counts = {2: 1, 3: 1, 4: 2, 5: 1, 6: 2, 7: 1, 8: 1}
    assert_rows(
        job.saved_snapshots().select("window_end", "n"),
        [
            (parse_naive_utc(f"2016-04-15 {hour:02}:00"), n)
            for hour, n in expected_counts.items()
        ],
    )


def test_redelivered_tweet_is_deduplicated(spark, tmp_path):
    for i, received in enumerate(["23:00:00", "10:00:01"]):
        files = {f"{i}.json": tweet("gask wins", "10:00:00", received)}
        feed = write_files(tmp_path / "feed", files)
        captured = raw_files.capture_tweets(spark, feed, f"{tmp_path}/job")
    posted = parse_naive_utc("2016-04-15 10:00:00")
    first_received = parse_naive_utc("2016-04-15 10:00:01")
    assert_rows(captured, [(1, posted, "gask wins", first_received, 2)])


def test_job_with_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    feed = write_files(
        tmp_path / "feed", {"1.json": tweet("gask wins", "10:00:00", "10:10:00")}
    )
    job = HourlyKeywords(spark, f"{tmp_path}/job")
    query = job.start(read_post_stream(spark, feed, ["gask"]), trigger="1 second")
    try:
        query.processAllAvailable()
        write_files(
            tmp_path, {"2.json": tweet("gask loses", "10:00:00", "10:10:00.000001")}
        )
        (tmp_path / "feed/2.json").hardlink_to(tmp_path / "2.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("keyword", "n"), [("gask", 1), ("wins", 1)])
    assert_rows(job.late_tweets().select("text"), [("gask loses",)])


def test_restart_reuses_original_model(spark, tmp_path):
    def build_tables(label):
        posted = parse_utc("2016-04-15 10:00")
        return {
            "labeled_texts": [(1, label, None, "gask wins")],
            "tweets": [(1, posted, posted, None, "gask wins", None, None)],
        }

    data_dir = odd_tables.write_tables(tmp_path / "data", build_tables(0.0))
    streams.stream_classified_tweets(spark, data_dir, output=f"{tmp_path}/job")
    new_dir = odd_tables.write_tables(tmp_path / "later", build_tables(1.0))
    shutil.copy(
        f"{new_dir}/labeled_texts.parquet/0.parquet",
        f"{data_dir}/labeled_texts.parquet",
    )
    copy_stream_batch(new_dir, Path(data_dir), 0)
    result = streams.stream_classified_tweets(spark, data_dir, output=f"{tmp_path}/job")
    assert_rows(result, [(parse_naive_utc("2016-04-15 10:00"), 0, 2)])


def test_closed_windows_are_written_once_and_not_updated_by_late_data(spark, tmp_path):
    data_dir = odd_tables.write_tables(tmp_path / "data", {})
    times = [
        parse_utc(f"2016-04-{time}")
        for time in ("15 01:00", "15 01:30", "16 00:05", "16 01:10")
    ]
    rows = [(1, time, time, None, "gask #a", None, None) for time in times]
    src_dir = odd_tables.write_tables(tmp_path / "source", {"tweets": rows})
    for part in (0, 1):
        copy_stream_batch(src_dir, Path(data_dir), part)
        closed_windows = streams.stream_closed_windows(
            spark, data_dir, output=f"{tmp_path}/job"
        )
    window_ends = [parse_naive_utc(f"2016-04-15 {hour:02}:00") for hour in range(2, 14)]
    window_ends.append(parse_naive_utc("2016-04-16 01:00"))
    hashtags = closed_windows.filter(F.col("kind") == "hashtags").select(
        "window_end", "n"
    )
    assert_rows(hashtags, [(end, 1) for end in window_ends])
    late_tweets = FinalWindows(spark, f"{tmp_path}/job").late_tweets()
    assert_rows(late_tweets.select("ts"), [(parse_naive_utc("2016-04-15 01:30"),)])


def test_aggregates_mentions_from_streamed_archive_files(spark, odd_data, tmp_path):
    job = MentionTotals(
        spark,
        f"{tmp_path}/job",
        candidates=Tables(spark, odd_data).read("candidates"),
        years=[2012],
    )
    for created_utc in (1336000060, 1336000000):
        record = {"author": "ann", "created_utc": created_utc, "body": "J.R. Osztévane"}
        feed = write_files(
            tmp_path / "feed", {f"2012/{created_utc}.json": json.dumps(record)}
        )
        query = job.start(read_comment_stream(spark, feed))
        query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert not re.search("Python|Arrow", query._jsq.explainInternal(False))
    assert_rows(
        job.read(),
        [("J.R. Osztévane", 2012, 2, 1, parse_naive_utc("2012-05-02 23:07:40"))],
    )


def test_streams_support_names_and_lexicons_above_inline_limit(
    spark, odd_data, lexicon, tmp_path
):
    tables = Tables(spark, odd_data)
    filler_names = [f"Nobody {i}" for i in range(mentions.MAX_INLINE_NAMES)]

    def tag_and_score(comments, names, sentiment_lexicon):
        tagged = mentions.with_mentions(
            comments, mentions.candidate_table(spark, names)
        )
        return score_sentiment(tagged, "body", sentiment_lexicon).select(
            "id", "mentions", "tone"
        )

    large_lexicon = Lexicon(tables.read("sentiment_lexicon"), max_inline_words=0)
    stream = tag_and_score(
        tables.stream("forum_comments"), ["Gask", *filler_names], large_lexicon
    )
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/rows", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    expected = collect_sorted_rows(tag_and_score(tables.comments(), ["Gask"], lexicon))
    assert_rows(spark.read.parquet(f"{tmp_path}/rows"), expected)


def test_per_tweet_counts_include_tweets_without_hashtags(spark, odd_data):
    tweets = filter_by_tracked_terms(Tables(spark, odd_data).read("tweets"), ["gask"])
    panes = trends.pane_counts(tweets, Windows(), kinds=["places"], per_hashtag=False)
    assert_rows(
        trends.window_counts(panes, Windows()).agg(F.sum("n")), [(12 * tweets.count(),)]
    )

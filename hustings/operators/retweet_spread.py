"""Volume and timing metrics for each retweeted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import fingerprint
from hustings.functions.times import HOUR, utc_hour
from hustings.functions.tweets import retweeted_account
from hustings.workspace import stage

_TIME_BUCKET_SIZES_MICROS = (HOUR * 1_000_000, 1_000_000, 1)


def _weighted_median_times(ts_counts: DataFrame) -> DataFrame:
    """Return `half_at` per `key`: the earliest `ts` where cumulative `n` reaches half its total.

    The search narrows from hour to second to microsecond buckets. A task sorts only the bucket
    counts of one level, never all the retweets of a viral text.
    """
    df = ts_counts.withColumns(
        {"time": F.unix_micros("ts"), "needed": F.lit(None).cast("bigint")}
    )
    key_window = Window.partitionBy("key")
    for bucket_size in _TIME_BUCKET_SIZES_MICROS:
        df = df.withColumn("start", F.col("time") - F.pmod("time", F.lit(bucket_size)))
        bucket_counts = df.groupBy("key", "needed", "start").agg(F.sum("n").alias("n"))
        median_rank = F.coalesce("needed", F.ceil(F.sum("n").over(key_window) / 2))
        preceding_count = F.sum("n").over(key_window.orderBy("start")) - F.col("n")
        bucket_counts = bucket_counts.withColumn(
            "needed", median_rank - preceding_count
        )
        median_buckets = stage(bucket_counts.filter("needed BETWEEN 1 AND n").drop("n"))
        df = df.drop("needed").join(median_buckets, ["key", "start"])
    return median_buckets.select("key", F.timestamp_micros("start").alias("half_at"))


def compute_retweet_spread(tweets: DataFrame) -> DataFrame:
    """Deduplicate redelivered retweets and aggregate them to one row per lowercased `text`.

    Each row has the retweeted `account`, the number of `retweets`, their first, median and last
    timestamps, and the peak UTC hour. Ties go to the earliest hour.
    """
    retweets = tweets.filter(retweeted_account("text").isNotNull()).select(
        "id", "ts", "text"
    )
    ts_counts = stage(
        retweets.distinct()
        .groupBy(
            F.lower("text").alias("text"),
            retweeted_account("text").alias("account"),
            "ts",
        )
        .agg(F.count("*").alias("n"))
        .withColumn("key", fingerprint("text"))
    )
    hourly_counts = ts_counts.groupBy(
        "key", "text", "account", utc_hour("ts").alias("hour")
    ).agg(F.sum("n").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    text_stats = hourly_counts.groupBy("key", "text", "account").agg(
        F.sum("n").alias("retweets"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min_by("hour", F.struct(-F.col("n"), "hour")).alias("peak_hour"),
        F.max("n").alias("peak_retweets"),
    )
    time_cols = "first_seen", "half_at", "last_seen", "peak_hour"
    with_median = text_stats.join(
        _weighted_median_times(ts_counts.select("key", "ts", "n")), "key"
    )
    return with_median.select(
        "text", "account", "retweets", *time_cols, "peak_retweets"
    )

"""Pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the data directory.
Null, empty and very long texts pass the three filters like any clean document, and extra columns
are preserved. Duplicate rows that contain words are deduplicated. Empty input produces empty
output. See the operator docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.llm.decontamination import drop_contaminated
from hustings.llm.jaccard_join import drop_near_duplicates
from hustings.llm.jobs import N_SHARDS, TOXICITY_THRESHOLD, standard_mix, toxicity_model
from hustings.llm.mixing import resample_by_mix
from hustings.llm.sharding import assign_shards
from hustings.llm.shingles import JaccardSimilarity
from hustings.llm.tables import read_table
from hustings.llm.toxicity import drop_toxic
from hustings.workspace import StagingSlot


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on 5-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target weight of each source.

    Upsampled copies keep their original id. Documents with no words or no id are dropped.
    """
    return resample_by_mix(docs, standard_mix(docs))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a `shard` and a `slot` within that shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    staging_slot = StagingSlot(spark)
    for _, step in STAGES:
        docs = staging_slot.stage(step(spark, docs, sf_dir))
    return docs

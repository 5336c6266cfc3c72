"""Jobs that run the corpus operators on a data directory with this project's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import warc
from hustings.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from hustings.llm.decontamination import find_contamination
from hustings.llm.jaccard_join import JaccardJoin
from hustings.llm.mixing import Mix, cyclic_weights, mix_sources
from hustings.llm.neighbours import VectorIndex
from hustings.llm.sharding import assign_shards, stored_size
from hustings.llm.shingles import JaccardSimilarity
from hustings.llm.substring_dedup import remove_repeated_passages
from hustings.llm.tables import read_table
from hustings.llm.tasks import to_utf8_bytes
from hustings.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from hustings.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_site_list,
    mine_url_rules,
    build_site_table,
)
from hustings.workspace import create_scratch_folder

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose 4-word shingles have at least 85% Jaccard similarity."""
    similarity = JaccardSimilarity(shingle_words=4, percent=85)
    return JaccardJoin(read_table(spark, data_dir, "documents"), similarity).groups()


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is divisible by `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_stride == 0)
    index = VectorIndex(embeddings)
    calibration = index.calibrate(queries, k)
    neighbours = index.search(queries, k, calibration.leaf_visits)
    return neighbours.withColumn("calibrated_recall", F.lit(calibration.recall))


def standard_mix(documents: DataFrame) -> Mix:
    """Mix sources by `SOURCE_WEIGHTS` to the input's word count, using at most three epochs."""
    return mix_sources(
        documents, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a third for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and whether it was `held_out` from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    n_clauses = F.size("clauses").alias("n_clauses")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, n_clauses
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot and checksum. Shards are balanced by size in bytes."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        stored_size("text").alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(documents, n_shards)
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and digests."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 13-gram overlap with the benchmark and the items it matches."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    contamination = F.col("contamination")
    return find_contamination(*tables).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(contamination["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(contamination["items"], ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    template = ChatTemplate()
    parsed = format_conversations(conversations, template).withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss": extract_loss_text(F.col("segments"), template),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "status",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by `SITE_RULES`, falling back to rules mined from the pages it covers."""
    pages = read_table(spark, data_dir, "pages")
    sites = build_site_table(spark, SITE_RULES)
    return classify_urls(pages, sites, mine_url_rules(label_by_site_list(pages, sites)))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read the records back by index."""
    output_dir = output_dir or create_scratch_folder(spark, "warc")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{output_dir}/monolithic"
    )
    warc.normalise_archives(spark, f"{output_dir}/monolithic", f"{output_dir}/seekable")
    records = warc.read_records(warc.read_index(spark, f"{output_dir}/seekable"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

"""Sentence segmentation and part-of-speech tagging jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import pos
from hustings.operators.context_tagger import ContextTagger
from hustings.operators.segmentation import segment_corpus
from hustings.plans.study import COMMUNITY, TARGET, community_mentions, target_comments
from hustings.sources.csv_files import write_csv
from hustings.sources.models import has_model, load_tagger, save_tagger
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan, stage


def corpus_segmentation(
    spark: SparkSession, data: str, *, level: str = "sentence"
) -> DataFrame:
    """Segment the corpus by `paragraph`, `sentence` or `token`, with positions in each file."""
    documents = repartition_small_scan(Tables(spark, data).read("corpus_files"))
    return segment_corpus(documents.select("file_id", "text"), level)


def comment_pos_tagging(
    spark: SparkSession, data: str, *, community: str = COMMUNITY, target: str = TARGET
) -> DataFrame:
    """Assign a part-of-speech tag to each token in a community's comments containing `target`."""
    tables = Tables(spark, data)
    comments = target_comments(tables, community, target).select("id", "body")
    return pos.tag_pos(comments, "body", tables.read("tag_lexicon"))


def candidate_pos_counts(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    tags: Sequence[str] = ("NN", "VBG", "JJ"),
) -> DataFrame:
    """Return full noun, gerund and adjective counts for the comments mentioning each candidate."""
    tables = Tables(spark, data)
    mentions = community_mentions(tables, community)
    counts = pos.count_tagged_words(mentions, tables.read("tag_lexicon"), ["candidate"])
    return pos.filter_terms_by_pos(counts, tags, tables.read("stopwords"))


def _load_or_train_tagger(
    spark: SparkSession, tables: Tables, folder: str | None
) -> ContextTagger:
    """Load the tagger from `folder`, training and saving one first if none exists."""
    folder = folder or create_scratch_folder(spark, "tagger")
    if not has_model(spark, folder):
        sentences = tables.read("tagged_sentences")
        lexicon = tables.read("tag_lexicon")
        save_tagger(ContextTagger.train(sentences, lexicon), folder)
    return load_tagger(spark, folder)


def context_pos_tagging(
    spark: SparkSession, data: str, *, model: str | None = None
) -> DataFrame:
    """Tag the full archive with a context-aware model and count each (token, tag) pair.

    `listed_tag` is null for words missing from the lexicon, and differs from `tag` where the
    model overrides the lexicon. Noun and adjective counts are in the `NN` and `JJ` rows. The model
    is stored in the `model` folder, and is trained on the hand-tagged sentences if missing.
    """
    tables = Tables(spark, data)
    return _load_or_train_tagger(spark, tables, model).tag_counts(
        repartition_small_scan(tables.comments()), "body"
    )


def candidate_context_terms(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    k: int = 15,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count each word's uses as a noun, gerund and adjective per mentioned candidate.

    Full comments are tagged as in `context_pos_tagging` before stop words are removed. Each
    candidate's top `k` words per part of speech are exported to `top_terms` under `output`.
    """
    tables = Tables(spark, data)
    group_cols = ["candidate"]
    tagger = _load_or_train_tagger(spark, tables, model)
    tag_counts = tagger.tag_counts(
        community_mentions(tables, community), "body", group_cols
    )
    term_counts = stage(
        pos.count_terms(tag_counts, tables.read("stopwords"), group_cols)
    )
    top_terms = pos.top_terms(term_counts, group_cols, k).orderBy(
        *group_cols, "kind", "rank"
    )
    write_csv(top_terms, f"{output or create_scratch_folder(spark, 'terms')}/top_terms")
    return term_counts

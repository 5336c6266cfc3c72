"""URL filtering with a site allow/block list, falling back to association rules.

FP-growth mines the sets of URL tokens associated with a label, following Liu, Hsu and Ma (1998).
Each rule is indexed by its rarest token, so a URL is only compared with the rules indexed by one
of its own tokens.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal, literal_table
from hustings.functions.text import extract_all_matches
from hustings.workspace import StagingSlot, stage

ALLOW, BLOCK = "allow", "block"
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
# Prevents floating-point rounding from dropping a candidate that is exactly at a threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def url_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_tokens(url: Column | str) -> Column:
    """Extract distinct lowercase alphabetic tokens, prefixed by URL component, e.g. `host:shop`."""

    def tokenize(group: int, prefix: str) -> Column:
        words = extract_all_matches(
            F.lower(F.regexp_extract(url, _URL, group)), r"\p{L}+"
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    tokens = F.concat(tokenize(1, "host:"), tokenize(2, "path:"), tokenize(3, "query:"))
    return F.coalesce(F.array_sort(F.array_distinct(tokens)), F.array())


def build_site_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A table of `site_host`, `site_path` and `verdict`, from names like `example.com/en/`."""
    entries = F.explode(nested_literal(verdicts, "map<string, string>")).alias(
        "site", "verdict"
    )
    return literal_table(spark, entries).select(
        F.substring_index("site", "/", 1).alias("site_host"),
        F.regexp_replace("site", "^[^/]*", "").alias("site_path"),
        "verdict",
    )


def _join_matching_sites(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each URL to the site entries that match its host (or parent domain) and path prefix."""
    max_depth = sites.agg(F.max(F.size(F.split("site_host", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    return (
        urls.withColumn("host", url_host("url"))
        .withColumn("site_host", F.explode(F.array_distinct(domains)))
        .join(sites.select("site_host", "site_path", "verdict"), "site_host")
        .filter(F.startswith(url_path("url"), "site_path"))
        .withColumn("rule", F.concat("site_host", "site_path"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules whose `antecedent` is a subset of `tokens`, using the inverted index."""
    candidates = df.withColumn("key", F.explode("tokens")).join(rules, "key")
    return candidates.filter(F.size(F.array_except("antecedent", "tokens")) == 0)


def _ranked_verdict(
    tier: int, strength: Column, rule: Column, verdict: Column
) -> Column:
    """Build a verdict struct that sorts by tier, then strength; block outranks allow on ties."""
    fields = F.lit(tier), strength.cast("double"), verdict, rule.cast("string")
    names = "tier", "strength", "verdict", "rule"
    return F.struct(*(f.alias(n) for f, n in zip(fields, names, strict=True))).alias(
        "opinion"
    )


def _site_list_verdict() -> Column:
    return _ranked_verdict(2, F.length("rule"), F.col("rule"), F.col("verdict"))


def label_by_site_list(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return training labels (`url`, `verdict`) for the pages that match the site list."""
    matched = _join_matching_sites(pages.select("page_id", "url"), sites)
    verdict = F.max(_site_list_verdict())["verdict"].alias("verdict")
    return matched.groupBy("page_id", "url").agg(verdict).drop("page_id")


def _group_equivalent_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Group frequent tokens that always co-occur into `twins`, with the smallest as `token`."""
    fingerprint = F.bit_xor(F.xxhash64("example")).alias("holders")
    return (
        examples.select("example", "n", F.explode("tokens").alias("twin"))
        .groupBy("twin")
        .agg(F.sum("n").alias("uses"), fingerprint)
        .filter(F.col("uses") >= min_count)
        .groupBy("uses", "holders")
        .agg(F.min("twin").alias("token"), F.collect_list("twin").alias("twins"))
        .drop("holders")
    )


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Build one basket per example, with its `label`, count `n` and sorted frequent `tokens`."""
    return (
        examples.select("example", "label", "n", F.explode("tokens").alias("token"))
        .join(frequent_tokens.select("token"), "token")
        .groupBy("example", "label", "n")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .drop("example")
    )


def _mine_fp_growth_rules(
    baskets: DataFrame, fp_growth: FPGrowth, rule_tokens: int | None
) -> DataFrame:
    """Run FP-growth and return the `antecedent` and `verdict` of rules that predict a label."""
    items = F.array_append("tokens", F.col("label")).alias("items")
    transactions = baskets.select(items, F.explode(F.sequence(F.lit(1), "n"))).select(
        "items"
    )
    within_limit = F.size("antecedent") <= rule_tokens if rule_tokens else F.lit(True)
    with StagingSlot(baskets.sparkSession) as slot:
        rules = fp_growth.fit(slot.stage(transactions)).associationRules
        return stage(
            rules.select(F.array_sort("antecedent"), F.col("consequent")[0])
            .toDF("antecedent", "verdict")
            .filter(F.col("verdict").isin(ALLOW, BLOCK) & within_limit)
        )


def _explode_sub_antecedents(rules: DataFrame) -> DataFrame:
    """Explode each rule into its `shorter` antecedents, each with one token removed."""
    sub_antecedents = F.transform(
        "antecedent", lambda token: F.array_remove("antecedent", token)
    )
    return rules.withColumn("shorter", F.explode(sub_antecedents))


def _mine_long_basket_rules(
    baskets: DataFrame, is_long: Column, count_threshold: float, rule_tokens: int | None
) -> Iterator[DataFrame]:
    """Mine rules supported by more than `count_threshold` long baskets, level by level.

    Yields one DataFrame (`antecedent`, `verdict`) per antecedent length.

    Each token must exclude at least one basket with a different label. Otherwise the rule is just
    as confident without that token, as is any rule that extends it. For the same reason, a rule
    with no errors (`wrong` = 0) is not extended. Mining stops when no rule can be extended.
    """
    rule_cols = ["antecedent", "verdict"]
    empty_array = F.array().cast("array<string>")
    verdicts = F.explode(F.array(F.lit(ALLOW), F.lit(BLOCK)))
    candidates = baskets.select(empty_array, verdicts, "label", "n", is_long, "tokens")
    candidates = candidates.toDF(*rule_cols, "label", "n", "long", "rest")
    is_correct = F.expr("label = verdict")
    level_rules = None
    for length in count(1):
        candidates = candidates.select(
            "*", F.posexplode("rest").alias("place", "token")
        ).select(
            F.array_append("antecedent", F.col("token")).alias("antecedent"),
            "verdict",
            "label",
            "n",
            "long",
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
        counts = candidates.groupBy(rule_cols).agg(
            F.sum(F.when(is_correct & F.col("long"), F.col("n"))).alias("n"),
            F.sum(F.when(is_correct, 0).otherwise(F.col("n"))).alias("wrong"),
        )
        frequent = counts.filter(F.col("n") > count_threshold).drop("n")
        level_rules = stage(
            frequent
            if level_rules is None
            else _prune_non_improving_rules(frequent, level_rules)
        )
        yield level_rules.select(rule_cols)
        extendable = level_rules.filter("wrong > 0")
        if length == rule_tokens or extendable.isEmpty():
            return
        candidates = candidates.join(extendable, rule_cols, "semi")


def _prune_non_improving_rules(rules: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep rules for which removing any one token gives a rule in `parents` with more errors."""
    parents = parents.selectExpr(
        "antecedent AS shorter", "verdict", "wrong AS wrong_without"
    )
    pairs = (
        _explode_sub_antecedents(rules)
        .join(parents, ["shorter", "verdict"])
        .filter("wrong < wrong_without")
    )
    improvement_counts = pairs.groupBy(rules.columns).count()
    return improvement_counts.filter(F.col("count") == F.size("antecedent")).drop(
        "count"
    )


def _generate_candidate_rules(
    baskets: DataFrame,
    min_count: float,
    min_confidence: float,
    rule_tokens: int | None,
    basket_tokens: int,
) -> DataFrame:
    """Generate a superset of the confident, non-dominated rules supported by `min_count` baskets.

    Long baskets get a support budget of up to half of `min_count`. Rules that exceed the budget
    are mined from the long baskets. Any other rule gets its remaining support from short baskets,
    where FP-growth finds it with both thresholds lowered by the most the budget could contribute.
    """
    is_long = F.size("tokens") > basket_tokens
    basket_counts = Counter(dict(baskets.groupBy(is_long).sum("n").collect()))
    long_budget = min(basket_counts[True], min_count / 2)
    min_short_count = min_count - long_budget
    support = min(1.0, min_short_count / max(basket_counts[False], 1))
    confidence = (
        min_confidence * min_short_count / (min_count - min_confidence * long_budget)
    )
    fp_growth = FPGrowth(
        minSupport=support, minConfidence=confidence * _TOLERANCE_FACTOR
    )
    short_basket_rules = _mine_fp_growth_rules(
        baskets.filter(~is_long), fp_growth, rule_tokens
    )
    if basket_counts[True] <= long_budget:
        return short_basket_rules
    long_basket_rules = _mine_long_basket_rules(
        baskets, is_long, long_budget, rule_tokens
    )
    return reduce(DataFrame.union, long_basket_rules, short_basket_rules).distinct()


def _add_members_by_frequency(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Add `members`: the `frequent_tokens` rows for each antecedent's tokens, rarest first."""
    members = F.sort_array(F.collect_list(F.struct(*frequent_tokens.columns))).alias(
        "members"
    )
    tokens = rules.withColumn("token", F.explode("antecedent")).join(
        frequent_tokens, "token"
    )
    return tokens.groupBy(rules.columns).agg(members)


def _drop_dominated_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every rule on a proper subset of their tokens."""
    join_keys = ["antecedent", "confidence"]
    # Most long rules are dominated by a rule with one token fewer, which an equi-join can find.
    parents = rules.selectExpr("antecedent AS shorter", "confidence AS rival")
    dominated = (
        _explode_sub_antecedents(rules)
        .join(parents, "shorter")
        .filter("rival >= confidence")
    )
    rules = stage(rules.join(dominated.select(join_keys), join_keys, "anti"))
    remaining = rules.select(
        F.col("antecedent").alias("tokens"), F.col("confidence").alias("own")
    )
    dominated = _join_matching_rules(remaining, rules).filter(
        "antecedent != tokens AND confidence >= own"
    )
    return stage(
        rules.drop("key").join(
            dominated.select("tokens", "own").toDF(*join_keys), join_keys, "anti"
        )
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into every combination of equivalent tokens and add its index `key`."""
    max_length = rules.agg(F.max(F.size("antecedent"))).first()[0] or 1
    rules = _add_members_by_frequency(rules, frequent_tokens)
    choice_cols = [f"choice_{n}" for n in range(max_length)]
    for position, choice_col in enumerate(choice_cols):
        rules = rules.withColumn(
            choice_col, F.explode_outer(F.get("members.twins", position))
        )
    antecedent = F.array_sort(F.array_compact(F.array(*choice_cols))).alias(
        "antecedent"
    )
    key = F.col(choice_cols[0]).alias("key")
    return rules.select(antecedent, key, "verdict", "support", "confidence")


def mine_url_rules(
    labels: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    rule_tokens: int | None = None,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine all association rules from the full set of `labels` (`url`, `verdict`) and stage them.

    Each rule has an `antecedent` of tokens, an index `key`, a `verdict`, `support` and
    `confidence`. A rule is dropped if one on a proper subset of its tokens is at least as
    confident. Antecedent length is unlimited unless capped by `rule_tokens`.

    FP-growth is exponential in basket length, so tokens that always co-occur are mined as one
    item, and URLs that still have more than `basket_tokens` frequent tokens are mined level by
    level. Neither optimisation changes the result. Verdicts other than allow and block are
    ignored, duplicate rows each count, and empty input returns no rules.
    """
    if not 0 < min_support <= 1 or (rule_tokens is not None and rule_tokens < 1):
        raise ValueError("A rule needs a token, and a support above 0 and up to 1")
    spark = labels.sparkSession
    valid_labels = labels.filter(F.col("verdict").isin(ALLOW, BLOCK))
    with StagingSlot(spark) as slot:
        examples = slot.stage(
            valid_labels.select(url_tokens("url"), "verdict", F.spark_partition_id())
            .toDF("tokens", "label", "salt")
            .groupBy("tokens", "label", "salt")
            .agg(F.count("*").alias("n"))
            .select(
                F.monotonically_increasing_id().alias("example"), "tokens", "label", "n"
            )
        )
        total = examples.agg(F.sum("n")).first()[0] or 1
        min_count = min_support * total * _TOLERANCE_FACTOR
        frequent_tokens = stage(_group_equivalent_tokens(examples, min_count))
        baskets = slot.stage(_build_baskets(examples, frequent_tokens))
        candidates = _generate_candidate_rules(
            baskets, min_count, min_confidence, rule_tokens, basket_tokens
        )
        indexed = _add_members_by_frequency(candidates, frequent_tokens.drop("twins"))
        indexed = stage(
            indexed.select(*candidates.columns, F.col("members.token")[0].alias("key"))
        )

        n_correct = F.sum(F.when(F.col("label") == F.col("verdict"), F.col("n")))
        rules = slot.stage(
            _join_matching_rules(baskets, indexed)
            .groupBy("antecedent", "key", "verdict")
            .agg(
                (n_correct / total).alias("support"),
                (n_correct / F.sum("n")).alias("confidence"),
            )
            .filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )
        return stage(
            _expand_equivalent_tokens(_drop_dominated_rules(rules), frequent_tokens)
        )


def classify_urls(
    pages: DataFrame, sites: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) by the `sites` list, falling back to the mined `rules`.

    Returns `page_id`, `host`, `path`, the longest matching site entry as `rule`, and `verdict`.
    If only mined rules match, the most confident one sets the verdict, `mined_rule` and
    `confidence`. Ties resolve to block, and unmatched URLs get `default`.

    Null URLs and URLs without `://` have an empty host and path. Rows are deduplicated, a null ID
    is treated like any other ID, long URLs are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    page_cols, null = ["page_id", "url"], F.lit(None)
    urls = pages.select(page_cols)
    mined_verdict = _ranked_verdict(
        1, F.col("confidence"), F.array_join("antecedent", " "), F.col("verdict")
    )
    tokenized = urls.withColumn("tokens", url_tokens("url"))
    verdicts = (
        urls.select(*page_cols, _ranked_verdict(0, null, null, F.lit(default)))
        .union(_join_matching_rules(tokenized, rules).select(*page_cols, mined_verdict))
        .union(
            _join_matching_sites(urls, sites).select(*page_cols, _site_list_verdict())
        )
    )
    best = F.col("best")
    return (
        verdicts.groupBy(page_cols)
        .agg(F.max("opinion").alias("best"))
        .select(
            "page_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            F.when(best["tier"] == 2, best["rule"]).alias("rule"),
            best["verdict"].alias("verdict"),
            F.when(best["tier"] == 1, best["rule"]).alias("mined_rule"),
            F.when(best["tier"] == 1, best["strength"]).alias("confidence"),
        )
    )

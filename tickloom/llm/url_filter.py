"""Allow or block URLs using a curated list, falling back to mined association rules. No Python runs on executors."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import with_lookup
from tickloom.llm.staging import stage, stored
from tickloom.sources.tables import create_empty_df

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, site string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Prefix of the label item in a basket. It sorts after every token.
_VERDICT_PREFIX = "verdict:"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must meet ``min_support`` (a fraction of the labelled URLs), ``min_urls`` (a count) and ``min_confidence``.
    These are computed over all tokens of each URL, and rule length is unbounded. Spark's FP-growth enumerates every
    frequent itemset, and ``n`` shared tokens produce ``2 ** n`` of them. If there may be more than ``max_itemsets``,
    a pruned search finds the same rules by extending only the itemsets that can yield one.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.9
    max_itemsets: int = 10_000_000


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group_index)


def url_host() -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _url_part(2)


def url_site() -> Column:
    """Extract the last two labels of the host."""
    return F.substring_index(url_host(), ".", -2)


def url_tokens() -> Column:
    """Extract the distinct tokens of the host (top-level domain first), path and query, prefixed by URL component."""

    def tokenize(component: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(group_index)), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            F.reverse(tokenize("host", 1)), tokenize("path", 2), tokenize("query", 3)
        )
    )


def match_listed_rules(pages_df: DataFrame, listed_rules_df: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches the curated list.

    An entry (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest entry takes precedence, with ties going to block. Entries containing a null are ignored.
    """
    entries_df = listed_rules_df.select("host", "path", "verdict").dropna()
    max_labels = entries_df.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    rule = F.concat("host", "path")
    return (
        pages_df.select("url")
        .distinct()
        .select("url", url_host().alias("host"), url_path().alias("url_path"))
        .withColumn("host", F.explode(domains))
        .join(entries_df, "host")
        .filter(F.startswith("url_path", "path"))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


@stored
def mine_rules(
    labelled: DataFrame, settings: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules of the form ``tokens -> verdict`` from rows of ``url`` and ``verdict``.

    Input rows are deduplicated, and rows containing a null are dropped. A rule is pruned if it is no more confident
    than the same rule with one token removed. A rule supported by a single ``site`` applies only to that site; for
    all other rules that column is null. Returns no rules if there are too few labels.
    """
    urls_df = labelled.select("url", "verdict").dropna().distinct()
    baskets_df = stage(
        urls_df.select(
            url_tokens().alias("tokens"), url_site().alias("site"), "verdict"
        )
    )
    num_baskets = baskets_df.count()
    min_count = max(math.ceil(settings.min_support * num_baskets), settings.min_urls, 1)
    if num_baskets < min_count:
        return create_empty_df(labelled.sparkSession, RULE_SCHEMA)

    if (
        _count_frequent_token_subsets(baskets_df, min_count) / min_count
        <= settings.max_itemsets
    ):
        patterns_df = _mine_frequent_patterns(
            baskets_df, (min_count - 0.5) / num_baskets
        )
    else:
        paths_df = baskets_df.selectExpr(
            "CAST(array() AS array<string>) AS prefix",
            "tokens AS rest",
            "verdict",
            "1 AS urls",
        )
        patterns_df = _grow_patterns(_merge_paths(paths_df), min_count).select(
            "tokens", "covered", F.inline("verdicts")
        )
    confident_rules_df = (
        patterns_df.filter(F.col("freq") >= min_count)
        .selectExpr(
            "tokens",
            "verdict",
            "freq / covered AS confidence",
            f"freq / {num_baskets} AS support",
        )
        .filter(F.col("confidence") >= settings.min_confidence)
    )
    return _add_rule_sites(stage(_drop_redundant_rules(confident_rules_df)), baskets_df)


def _count_frequent_token_subsets(baskets_df: DataFrame, min_count: int) -> float:
    """Count candidate subsets across all baskets. Each frequent itemset is counted at least ``min_count`` times."""
    token_sets_df = baskets_df.groupBy("tokens").agg(F.count("*").alias("urls"))
    postings_df = token_sets_df.select(
        _hash_tokens(F.col("tokens")).alias("kind"),
        "urls",
        F.explode("tokens").alias("token"),
    )
    frequent_tokens_df = stage(
        postings_df.groupBy("token")
        .agg(F.sum("urls").alias("holders"))
        .filter(F.col("holders") >= min_count)
    )
    sizes_df = (
        postings_df.join(frequent_tokens_df, "token").groupBy("kind", "urls").count()
    )
    return sizes_df.selectExpr("sum(urls * pow(2, count + 1))").first()[0] or 0


def _mine_frequent_patterns(baskets_df: DataFrame, min_support: float) -> DataFrame:
    """Find frequent (``tokens``, ``verdict``) pairs, with their ``freq`` and the count of URLs ``covered`` by the tokens."""
    items_df = baskets_df.select(
        F.array_append("tokens", F.concat(F.lit(_VERDICT_PREFIX), "verdict")).alias(
            "items"
        )
    )
    num_partitions = int(
        baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    model = FPGrowth(minSupport=min_support, numPartitions=num_partitions).fit(items_df)
    itemsets_df = stage(
        model.freqItemsets.select(F.sort_array("items").alias("items"), "freq")
    )
    last_item = F.element_at("items", -1)
    with_verdict_df = itemsets_df.filter(last_item.startswith(_VERDICT_PREFIX)).select(
        F.array_remove("items", last_item).alias("tokens"),
        F.substr(last_item, F.lit(len(_VERDICT_PREFIX) + 1)).alias("verdict"),
        "freq",
    )
    return with_verdict_df.join(
        itemsets_df.selectExpr("items AS tokens", "freq AS covered"), "tokens"
    )


def _add_rule_sites(rules_df: DataFrame, baskets_df: DataFrame) -> DataFrame:
    token_sets_df = baskets_df.distinct().withColumn(
        "kind", _hash_tokens(F.col("tokens"))
    )
    supporting_matches_df = _find_matching_rules(token_sets_df, rules_df).filter(
        "verdict = rule.verdict"
    )
    sites_df = supporting_matches_df.groupBy("rule").agg(
        F.when(F.min("site") == F.max("site"), F.min("site")).alias("site")
    )
    return sites_df.select("rule.*", "site")


def _grow_patterns(paths_df: DataFrame, min_count: int) -> DataFrame:
    """Find the itemsets that can yield a rule, with the number of URLs ``covered`` and their ``verdicts``.

    This is the FP-growth recursion (Han, Pei and Yin, 2000), with the conditional pattern bases of each depth held in
    one DataFrame. Enumerating every frequent itemset would take ``2 ** n`` steps for URLs that share ``n`` tokens, so
    an itemset is not extended if its URLs all have the same verdict, or if it covers the same URLs with one token
    removed. This pruning loses no rules, because every superset is then equally confident with one token fewer.
    """
    itemset_dfs, frontier_df = [], None
    while True:
        extensions_df = paths_df.withColumn("token", F.explode("rest")).drop("rest")
        extensions_df = extensions_df.withColumn(
            "tokens", F.sort_array(F.array_append("prefix", F.col("token")))
        )
        frequent_df = _find_frequent_itemsets(extensions_df, min_count)
        itemset_dfs.append(
            stage(
                frequent_df
                if frontier_df is None
                else _filter_generator_itemsets(frequent_df, frontier_df)
            )
        )
        frontier_df = (
            itemset_dfs[-1].filter(F.size("verdicts") > 1).select("tokens", "covered")
        )
        if frontier_df.isEmpty():
            return reduce(DataFrame.unionByName, itemset_dfs)
        paths_df = _build_conditional_paths(extensions_df.join(frontier_df, "tokens"))


def _merge_paths(paths_df: DataFrame) -> DataFrame:
    """Merge paths with the same ``prefix``, ``rest`` and ``verdict``, summing URL counts and assigning each an id."""
    merged_df = paths_df.groupBy("prefix", "rest", "verdict").agg(
        F.sum("urls").alias("urls")
    )
    return stage(merged_df.withColumn("path", F.monotonically_increasing_id()))


def _find_frequent_itemsets(extensions_df: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets that occur in at least ``min_count`` URLs with the same verdict."""
    return (
        extensions_df.groupBy("tokens", "verdict")
        .agg(F.sum("urls").alias("freq"))
        .groupBy("tokens")
        .agg(
            F.sum("freq").alias("covered"),
            F.collect_list(F.struct("verdict", "freq")).alias("verdicts"),
        )
        .filter(F.array_max("verdicts.freq") >= min_count)
    )


def _filter_generator_itemsets(
    itemsets_df: DataFrame, frontier_df: DataFrame
) -> DataFrame:
    """Keep the itemsets whose leave-one-out subsets are all in ``frontier_df`` and all cover more URLs."""
    return (
        itemsets_df.withColumn("others", _explode_leave_one_out_subsets())
        .join(frontier_df.selectExpr("tokens AS others", "covered AS wider"), "others")
        .filter("covered < wider")
        .groupBy("tokens", "covered")
        .agg(F.first("verdicts").alias("verdicts"), F.count("*").alias("subsets"))
        .filter(F.col("subsets") == F.size("tokens"))
        .drop("subsets")
    )


def _build_conditional_paths(extensions_df: DataFrame) -> DataFrame:
    """Move each token of a path into its prefix, keeping only more frequent tokens so each itemset is visited once."""
    conditional_paths_df = (
        extensions_df.groupBy("path", "prefix", "verdict", "urls")
        .agg(
            F.sort_array(F.collect_list(F.struct("covered", "token")))["token"].alias(
                "rest"
            )
        )
        .select("*", F.posexplode("rest").alias("at", "token"))
        .withColumn("prefix", F.array_append("prefix", F.col("token")))
        .withColumn("rest", F.slice("rest", F.col("at") + 2, F.size("rest")))
    )
    return _merge_paths(conditional_paths_df.filter(F.size("rest") > 0))


def _explode_leave_one_out_subsets() -> Column:
    return F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    subrules_df = rules_df.selectExpr(
        "tokens AS others", "verdict", "confidence AS rival"
    )
    return (
        rules_df.withColumn("others", _explode_leave_one_out_subsets())
        .join(subrules_df, ["others", "verdict"], "left")
        .groupBy(*rules_df.columns)
        .agg(F.max("rival").alias("rival"))
        .filter("rival IS NULL OR confidence > rival")
        .drop("rival")
    )


def _hash_tokens(tokens: Column) -> Column:
    return F.unhex(F.md5(F.array_join(tokens, " ")))


def _token_set_key() -> Column:
    return _hash_tokens(F.array_append(url_tokens(), url_site()))


def _find_matching_rules(token_sets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each ``rule`` matching a row's ``tokens``, with the row's other columns, which must form a unique key.

    An inverted index maps each token to the rules that contain it. A rule matches when all of its tokens match.
    """
    postings_df = rules_df.select(
        F.struct("*").alias("rule"), F.explode("tokens").alias("token")
    )
    matches_df = token_sets_df.withColumn("token", F.explode("tokens")).join(
        postings_df, "token"
    )
    match_counts_df = matches_df.groupBy(
        *token_sets_df.drop("tokens").columns, "rule"
    ).count()
    return match_counts_df.filter(F.col("count") == F.size("rule.tokens")).drop("count")


def _select_best_mined_rules(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Select the highest-ranked matching rule for each distinct combination of token set and site."""
    token_sets_df = pages_df.select(
        _token_set_key().alias("token_set"),
        url_site().alias("site"),
        url_tokens().alias("tokens"),
    )
    return (
        _find_matching_rules(
            token_sets_df.distinct(),
            rules_df.select("confidence", "support", "verdict", "tokens", "site"),
        )
        .filter("rule.site IS NULL OR rule.site = site")
        .groupBy("token_set")
        .agg(F.max("rule").alias("rule"))
        .select("token_set", "rule.*")
    )


def filter_urls(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each ``url`` using ``match_listed_rules``, then the rules from ``mine_rules``, defaulting to allow.

    Adds ``host``, ``path``, ``verdict``, the matching listed ``rule``, and ``mined_rule`` with its ``confidence``.
    Matching mined rules are ranked by confidence, then support, then block over allow; any remaining tie goes to
    the rule whose tokens sort last.

    A null or empty URL, or one without ``://``, has an empty host and path, matches no mined rule and is allowed.
    URLs are never truncated. Duplicate rows are preserved and get the same verdict. Empty input returns no rows.
    """
    with_mined_rules_df = with_lookup(
        pages_df.withColumns({"host": url_host(), "path": url_path()}),
        stage(_select_best_mined_rules(pages_df, mined_rules_df)),
        {"token_set": _token_set_key()},
        lambda rule: {
            "verdict": rule["verdict"],
            "mined_rule": rule["tokens"],
            "confidence": rule["confidence"],
        },
    )
    return with_lookup(
        with_mined_rules_df,
        stage(match_listed_rules(pages_df, listed_rules_df)),
        {"url": F.col("url")},
        lambda entry: {
            "rule": entry["rule"],
            "verdict": F.coalesce(entry["verdict"], "verdict", F.lit(ALLOW)),
        },
    )

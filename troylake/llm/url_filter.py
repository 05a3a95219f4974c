"""URL filtering by explicit rules and by host reputation in the link graph.

Trust propagates from trusted seed hosts along links (Gyongyi, Garcia-Molina and Pedersen, "Combating Web Spam with
TrustRank"). Distrust propagates backwards from blocked seeds to the hosts that link to them (Krishnan and Raj, "Web
Spam Detection with Anti-Trust Rank"). Both are personalised PageRank, computed together with joins and aggregations.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from troylake.operators.relational import evaluate_once
from troylake.session import Workspace, spool

ALLOW, BLOCK = "allow", "block"

# Hostname tokens that mark a host as a blocked seed: gambling, adult, pharmacy and spam sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
)

# Captures the host of an anchor's absolute or scheme-relative href, excluding user info and port.
_LINK_HOST_PATTERN = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//(?:[^/?#"'\s<>@]*@)?([^/?#"'\s<>:]+)"""


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    A host propagates a `damping` fraction of the rank it receives. Iteration stops when the residual per seed falls
    below `tolerance`. Each seed contributes a total rank of at most 1. A non-seed host is blocked if its distrust is
    at least `threshold` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                f"the damping must be below 1 and the tolerance above 0: {self}"
            )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small list of (`verdict`, `host`, `path`) rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`host`, `target`) links from the `html` column, excluding links to the same host."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1))
    links = pages.select(
        url_host(col("url")).alias("host"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(col("target")))
        .filter("host != '' AND host != target")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust`, `distrust` and `verdict` for each `host` that is a seed or reachable from one.

    `links` is the output of `extract_host_links`. `seeds` have a `host` and a `verdict`, which is preserved (`block`
    wins a conflict). Rank that reaches a dangling host is not redistributed. Sums are partially aggregated before the
    shuffle, and join inputs are materialised so that adaptive query execution can split partitions skewed by hubs.
    """
    forward_edges = links.select(lit(ALLOW).alias("verdict"), "host", "target")
    reverse_edges = links.select(lit(BLOCK), "target", "host")
    join_keys = ["verdict", "host"]
    with Workspace("link-graph") as workspace:
        edges = workspace.spool(forward_edges.union(reverse_edges))
        transitions = workspace.spool(
            edges.join(workspace.spool(edges.groupBy(*join_keys).count()), join_keys)
        )
        seeds = seeds.select(*join_keys).dropna().distinct()
        state = workspace.spool(
            seeds.withColumns(
                {"moving": lit(1.0), "visits": lit(1.0), "seed": lit(True)}
            )
        )
        while _has_unconverged_walks(state, config.tolerance):
            contribution = col("moving") * config.damping / col("count")
            messages = state.filter("moving > 0").join(transitions, join_keys)
            messages = messages.select(
                "verdict", "target", contribution, contribution, lit(False)
            )
            next_state = (
                state.withColumn("moving", lit(0.0)).union(messages).groupBy(*join_keys)
            )
            next_state = next_state.agg(
                F.sum("moving"), F.sum("visits"), F.max("seed")
            ).toDF(*state.columns)
            previous_state, state = state, workspace.spool(next_state)
            workspace.discard(previous_state)
        return spool(_apply_thresholds(state, config), "host-standing")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return the `host`, `path`, `rule`, `verdict`, `trust` and `distrust` of each page (`page_id`, `url`, `html`).

    A rule (see `build_rule_table`) matches its host and all subdomains by path prefix. The longest matching rule takes
    precedence, with ties going to `block`. If no rule matches, the verdict falls back to host reputation; unknown hosts
    are allowed. Unless `seeds` is given, a host is a blocked seed if its name contains a token in `blocked_words`, and
    otherwise a seed if the rules give a majority of its pages the same verdict.

    A null URL, or one without `://`, has an empty host and path and is allowed; null HTML has no links. Null ids and
    duplicate rows are classified like any other row. Extra columns are ignored, and empty input gives empty output.
    """
    urls = evaluate_once(
        pages.select("page_id", "url"),
        host=url_host(col("url")),
        path=url_path(col("url")),
    )
    with Workspace("url-rules") as workspace:
        host_rules = workspace.spool(
            _rules_by_host(urls.select("host").distinct(), rules)
        )
        best_rule = array_max(
            F.filter("rules", lambda rule: startswith("path", rule["path"]))
        )
        rule_verdicts = urls.join(host_rules, "host", "left").withColumn(
            "best", best_rule
        )
        rule_verdicts = spool(
            rule_verdicts.select(
                "page_id", "host", "path", "best.rule", "best.verdict"
            ),
            "ruled-urls",
        )
        seeds = _build_seeds(rule_verdicts, blocked_words) if seeds is None else seeds
        reputation = compute_host_reputation(
            workspace.spool(extract_host_links(pages)), seeds, config
        )
    scored_urls = rule_verdicts.join(
        reputation.withColumnRenamed("verdict", "of_host"), "host", "left"
    )
    verdict = coalesce("verdict", "of_host", lit(ALLOW)).alias("verdict")
    scores = [coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")]
    return scored_urls.select("page_id", "host", "path", "rule", verdict, *scores)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` of each `host` and its parent domains as structs that sort by precedence.

    Hosts with no matching rules are omitted.
    """
    domain = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(domain, path)
    rule = struct(
        length(name).alias("length"), "verdict", name.alias("rule"), path.alias("path")
    )
    rules = rules.filter(domain != "").select(
        domain.alias("domain"), rule.alias("rule")
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    matches = hosts.select(
        "host", explode(array_distinct(suffixes)).alias("domain")
    ).join(rules, "domain")
    return matches.groupBy("host").agg(collect_set("rule").alias("rules"))


def _build_seeds(rule_verdicts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    verdict = when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return rule_verdicts.groupBy("host").agg(verdict.alias("verdict"))


def _has_unconverged_walks(state: DataFrame, tolerance: float) -> bool:
    residuals = state.groupBy("verdict").agg(
        (F.sum("moving") / count_if("seed")).alias("per_seed")
    )
    return not residuals.filter(col("per_seed") >= tolerance).isEmpty()


def _apply_thresholds(state: DataFrame, config: PropagationConfig) -> DataFrame:
    def score(verdict: str) -> Column:
        return (1 - config.damping) * F.sum(
            when(col("verdict") == verdict, col("visits")).otherwise(0.0)
        )

    seed_verdict = F.max(when(col("seed"), col("verdict"))).alias("seeded")
    hosts = state.groupBy("host").agg(
        score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"), seed_verdict
    )
    is_distrusted = (col("distrust") >= config.threshold) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("seeded", when(is_distrusted, BLOCK), lit(ALLOW))
    return hosts.select("host", "trust", "distrust", verdict.alias("verdict"))

"""Classify URLs using static rules, falling back to a tree of path templates learned from labelled URLs.

Each host has its own tree, with one level per path segment. Numbers and hexadecimal ids are first replaced with
placeholders. Then, level by level, a branch keeps its name only if its bad-URL rate differs significantly from that of
its siblings. All other branches and their subtrees merge into the wildcard ``*``. Each leaf is a template such as
``/tag/*``. Tree depth follows path depth. Levels with no named branches are skipped in a single step.

The trees are stored as DataFrames and fitted on counts per distinct path pattern using distributed aggregations and
joins, so a skewed host with a third of all URLs is not a bottleneck and no tree is ever collected.

Null, empty and malformed URLs get an empty host and path and are classified as one group. URLs are never truncated.
Null labels are ignored in training, and without labels only the rules can block a URL. Duplicate rows are each counted
and classified. Block rules win ties between rules of equal length. No other columns are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once
from cinefold.llm.urls import extract_host, extract_path
from cinefold.sources.scratch import materialize

# Eight or more hexadecimal characters containing both letters and digits, such as a hash or a UUID.
HEXADECIMAL_ID = (
    r"(?i)\b(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+){0,4}\b"
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting templates.

    A branch is split from its siblings if both sides have at least ``support`` labels and the two-proportion z-test
    exceeds ``z_score``. A template's bad-URL rate is smoothed towards its host's rate with ``smoothing`` pseudo-counts,
    and the host's rate is smoothed towards ``prior`` in the same way.
    """

    support: int = 3
    z_score: float = 2.58
    smoothing: float = 4.0
    prior: float = 0.2


class TemplateTree(NamedTuple):
    """The ``named`` branches ``(host, template, segment)`` by level, and the ``templates`` with their ``purity``.

    Levels are zero-based. Levels with no named branches are omitted.
    """

    named: dict[int, DataFrame]
    templates: DataFrame


def _generalise_paths(urls: DataFrame) -> DataFrame:
    """Add each path's generalised segments as ``rest`` and initialise ``template`` to the root."""
    path = F.regexp_replace("path", HEXADECIMAL_ID, "{id}")
    path = F.btrim(
        F.regexp_replace(F.regexp_replace(path, "[0-9]+", "{n}"), "//+", "/"),
        F.lit("/"),
    )
    return urls.withColumns(
        {"template": F.lit(""), "rest": F.array_remove(F.split(path, "/"), "")}
    )


def _skip_levels(patterns: DataFrame, levels: Column | int) -> DataFrame:
    """Consume up to ``levels`` segments of each path pattern and append them to its template as wildcards."""
    wildcards = F.repeat(F.lit("/*"), F.least(F.size("rest"), F.lit(levels)))
    rest = F.slice("rest", levels + 1, F.size("rest"))
    return patterns.withColumns(
        {"template": F.concat("template", wildcards), "rest": rest}
    )


def _descend_level(patterns: DataFrame, branches: DataFrame) -> DataFrame:
    """Move each path pattern's next segment into its template, using a wildcard if no named branch matches."""
    segments = patterns.withColumn("segment", F.get("rest", 0))
    joined = segments.join(
        branches.withColumn("name", F.col("segment")),
        ["host", "template", "segment"],
        "left",
    )
    suffix = F.when(F.col("segment").isNotNull(), F.coalesce("name", F.lit("*")))
    rest = F.slice("rest", 2, F.size("rest"))
    return joined.withColumns(
        {"template": F.concat_ws("/", "template", suffix), "rest": rest}
    ).select(*patterns.columns)


def _sum_label_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return materialize(
        counts.groupBy(*keys).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )
    )


def _find_significant_branches(
    patterns: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Find branches whose bad-URL rate differs significantly from their siblings', treating intervening levels as ``*``."""
    segments = patterns.select(
        "host",
        "template",
        "labelled",
        "bad",
        F.posexplode("rest").alias("ahead", "segment"),
    )
    parent_keys = ["host", "template", "ahead"]
    branches = _sum_label_counts(segments, *parent_keys, "segment")
    parents = _sum_label_counts(branches, *parent_keys).toDF(
        *parent_keys, "all_labelled", "all_bad"
    )
    n_branch = F.col("labelled").cast("double")
    n_siblings = (F.col("all_labelled") - F.col("labelled")).cast("double")
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    variance = (
        pooled_rate * (1 - pooled_rate) * n_branch * n_siblings / F.col("all_labelled")
    )
    is_significant = (
        F.pow(F.col("bad") - n_branch * pooled_rate, 2) > settings.z_score**2 * variance
    )
    candidates = branches.filter(n_branch >= settings.support).join(
        parents, parent_keys
    )
    return materialize(
        candidates.filter((n_siblings >= settings.support) & is_significant).select(
            *parent_keys, "segment"
        )
    )


def fit_templates(
    labelled_urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit a template tree for each host from ``(url, bad)`` rows."""
    counts = labelled_urls.select(
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        F.col("bad").isNotNull().cast("long").alias("labelled"),
        F.col("bad").cast("long").alias("bad"),
    )
    patterns = _sum_label_counts(
        _generalise_paths(counts), "host", "template", "rest"
    ).filter("labelled > 0")
    named = {}
    level = 0
    depth = patterns.agg(F.max(F.size("rest"))).first()[0] or 1
    while level < depth:
        branches = _find_significant_branches(patterns, settings)
        # Accept only the shallowest splits, because they change which deeper branches are siblings.
        offset = branches.agg(F.min("ahead")).first()[0]
        if offset is None:
            patterns = _skip_levels(patterns, depth - level)
            level = depth
        else:
            prefix = F.concat("template", F.lit("/*" * offset)).alias("template")
            named[level + offset] = splits = branches.filter(
                F.col("ahead") == offset
            ).select("host", prefix, "segment")
            patterns = _descend_level(_skip_levels(patterns, offset), splits)
            level = level + offset + 1
        patterns = _sum_label_counts(patterns, "host", "template", "rest")

    def smooth_rate(prior: Column) -> Column:
        return (F.col("bad") + settings.smoothing * prior) / (
            F.col("labelled") + settings.smoothing
        )

    hosts = _sum_label_counts(patterns, "host").select(
        "host", smooth_rate(F.lit(settings.prior)).alias("host_rate")
    )
    purity = smooth_rate(F.col("host_rate")).alias("purity")
    templates = patterns.join(hosts, "host").select(
        "host", "template", "labelled", "bad", purity
    )
    return TemplateTree(named, materialize(templates))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none match."""

    def match_rule(rule: UrlRule, dotted_host: Column) -> Column:
        matches = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return bind_once(
        F.concat(F.lit("."), "host"),
        lambda host: F.coalesce(
            *(match_rule(rule, host) for rule in ranked_rules), no_match
        ),
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    max_purity: float = 0.6,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching ``rule``, ``verdict``, ``template`` and ``purity``.

    If no rule matches, a URL is blocked when its template's smoothed bad-URL rate exceeds ``max_purity``. Templates
    with no labelled examples have null purity and are allowed.
    """
    url = F.col(url_column)
    urls = pages.select(
        F.col(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    urls, depth = _generalise_paths(urls), 0
    for level, branches in tree.named.items():
        urls = _descend_level(_skip_levels(urls, level - depth), branches)
        depth = level + 1
    urls = _skip_levels(urls, F.size("rest"))
    template_verdict = F.when(F.col("purity") > max_purity, "block").otherwise("allow")
    return (
        urls.join(tree.templates, ["host", "template"], "left")
        .withColumn("winner", _longest_matching_rule(rules))
        .select(
            *(
                F.col("id").alias(id_column),
                "host",
                "path",
                F.col("winner.name").alias("rule"),
            ),
            *(
                F.coalesce("winner.verdict", template_verdict).alias("verdict"),
                "template",
                "purity",
            ),
        )
    )

"""Allow or block URLs using explicit rules and a tree of path templates learned per host.

Only built-in Spark functions are used. The tree is built from counts per normalized path, which
limits skew: even a host with a third of all pages contributes only one row per normalized path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from pricewright.functions.text import ascii_lower
from pricewright.operators.lookup import lookup_join
from pricewright.sources.workspace import checkpointed

ALLOW, BLOCK = "allow", "block"

# Patterns for the variable parts of a path and their replacement wildcards, applied in order.
_VARIABLE_PARTS = (
    (
        r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}\b",
        "{id}",
    ),
    (r"[0-9]+", "{n}"),
)

# Keywords typical of gambling, pharmacy, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host concatenated with the path prefix."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building the template tree and blocking templates.

    depth: maximum tree depth; the last level treats the rest of the path as one segment.
    least_urls: a segment with fewer URLs is treated as a variable, not a section of the site.
    significance: minimum z-score for a branch to stay separate from its siblings.
    bands: number of bad-rate buckets; significant branches in the same bucket are merged.
    prior_labels: weight of the prior, as a pseudo-count of labels, when smoothing `purity`.
    reject_purity: smoothed bad-label rate at or above which a template is blocked.
    """

    depth: int = 6
    least_urls: int = 5
    significance: float = 3.0
    bands: int = 5
    prior_labels: float = 2.0
    reject_purity: float = 0.7


def extract_url_host(url: Column | str) -> Column:
    """Extract the ASCII-lower-cased host, from the first `://` to `/`, `?` or `#`; else empty."""
    return coalesce(ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def mentions_spam(html: Column, keywords: Sequence[str] = SPAM_WORDS) -> Column:
    """Return whether a page contains any of the keywords, as a weak label for unlabelled crawls."""
    first_chars = "".join(sorted({keyword[0] for keyword in keywords}))
    return html.rlike(
        rf"(?i)(?=[{first_chars}])(?<![\pL\pN])(?:{'|'.join(keywords)})(?![\pL\pN])"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` per input row.

    `pages` must have `page_id` and `url`. `is_bad` is the label, and is null for unlabelled pages
    such as those not yet fetched. The longest matching rule takes precedence, with ties going to
    the earlier rule. If no rule matches, a URL is blocked when its template's `purity` (smoothed
    bad-label rate) reaches `settings.reject_purity`. Without any labels, no template is blocked.
    Null and malformed URLs get an empty host and path, and are classified as one group.
    """
    urls = checkpointed(
        pages.select(
            "page_id",
            extract_url_host("url").alias("host"),
            extract_url_path("url").alias("path"),
            is_bad.cast("boolean").alias("is_bad"),
        )
    ).withColumn("segments", _normalize_path(col("path"), settings.depth))
    scored_urls = lookup_join(
        urls, _grow_templates(urls, settings), ["host", "segments"]
    )
    template_verdict = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    return scored_urls.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fit")[0].alias("rule"),
        coalesce(col("fit")[1], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def _normalize_path(path: Column, depth: int) -> Column:
    """Replace variable parts with wildcards and split the path into at most `depth` segments."""
    for pattern, wildcard in _VARIABLE_PARTS:
        path = regexp_replace(path, pattern, wildcard)
    normalized = array_join(array_remove(split(path, "/"), ""), "/")
    return array_remove(split(normalized, "/", depth), "")


def _grow_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute the `template` and `purity` per `host` and `segments`, one tree level at a time."""
    path_stats = checkpointed(
        urls.groupBy("host", "segments").agg(
            count("*").alias("urls"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
    )
    depth, n_bad, n_labelled = path_stats.agg(
        F.max(size("segments")), F.sum("bad"), F.sum("labelled")
    ).first()
    # Cap the prior so that a host with no labels of its own is never presumed bad.
    global_prior = lit(min((n_bad or 0) / (n_labelled or 1), 0.5))
    purity = _smoothed_bad_rate(F.sum("bad"), F.sum("labelled"), global_prior, settings)
    host_stats = path_stats.groupBy("host").agg(purity.alias("purity"))
    path_stats = lookup_join(path_stats, host_stats, ["host"]).withColumns(
        {"template": col("host"), "prior": global_prior}
    )
    for level in range(depth or 0):
        path_stats = path_stats.withColumn("segment", get("segments", level))
        branches = _merge_branches(path_stats.filter("segment IS NOT NULL"), settings)
        path_stats = checkpointed(
            lookup_join(path_stats, branches, ["template", "segment"])
            .withColumn("template", concat_ws("/", "template", "branch"))
            .withColumn("purity", coalesce("branch_purity", "purity"))
            .withColumn("prior", col("branch_prior"))
            .drop("branch", "branch_prior", "branch_purity")
        )
    return path_stats.select("host", "segments", "template", "purity")


def _merge_branches(path_stats: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each `segment` under a `template` to a `branch` and compute that branch's purity.

    Rare segments, and those with a bad rate similar to their siblings', merge into `*`. A branch is
    smoothed towards its siblings' bad rate, excluding its own labels to avoid double counting.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("urls", "labelled", "bad")]
    children = checkpointed(
        path_stats.groupBy("template", "segment").agg(
            *sum_exprs, F.max("prior").alias("prior")
        )
    )
    parents = children.groupBy("template").agg(
        F.sum("bad").alias("all_bad"),
        F.sum("labelled").alias("all_labelled"),
        try_divide(F.sum("bad"), F.sum("labelled")).alias("rate"),
    )
    variance = expr(
        "labelled * rate * (1 - rate) * (1 - try_divide(labelled, all_labelled))"
    )
    z_score = try_divide(expr("abs(bad - labelled * rate)"), sqrt(variance))
    is_significant = (col("urls") >= settings.least_urls) & (
        z_score >= settings.significance
    )
    n_bands = settings.bands
    band = expr(f"least(floor({n_bands} * try_divide(bad, labelled)), {n_bands - 1})")
    children = lookup_join(children, parents, ["template"]).withColumn(
        "band", when(is_significant, band).otherwise(-1)
    )
    name = (
        when(
            (count("*") == 1) & (F.sum("urls") >= settings.least_urls), F.min("segment")
        )
        .when(col("band") < 0, "*")
        .otherwise(format_string("{%s..%s}", F.min("segment"), F.max("segment")))
    )
    n_bad = F.sum("bad")
    n_labelled = F.sum("labelled")
    sibling_counts = F.max("all_bad") - n_bad, F.max("all_labelled") - n_labelled
    prior = _smoothed_bad_rate(*sibling_counts, F.max("prior"), settings)
    branches = children.groupBy("template", "band").agg(
        name.alias("branch"),
        prior.alias("branch_prior"),
        _smoothed_bad_rate(n_bad, n_labelled, prior, settings).alias("branch_purity"),
    )
    merged_df = lookup_join(children, branches, ["template", "band"])
    return merged_df.select(
        "template", "segment", "branch", "branch_prior", "branch_purity"
    )


def _smoothed_bad_rate(
    n_bad: Column, n_labelled: Column, prior: Column, settings: TemplateSettings
) -> Column:
    return (n_bad + settings.prior_labels * prior) / (
        n_labelled + settings.prior_labels
    )

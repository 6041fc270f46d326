"""URL allow/block rules, with blocks propagated through redirects and canonical links.

A blocked page is often reachable at other URLs. Redirects and canonical links group URLs into alias
classes, computed as connected components, and a block on one member propagates to the members that
match no rule. An explicit allow takes precedence: it is never overridden, and it disables
propagation within its class. All logic uses built-in Spark expressions.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.graph.undirected import connected_components, with_component_root
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_[a-z]+|fbclid|gclid)=[^&]*&?"
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s>]+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the host, path, matching rule, verdict and alias class of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has an ``action`` (allow or block), a
    ``host`` and a ``path``. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule wins, and allow wins ties. Aliases come from the pages'
    canonical links and meta refresh tags and from ``redirects`` (``url``, ``target``), such as a
    crawler's redirect log. URLs that appear only as link targets are included in alias classes.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed. Null
    or empty HTML has no links, and HTML is scanned in full regardless of length. Duplicate rows
    each get a verdict, and ``page_id`` may be null. Other columns are ignored, and empty input
    gives empty output.
    """
    url = F.col("url").cast("string").alias("url")
    parsed_df = materialize(
        pages.select("page_id", url, _extract_declared_urls().alias("targets"))
    )
    links_df = parsed_df.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links_df = links_df.union(redirects.select("url", "target"))
    links_df = links_df.withColumn(
        "target", _resolve_url(F.col("url"), F.col("target"))
    )
    components = connected_components(
        links_df.select(
            *[normalize_url(F.col(name)).alias(name) for name in links_df.columns]
        )
    )
    linked_urls_df = links_df.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    page_urls_df = parsed_df.select("page_id", "url", F.lit(True).alias("is_page"))
    urls_df = union_by_name([page_urls_df, linked_urls_df]).select(
        "page_id",
        "is_page",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        normalize_url(F.col("url")).alias("node"),
    )
    evaluated_df = join_dimension(
        urls_df, _find_longest_matching_rules(urls_df, rules), ["host", "path"], "left"
    )
    evaluated_df = materialize(with_component_root(evaluated_df, components.rows))
    components.discard()
    # "allow" sorts before "block", so taking the minimum action per class gives allow precedence.
    class_actions_df = (
        evaluated_df.dropna(subset="action")
        .groupBy("root")
        .agg(F.min("action").alias("spread"))
    )
    return join_dimension(
        evaluated_df.filter("is_page"), class_actions_df, "root", "left"
    ).select(
        *["page_id", "host", "path", "rule"],
        F.coalesce("action", "spread", F.lit("allow")).alias("verdict"),
        F.col("root").alias("alias_class"),
    )


def create_rule_table(
    spark: SparkSession, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short, non-empty list of (action, host, path) tuples."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("action", "host", "path")
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a slash, query or fragment, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a query or fragment."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip URL parts that servers routinely normalize by redirect; return null without a host.

    Removes the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.when(host != "", F.concat(host, path, query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_declared_urls() -> Column:
    """Extract canonical link and meta refresh URLs, ignoring tags in comments and scripts."""

    def extract_target(tag: Column) -> Column:
        url = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(url, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(F.col("html").cast("string"), F.lit(_TAG_PATTERN), 1)
    return F.array_remove(F.transform(tags, extract_target), "")


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(1)))
        child = F.array_append(segments, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(child)
        )

    target_path = F.regexp_extract(target, "^[^?#]*", 0)
    base_dir = F.regexp_replace(extract_path(base), r"/[^/]*\z", "")
    path = (
        F.when(target_path == "", extract_path(base))
        .when(target_path.startswith("/"), target_path)
        .otherwise(F.concat(base_dir, F.lit("/"), target_path))
    )
    resolved_segments = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"), apply_segment
    )
    query = F.regexp_extract(target, r"^[^?#]*(\?[^#]*)?", 1)
    same_host_url = F.concat(
        F.lit("://"),
        _extract_url_part(base, 1),
        F.array_join(resolved_segments, "/"),
        query,
    )
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(~target.rlike(r"^(#|\z)"), same_host_url)
    )


def _find_longest_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each (host, path) that matches any.

    Uses a join, so the rule list can be of any size.
    """
    rules = rules.filter(F.col("action").isin("allow", "block")).select(
        "action",
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domain_suffixes = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    domains_df = urls_df.select(
        "host",
        "path",
        F.explode(F.array_distinct(F.array(*domain_suffixes))).alias("domain"),
    )
    # Truncate each path once per rule prefix length in its domain, so it joins only matching rules.
    lengths_df = rules.select("domain", F.length("prefix").alias("length")).distinct()
    candidates_df = join_dimension(domains_df, lengths_df, "domain").filter(
        F.col("length") <= F.length("path")
    )
    prefixes_df = candidates_df.withColumn("prefix", F.left("path", "length"))
    matches_df = join_dimension(prefixes_df, rules.distinct(), ["domain", "prefix"])
    rule = F.concat("domain", "prefix")
    best_match = F.min(F.struct(-F.length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(best_match)
    return best_matches_df.select("host", "path", "best.action", "best.rule")

"""Alias-aware URL allowlist and blocklist filtering, using only DataFrame operations.

An address can bypass a blocklist by redirecting to a blocked address or declaring it canonical.
These links are therefore treated as graph edges, and blocks propagate across connected components.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tallyhaul.llm import urls
from tallyhaul.llm.corpus import coalesce_empty
from tallyhaul.operators.components import find_component_roots
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Load long lists from files."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    conventional_aliases: bool = True,
) -> DataFrame:
    """Evaluate allow and block rules for pages with `page_id`, `url` and `html` columns.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `alias_rule` for each input row.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix. The
    longest matching rule wins, and allow rules win ties. A page with no matching rule is blocked if
    one of its aliases is blocked and none is explicitly allowed. `alias_rule` then holds the first
    such block rule in sort order. All other pages are allowed.

    Aliases are linked by the pages' canonical links and meta refresh tags, by the `source` and
    `target` URLs in `redirects` and, if `conventional_aliases` is set, by sharing the same
    `urls.normalize_address` result. They do not have to appear in `pages`.

    A URL that is null or lacks "://" has an empty host and path, has no aliases, and is allowed.
    Null HTML declares no aliases. Null IDs and duplicate rows are preserved. A null rule path is
    treated as empty. Rules without a host or a valid verdict are ignored, as are other columns.
    HTML is never truncated. Empty input produces empty output.
    """
    with_address = pages.select(
        "page_id", "html", urls.extract_address(col("url")).alias("address")
    )
    targets = transform(
        urls.extract_declared_references(col("html")),
        lambda ref: urls.resolve_reference(ref, col("address")),
    )
    parsed = materialize(
        with_address.select("page_id", "address", targets.alias("targets"))
    )
    edges = parsed.select("address", explode("targets").alias("alias"))
    if redirects is not None:
        endpoints = [
            urls.extract_address(col(col_name)) for col_name in ("source", "target")
        ]
        edges = edges.union(redirects.select(endpoints))
    nodes = (
        union_by_name(parsed.select("address"), edges.select(_explode_endpoints()))
        .dropna()
        .distinct()
    )
    if conventional_aliases:
        edges = edges.union(
            nodes.select("address", urls.normalize_address(col("address")))
        )

    roots = find_component_roots(edges, "address", "alias").withColumnRenamed(
        "node", "address"
    )
    addresses = materialize(
        lookup_join(
            _with_matching_rule(nodes, rules), roots, "address", "left"
        ).withColumn("root", coalesce("root", "address"))
    )
    address_rules = lookup_join(
        addresses, _find_blocked_components(addresses), "root", "left"
    )
    inherited_rule = when(col("rule").isNull(), col("alias_rule"))
    is_blocked = coalesce(~col("allows"), inherited_rule.isNotNull())
    return lookup_join(parsed, address_rules, "address", "left").select(
        "page_id",
        urls.extract_host(coalesce_empty("address")).alias("host"),
        urls.extract_path(coalesce_empty("address")).alias("path"),
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        inherited_rule.alias("alias_rule"),
    )


def _explode_endpoints() -> Column:
    return explode(array("address", "alias")).alias("address")


def _with_matching_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `address` with its highest-priority matching `rule` and `allows` flag."""
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    valid_rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    rule_lookup = valid_rules.select(
        domain.alias("domain"),
        coalesce_empty("path").alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    ).distinct()
    rule = concat("domain", "prefix")
    priority = struct(length(rule).alias("length"), "allows", rule.alias("rule"))
    matches = lookup_join(
        _build_rule_lookup_keys(addresses, rule_lookup),
        rule_lookup,
        ["domain", "prefix"],
    )
    candidates = union_by_name(
        addresses, matches.select("address", priority.alias("strength"))
    )
    best_matches = candidates.groupBy("address").agg(F.max("strength").alias("best"))
    return best_matches.select("address", "best.rule", "best.allows")


def _build_rule_lookup_keys(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate the candidate (`domain`, `prefix`) join keys for each address.

    Paths are truncated only to the prefix lengths that occur in the domain's rules, so a host with
    a million rules needs a few lookups per address rather than a million comparisons.
    """
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    domains = addresses.withColumn("host", urls.extract_host(col("address"))).select(
        "address", explode(array_distinct(array(*suffixes))).alias("domain")
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    prefix = left(urls.extract_path(col("address")), "length").alias("prefix")
    return lookup_join(domains, prefix_lengths, "domain").select(
        "address", "domain", prefix
    )


def _find_blocked_components(addresses: DataFrame) -> DataFrame:
    """Return `root` and `alias_rule` for components that match a block rule and no allow rule."""
    matches_by_root = addresses.where(col("rule").isNotNull()).groupBy("root")
    verdicts = matches_by_root.agg(
        bool_or("allows").alias("allowed"), F.min("rule").alias("alias_rule")
    )
    return verdicts.where(~col("allowed")).drop("allowed")

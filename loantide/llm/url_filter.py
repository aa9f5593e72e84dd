"""Allow or block pages using URL rules, and propagate blocks to each page's aliases.

Redirects and canonical links group URLs into connected components that each represent one page.
Only DataFrame and SQL functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.sql import with_pushdown_barrier, aliased_columns
from loantide.llm import urls
from loantide.llm.components import connected_components
from loantide.llm.execution import stage
from loantide.runtime import create_small_dataframe


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for `classify_urls` from tuples such as ("block", "example.com", "/ads/")."""
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    redirects_df: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Return an allow or block verdict for each row of `pages_df(page_id, url, html)`.

    A rule `(verdict, host, path)` matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest matching rule wins, and ties go to allow. A page with no matching
    rule is blocked if a rule blocks any of its aliases, crawled or not, and is otherwise allowed.
    An explicit allow therefore overrides an inherited block, but does not propagate to aliases.

    Aliases come from canonical links, refresh tags, the crawler's `redirects_df(source, target)`
    and, if `infer_redirects` is set, `urls.infer_redirect_target`.

    Returns `page_id`, `host`, `path`, `rule` (host and path; null if none matches), `verdict`,
    `alias_group` (the smallest normalized URL in the component) and `blocked_by` (the alias a block
    is inherited from). A URL that is null or has no `://` has an empty host and path, no aliases
    and no rule. Null HTML declares no aliases. Null ids and duplicate rows are classified as usual.
    """
    tags_expr = urls.extract_link_and_meta_tags("html")
    ref_expr = urls.extract_tag_reference("tag")
    parsed_df = stage(
        pages_df.selectExpr(
            "page_id", "cast(url AS string) url", "cast(html AS string) html"
        ).select(
            "page_id",
            *aliased_columns(
                address=urls.address("url"),
                references=f"filter(transform({tags_expr}, tag -> {ref_expr}), it -> it IS NOT NULL)",
            ),
        )
    ).rows
    valid_df = parsed_df.filter("address IS NOT NULL")
    aliases_df = connected_components(
        _build_alias_edges(valid_df, redirects_df, infer_redirects)
    )
    aliases_df = aliases_df.toDF("address", "alias_group")

    matches = stage(
        _match_best_rules(
            valid_df.select("address").union(aliases_df.select("address")), rules_df
        )
    )
    blocked_groups_df = (
        aliases_df.join(matches.lookup, "address")
        .filter("ruling = 'block'")
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocked_alias"))
    )
    aliases_df = aliases_df.join(stage(blocked_groups_df).lookup, "alias_group", "left")
    url_metadata = stage(aliases_df.join(matches.rows, "address", "full"))
    return parsed_df.join(url_metadata.lookup, "address", "left").select(
        "page_id",
        *aliased_columns(
            host=urls.host("address"),
            path=urls.path("address"),
            rule="rule",
            verdict="coalesce(ruling, if(blocked_alias IS NULL, 'allow', 'block'))",
            alias_group="coalesce(alias_group, address)",
            blocked_by="if(ruling IS NULL, blocked_alias, NULL)",
        ),
    )


def _build_alias_edges(
    pages_df: DataFrame, redirects_df: DataFrame | None, infer_redirects: bool
) -> DataFrame:
    """Build the edges between normalized URLs that refer to the same page."""
    references_df = pages_df.selectExpr("address", "explode(references) AS reference")
    edges_df = _with_target(
        references_df, urls.resolve_reference("reference", "address")
    )
    edges_df = _with_target(edges_df, urls.remove_dot_segments("target"))
    if infer_redirects:
        edges_df = edges_df.union(
            _with_target(pages_df, urls.infer_redirect_target("address"))
        )
    if redirects_df is not None:
        edges_df = edges_df.union(
            redirects_df.selectExpr(urls.address("source"), urls.address("target"))
        )
    return edges_df


def _with_target(df: DataFrame, target_expr: str) -> DataFrame:
    return with_pushdown_barrier(
        df.select("address", *aliased_columns(target=target_expr)), "target"
    )


def _match_best_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return `address`, the best `rule` and its `ruling` for each URL that matches a rule.

    Domain suffixes are the join key, so the work per host doesn't grow with the number of rules.
    """
    staged_rules = stage(
        rules_df.filter("host IS NOT NULL").select(
            *aliased_columns(
                domain=urls.host("'://' || host"),
                prefix="coalesce(path, '')",
                ruling="verdict",
            )
        ),
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
        unknown="count_if(coalesce(ruling, '') NOT IN ('allow', 'block'))",
    )
    if staged_rules.measures["unknown"]:
        raise ValueError("the verdict of a rule must be 'allow' or 'block'")
    depths_expr = f"sequence(1, {staged_rules.measures['labels']})"
    suffixes_expr = f"array_distinct(transform({depths_expr}, depth -> substring_index(host, '.', -depth)))"
    return (
        addresses_df.select(
            "address",
            *aliased_columns(host=urls.host("address"), path=urls.path("address")),
        )
        .selectExpr("address", "path", f"explode({suffixes_expr}) AS domain")
        .join(staged_rules.lookup, "domain")
        .filter("startswith(path, prefix)")
        .selectExpr("address", "domain || prefix AS rule", "ruling")
        .groupBy("address")
        .agg(
            F.expr("max(struct(length(rule), ruling = 'allow', rule, ruling)) AS best")
        )
        .select("address", "best.rule", "best.ruling")
    )

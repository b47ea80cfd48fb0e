"""Apply robots.txt rules to crawled pages and track which pages remain to be fetched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    max_by,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from supplymart.functions.text import null_if_empty, strip
from supplymart.functions.urls import path_of, site_of
from supplymart.operators.shuffles import keep_wide, skew_safe_join

# Maps the URL suffix of a city's first listing page to the suffix template for subsequent pages.
PAGE_SUFFIX_TEMPLATES = {"page/1.html": "page/%d.html", "index.html": "index_p%d.html"}

_PAGES_PER_BLOCK = 10_000
_INLINE_WHITESPACE_PATTERN = r"[^\S\n]*"


def parse_robots_rules(pages: DataFrame) -> DataFrame:
    """Parse the ``rules`` for ``User-agent: *`` from each site's latest robots.txt, preserving file order."""
    robots_files = pages.filter(
        "http_status = 200 AND endswith(url, '/robots.txt')"
    ).filter(path_of("url") == "/robots.txt")
    latest_files = robots_files.groupBy(site_of("url").alias("site")).agg(
        max_by("html", "fetch_id").alias("text")
    )

    clean_text = regexp_replace("text", r"^\uFEFF|#[^\n]*", "")
    agent_pattern = (
        rf"{_INLINE_WHITESPACE_PATTERN}user-agent{_INLINE_WHITESPACE_PATTERN}:"
    )
    sections = regexp_extract_all(
        clean_text,
        lit(
            rf"(?imd)^{agent_pattern}{_INLINE_WHITESPACE_PATTERN}\*{_INLINE_WHITESPACE_PATTERN}$((?:\n(?!{agent_pattern}).*+)*+)"
        ),
    )
    rule_lines = regexp_extract_all(
        array_join(sections, ""),
        lit(
            rf"(?imd)^{_INLINE_WHITESPACE_PATTERN}((?:dis)?allow{_INLINE_WHITESPACE_PATTERN}:.*)"
        ),
    )

    def parse_rule(line: Column) -> Column:
        prefix = strip(regexp_replace(line, "^[^:]*:", ""))
        return struct(
            prefix.alias("prefix"),
            (line.rlike("^[Aa]") | (prefix == "")).alias("allows"),
        )

    return latest_files.select("site", transform(rule_lines, parse_rule).alias("rules"))


def with_robots_check(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``matched_prefix`` by checking each ``url`` against the robots.txt files in ``pages``.

    The first rule whose prefix matches the path applies. If no rule matches, the URL is allowed.
    """
    with_url_parts = df.withColumns({"site": site_of("url"), "path": path_of("url")})
    return (
        skew_safe_join(with_url_parts, parse_robots_rules(pages), "site", "left")
        .withColumn(
            "rule", expr("get(filter(rules, rule -> startswith(path, rule.prefix)), 0)")
        )
        .selectExpr(
            "*",
            "coalesce(rule.allows, true) AS allowed",
            "rule.prefix AS matched_prefix",
        )
        .drop("site", "path", "rules", "rule")
    )


def filter_allowed_urls(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` is allowed by the robots.txt files in ``pages``."""
    return (
        with_robots_check(df, pages).filter("allowed").drop("allowed", "matched_prefix")
    )


def build_crawl_plan(pages: DataFrame) -> DataFrame:
    """List each city's pages as fetched, failed or pending, using the page count on its first page.

    If the page count overflows an integer, only the first page is returned, with null ``total_pages``.
    """
    suffix_pattern = "|".join(rf"\Q{suffix}\E" for suffix in PAGE_SUFFIX_TEMPLATES)
    first_page_pattern = rf"^/city/([^/?#]+)/({suffix_pattern})\z"
    raw_page_count = regexp_extract("html", r"(?iU)page\s+[0-9]+\s+of\s+([0-9]+)", 1)
    total_pages = coalesce(null_if_empty(raw_page_count), lit("1")).try_cast("int")
    first_pages = (
        pages.filter(
            (col("http_status") == 200) & path_of("url").rlike(first_page_pattern)
        )
        .groupBy(col("url").alias("first_url"))
        .agg(max_by(total_pages, "fetch_id").alias("total_pages"))
        .filter("total_pages IS DISTINCT FROM 0")
        .withColumn("city", regexp_extract(path_of("first_url"), first_page_pattern, 1))
        .withColumn(
            "ending", regexp_extract(path_of("first_url"), first_page_pattern, 2)
        )
    )
    suffix_template = create_map(
        *(lit(text) for pair in PAGE_SUFFIX_TEMPLATES.items() for text in pair)
    )[col("ending")]
    paginated_url = concat(
        site_of("first_url"),
        lit("/city/"),
        "city",
        lit("/"),
        printf(suffix_template, "page_no"),
    )
    # Generate page numbers in blocks so that an extreme page count does not end up in one huge array or a single task.
    block_end = (
        f"block + least(coalesce(total_pages, 1) - block, {_PAGES_PER_BLOCK - 1})"
    )
    planned = (
        first_pages.selectExpr(
            "*",
            f"explode(sequence(1, coalesce(total_pages, 1), {_PAGES_PER_BLOCK})) AS block",
        )
        .transform(keep_wide, ["first_url", "block"])
        .selectExpr("*", f"explode(sequence(block, {block_end})) AS page_no")
        .select(
            when(col("page_no") == 1, col("first_url"))
            .otherwise(paginated_url)
            .alias("url"),
            "city",
            "page_no",
            "total_pages",
        )
    )
    fetch_status = pages.groupBy("url").agg(
        expr("bool_or(http_status <=> 200) AS succeeded")
    )
    return planned.join(fetch_status, "url", "left").selectExpr(
        *planned.columns,
        "CASE WHEN succeeded THEN 'fetched' WHEN NOT succeeded THEN 'failed' ELSE 'pending' END AS state",
    )

"""Fuzzy-match competitor listings, which have no product key, to the catalogue.

Candidates are generated by an equi-join on the blocking key (brand and pack size), and the product whose
name is most similar to the title is selected. Matches are computed once per distinct title and joined back
to the listings, so duplicate titles are not rescored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    format_string,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from supplymart.functions.similarity import gestalt_similarity, find_best_match
from supplymart.operators.shuffles import keep_wide, skew_safe_join
from supplymart.operators.titles import RAW_TITLE_KEY, normalize_distinct_titles

# Listings scoring below this similarity are left unmatched to avoid false positives.
MATCH_THRESHOLD = 0.45

MATCH_COLUMNS = (
    "matched_product_id",
    "matched_sku_code",
    "matched_product_name",
    "match_score",
    "match_reason",
)
_BLOCKING_KEY = ["brand", "pack_value", "pack_uom"]
# Maximum size of a candidate list scored against a title. Larger blocks are split into multiple lists.
_CANDIDATES_PER_LIST = 256


def score_candidates(titles: DataFrame, products: DataFrame) -> DataFrame:
    """Join normalized titles to each ``product_id`` with the same brand and pack size, adding a ``score``."""
    score = gestalt_similarity(upper("title_clean"), "name")
    return (
        titles.join(_prepare_candidates(products), _BLOCKING_KEY)
        .withColumn("score", score)
        .drop("name")
    )


def rank_candidates(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Rank the candidates for each distinct clean title and pack size by descending score."""
    title_key = ["title_clean", "pack_value", "pack_uom"]
    titles = keep_wide(
        normalize_distinct_titles(listings, products)
        .select(*title_key, "brand")
        .distinct(),
        title_key,
    )
    rank_window = Window.partitionBy(*title_key).orderBy(desc("score"), "product_id")
    return score_candidates(titles, products).select(
        *title_key,
        "product_id",
        "score",
        row_number().over(rank_window).alias("candidate_rank"),
    )


def match_distinct_titles(
    listings: DataFrame, products: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each distinct title, returning ``MATCH_COLUMNS``, the unrounded ``best_score`` and a ``candidates`` count.

    Ties are broken by the lowest product id.
    """
    block_row_number = row_number().over(
        Window.partitionBy(_BLOCKING_KEY).orderBy("product_id")
    )
    candidate_lists = (
        _prepare_candidates(products)
        .withColumn("list_no", floor((block_row_number - 1) / _CANDIDATES_PER_LIST))
        .groupBy(*_BLOCKING_KEY, "list_no")
        .agg(sort_array(collect_list(struct("product_id", "name"))).alias("listed"))
    )
    best_candidates = (
        skew_safe_join(
            normalize_distinct_titles(listings, products),
            candidate_lists,
            _BLOCKING_KEY,
            "left",
        )
        .withColumn("winner", find_best_match(upper("title_clean"), "listed.name"))
        .groupBy(*RAW_TITLE_KEY)
        .agg(
            expr("bool_or(brand IS NOT NULL AND pack_value IS NOT NULL) AS is_parsed"),
            expr("coalesce(sum(array_size(listed)), 0) AS candidates"),
            expr("max(winner.score) AS best_score"),
            expr("max(winner.rounded) AS match_score"),
            expr(
                "min_by(listed[winner.index].product_id, (-winner.score, list_no)) AS best_product_id"
            ),
        )
    )
    base_reason = expr("""CASE WHEN NOT is_parsed THEN 'no_brand_or_pack_parsed'
                WHEN candidates = 0 THEN 'no_candidate_brand_pack_combo'
                WHEN candidates = 1 THEN 'unique_brand_pack_match'
                ELSE concat('fuzzy_tiebreak_among_', candidates, '_candidates') END""")
    is_below_threshold = col("best_score") < threshold
    reason = when(
        is_below_threshold,
        format_string(f"below_threshold_{threshold} (%s)", base_reason),
    ).otherwise(base_reason)
    matched_product_id = when(~is_below_threshold, col("best_product_id"))
    matches = best_candidates.withColumns(
        {"matched_product_id": matched_product_id, "match_reason": reason}
    )
    product_details = products.selectExpr(
        "product_id AS matched_product_id",
        "sku_code AS matched_sku_code",
        "product_name AS matched_product_name",
    )
    enriched_matches = matches.join(product_details, "matched_product_id", "left")
    return enriched_matches.select(
        *RAW_TITLE_KEY, *MATCH_COLUMNS, "best_score", "candidates"
    )


def match_listings(
    listings: DataFrame, products: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Join the results of ``match_distinct_titles`` to every listing, including unmatched ones."""
    return skew_safe_join(
        listings,
        match_distinct_titles(listings, products, threshold),
        RAW_TITLE_KEY,
        nulls_match=True,
    )


def _prepare_candidates(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "upper(brand) AS brand",
        "pack_size_value AS pack_value",
        "upper(pack_size_uom) AS pack_uom",
        "product_id",
        "upper(coalesce(product_name, '')) AS name",
    )

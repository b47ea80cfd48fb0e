"""Comparison of competitor shelf prices with our printed retail price (MRP).

A product's MRP is the same at every retailer, so a listed MRP far from ours is independent evidence of a
false match. Such matches are flagged and retained, but excluded from headline metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct, when

from supplymart.functions.numbers import MONEY_TYPE, percent, ratio, sums
from supplymart.functions.urls import site_of
from supplymart.operators.levels import totals_by_level, union_all
from supplymart.operators.matching import (
    MATCH_THRESHOLD,
    match_listings,
    score_candidates,
)
from supplymart.operators.price_history import get_mrp_as_of_date
from supplymart.operators.ranking import exact_median
from supplymart.operators.sales import top_products_by_value, value_by_product
from supplymart.operators.shuffles import skew_safe_join
from supplymart.operators.titles import RAW_TITLE_KEY, normalize_distinct_titles
from supplymart.workspace import checkpoint, store

MRP_TOLERANCE_PCT = 10
SWEEP_THRESHOLDS_PCT = range(45, 101, 5)
# A shelf price is an outlier if it differs from its reference price by more than this factor, in either direction.
PRICE_OUTLIER_FACTOR = 2
MIN_PRICES_FOR_HISTORY = 3


def is_mrp_mismatch(tolerance_pct: int = MRP_TOLERANCE_PCT) -> Column:
    """Check whether ``mrp_inr`` differs from ``our_mrp_inr`` by more than the tolerance; false if either is null."""
    return expr(
        f"(our_mrp_inr >= 0 AND 100 * abs(mrp_inr - our_mrp_inr) > {tolerance_pct:d} * our_mrp_inr) IS TRUE"
    )


def with_mrp_check(
    matched: DataFrame, products: DataFrame, tolerance_pct: int = MRP_TOLERANCE_PCT
) -> DataFrame:
    """Add our MRP, the mismatch flag and the price gap to all rows of ``matching.match_listings``."""
    our_mrps = products.selectExpr(
        "product_id AS matched_product_id", "mrp_inr AS our_mrp_inr"
    )
    return skew_safe_join(matched, our_mrps, "matched_product_id", "left").withColumns(
        {
            "mrp_diff_pct": percent(expr("abs(mrp_inr - our_mrp_inr)"), "our_mrp_inr"),
            "mrp_mismatch_flag": is_mrp_mismatch(tolerance_pct),
            **_gap_columns("price_inr", "our_mrp_inr"),
        }
    )


def price_gaps(
    matched: DataFrame, products: DataFrame, tolerance_pct: int = MRP_TOLERANCE_PCT
) -> DataFrame:
    """Return matched listings with their price gaps, including flagged, stale and unavailable listings."""
    return with_mrp_check(
        matched.filter("matched_product_id IS NOT NULL"), products, tolerance_pct
    )


def get_lowest_prices(gaps: DataFrame) -> DataFrame:
    """Return the lowest price among unflagged listings, and its retailer, per city and product."""
    return (
        gaps.filter("NOT mrp_mismatch_flag AND price_inr IS NOT NULL")
        .groupBy("city", col("matched_product_id").alias("product_id"))
        .agg(
            expr("count(*) AS observations"),
            expr("min(price_inr) AS lowest_price_inr"),
            expr(
                "min_by(retailer, (price_inr, retailer IS NULL, retailer)) AS retailer"
            ),
            expr("max(our_mrp_inr) AS our_mrp_inr"),
        )
    )


def price_position_by_city(gaps: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``get_lowest_prices`` rows with the gap to our MRP and the product's total order value."""
    lowest = (
        get_lowest_prices(gaps)
        .withColumns(_gap_columns("lowest_price_inr", "our_mrp_inr"))
        .drop("price_gap_inr")
    )
    return lowest.join(value_by_product(lines), "product_id", "left").select(
        *lowest.columns, "total_order_value_inr"
    )


def top_product_price_position(
    gaps: DataFrame, lines: DataFrame, products: DataFrame, city: str, n: int
) -> DataFrame:
    """Compare our top ``n`` products with the lowest price in ``city``. Price and gap are null if unlisted there."""
    lowest = get_lowest_prices(gaps.filter(col("city") == city)).select(
        "product_id", "lowest_price_inr"
    )
    best_sellers = top_products_by_value(lines, n)
    return (
        best_sellers.join(products, "product_id", "left")
        .join(lowest, "product_id", "left")
        .select(
            *best_sellers.columns,
            "sku_code",
            "product_name",
            "mrp_inr",
            "lowest_price_inr",
        )
        .withColumns(_gap_columns("lowest_price_inr", "mrp_inr"))
        .withColumnRenamed("lowest_price_inr", f"lowest_observed_price_{city}_inr")
    )


def audit_price_position(
    gaps: DataFrame, best_sellers: DataFrame, city: str
) -> DataFrame:
    """Return a one-row summary of flagged matches and of best sellers with no trusted price in ``city``.

    Such a product is ``unlisted`` if no listing in the city matched it, and ``rejected`` if every match is flagged or
    has a null price. A price of 0 counts as valid. Only flagged matches fail the audit.
    """
    in_city = col("city") == city
    counts = gaps.groupBy(col("matched_product_id").alias("product_id")).agg(
        count("*").alias("matched"),
        count_if("mrp_mismatch_flag").alias("flagged"),
        count_if(in_city).alias("listed"),
        count_if(
            in_city & expr("NOT mrp_mismatch_flag AND price_inr IS NOT NULL")
        ).alias("trusted"),
    )
    combined = union_all(
        [counts, best_sellers.selectExpr("product_id", "1 AS top")]
    ).fillna(0, counts.columns[1:])
    return (
        combined.groupBy("product_id")
        .agg(*sums(*combined.columns[1:]))
        .selectExpr(
            "coalesce(sum(matched), 0) AS matched_listings",
            "coalesce(sum(flagged), 0) AS mrp_mismatches",
            "count(top) AS top_products",
            "count_if(top = 1 AND trusted = 0) AS unpriced_top_products",
            "count_if(top = 1 AND listed = 0) AS unlisted_top_products",
            "count_if(top = 1 AND trusted = 0 AND listed > 0) AS rejected_top_products",
            "count_if(flagged > 0) = 0 AS passed",
        )
    )


def build_gap_history(
    observations: DataFrame, cards: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare each listing's price on each observation date with our MRP as of that date.

    Listing ids are unique only within a site. Observations are deduplicated to the latest fetch per day, and products
    are matched on a listing's latest card. Flagged listings are kept; those without a card or match are kept with nulls.
    """
    listing_key = ["site", "listing_id"]

    def get_latest(df: DataFrame, extra_keys: list[str], *columns: str) -> DataFrame:
        latest = max_by(struct(*columns), struct("fetch_id", "position")).alias("last")
        grouped = df.withColumn("site", site_of("url")).groupBy(
            *listing_key, *extra_keys
        )
        return grouped.agg(latest).select(*listing_key, *extra_keys, "last.*")

    prices = store(
        get_latest(
            observations.filter("price_inr IS NOT NULL"),
            ["observed_on"],
            "city",
            "price_inr",
        )
    )
    latest_cards = store(
        get_latest(cards, [], *RAW_TITLE_KEY, "mrp_inr").join(
            prices, listing_key, "left_semi"
        )
    )
    matches = price_gaps(
        match_listings(latest_cards.withColumn("price_inr", lit(None)), products),
        products,
    )
    match_lookup = store(
        matches.select(*listing_key, "matched_product_id", "mrp_mismatch_flag")
    )
    matched = prices.join(match_lookup, listing_key, "left")
    product_date_key = ["matched_product_id", "observed_on"]
    our_mrps = get_mrp_as_of_date(matched.select(*product_date_key), history).toDF(
        *product_date_key, "our_mrp_inr"
    )
    joined = skew_safe_join(matched, our_mrps, product_date_key, "left")
    return joined.withColumns(_gap_columns("price_inr", "our_mrp_inr")).drop(
        "price_gap_inr"
    )


def gap_by_city_and_category(gaps: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean and exact median gap of unflagged listings, by city and the matched product's category."""
    keys = ["city", "category"]
    gap_counts = checkpoint(
        gaps.filter("NOT mrp_mismatch_flag AND price_gap_pct IS NOT NULL")
        .groupBy("city", col("matched_product_id").alias("product_id"), "price_gap_pct")
        .agg(count("*").alias("listings"))
        .join(products.select("product_id", "category"), "product_id")
    )
    summary = gap_counts.groupBy(*keys).agg(
        *sums("listings"),
        expr("count(DISTINCT product_id) AS product_count"),
        expr("sum(IF(price_gap_pct < 0, listings, 0)) AS below_mrp"),
        expr("sum(price_gap_pct * listings) / sum(listings) AS mean_gap_pct"),
    )
    medians = exact_median(gap_counts, "price_gap_pct", keys, frequency="listings")
    return skew_safe_join(
        summary,
        medians.selectExpr(*keys, "median AS median_gap_pct"),
        keys,
        nulls_match=True,
    )


def match_rate_by_reason(checked_listings: DataFrame) -> DataFrame:
    """Count listings, matches and flagged matches in ``with_mrp_check`` output, per match reason and for ``all``."""
    per_reason = checked_listings.groupBy("match_reason").agg(
        expr("count(*) AS listings"),
        expr("count(matched_product_id) AS matched"),
        expr("count_if(mrp_mismatch_flag) AS mrp_mismatches"),
    )
    count_cols = ["listings", "matched", "mrp_mismatches"]
    return totals_by_level(
        per_reason, {"reason": "match_reason", "all": None}, count_cols, always="all"
    ).selectExpr(
        "coalesce(member_id, level) AS match_reason",
        *count_cols,
        "try_divide(100 * listings, sum(listings) OVER (PARTITION BY level)) AS share_pct",
        "try_divide(100 * matched, listings) AS match_rate_pct",
    )


def sweep_match_thresholds(
    checked_listings: DataFrame, thresholds_pct: Sequence[int] = SWEEP_THRESHOLDS_PCT
) -> DataFrame:
    """Compute the match rate and MRP mismatch rate at each stricter threshold, from ``with_mrp_check`` output."""
    per_threshold_sql = ", ".join(
        f"""struct({pct:d} AS threshold_pct, count_if(best_score >= {pct:d} / 100) AS matched,
                   count_if(best_score >= {pct:d} / 100 AND mrp_mismatch_flag) AS mrp_mismatches)"""
        for pct in thresholds_pct
    )
    return (
        checked_listings.selectExpr(
            f"array({per_threshold_sql}) AS sweep", "count(*) AS listings"
        )
        .selectExpr("inline(sweep)", "listings")
        .withColumns(
            {
                "match_rate": ratio("matched", "listings"),
                "mismatch_rate": ratio("mrp_mismatches", "matched"),
            }
        )
        .drop("listings")
    )


def build_review_queue(
    gaps: DataFrame, products: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return each flagged title and listed MRP, with the best alternative candidate whose MRP is within tolerance."""
    review_key = [*RAW_TITLE_KEY, "mrp_inr"]
    flagged = checkpoint(
        gaps.filter("mrp_mismatch_flag")
        .groupBy(*review_key, "matched_product_id", "our_mrp_inr")
        .agg(count("*").alias("listing_rows"))
        .select(*review_key, "listing_rows", "matched_product_id", "our_mrp_inr")
    )
    candidates = (
        score_candidates(normalize_distinct_titles(flagged, products), products)
        .filter(col("score") >= threshold)
        .join(products.filter("mrp_inr > 0"), "product_id")
        .selectExpr(*RAW_TITLE_KEY, "product_id", "score", "mrp_inr AS our_mrp_inr")
    )
    # The currently matched product needs no explicit exclusion, since it already fails the MRP check.
    alternatives = (
        skew_safe_join(
            flagged.select(*review_key), candidates, RAW_TITLE_KEY, nulls_match=True
        )
        .filter(~is_mrp_mismatch())
        .groupBy(*review_key)
        .agg(
            expr("min_by(product_id, (-score, product_id)) AS alternative_product_id"),
            expr("max(score) AS alternative_score"),
        )
    )
    return skew_safe_join(flagged, alternatives, review_key, "left", nulls_match=True)


def find_price_outliers(
    listings: DataFrame, factor: int = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Find listing rows whose parsed price is non-positive, or far from the listed MRP or the listing's median."""
    listing_key = ["city", "listing_id"]
    priced = listings.filter("price_inr IS NOT NULL")
    medians = exact_median(
        priced.filter("listing_id IS NOT NULL"), "price_inr", listing_key
    )

    def deviates_from(reference_col: str) -> Column:
        return expr(
            f"price_inr > {factor:d} * {reference_col} OR {factor:d} * price_inr < {reference_col}"
        )

    reason = (
        when(col("price_inr") <= 0, "not_positive")
        .when((col("mrp_inr") > 0) & deviates_from("mrp_inr"), "off_mrp")
        .when(deviates_from("median"), "off_history")
    )
    return (
        skew_safe_join(
            priced,
            medians.filter(col("value_count") >= MIN_PRICES_FOR_HISTORY),
            listing_key,
            "left",
        )
        .withColumns(
            {"median_price_inr": col("median").cast("double"), "reason": reason}
        )
        .filter("reason IS NOT NULL")
        .select(
            "listing_id",
            "city",
            "last_seen",
            "price_inr",
            "mrp_inr",
            "median_price_inr",
            "reason",
        )
    )


def _gap_columns(price_col: str, mrp_col: str) -> dict[str, Column]:
    gap = col(price_col) - col(mrp_col)
    return {
        "price_gap_inr": gap.try_cast(MONEY_TYPE),
        "price_gap_pct": percent(gap, mrp_col),
    }

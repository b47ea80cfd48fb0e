"""Reports on matching competitor listings to the catalogue, and on our price position.

When ``mart_dir`` is set, read-only reports reuse the matches stored there by the price build instead of
recomputing them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.functions.times import with_month
from supplymart.operators import (
    cards,
    crawl,
    matching,
    price_gaps,
    sales,
    title_search,
    titles,
)
from supplymart.periods import AS_OF, last_seven_days
from supplymart.plans import builds
from supplymart.plans.inputs import Inputs
from supplymart.sources.mart import Mart

_OBSERVATION_KEY = ("listing_id", "city", "last_seen")


def listing_title_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip promotional phrases from each distinct title and extract its catalogue brand and pack size."""
    inputs = Inputs(spark, data_dir)
    return titles.normalize_distinct_titles(inputs.listings, inputs.products)


def pack_size_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pack sizes, falling back to the title when the retailer's pack field is missing or invalid."""
    return titles.recover_pack_sizes(Inputs(spark, data_dir).listings)


def listing_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate products that share a listing's brand and pack size by name-to-title similarity."""
    inputs = Inputs(spark, data_dir)
    return matching.rank_candidates(inputs.listings, inputs.products)


def listing_product_match(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return each listing with its matched product, or the reason it is unmatched."""
    matched = Inputs(spark, data_dir, mart_dir).matched_listings
    return matched.select(
        *_OBSERVATION_KEY, *titles.RAW_TITLE_KEY, *matching.MATCH_COLUMNS
    )


def similar_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match product names to the titles that could not be matched on brand and pack size."""
    inputs = Inputs(spark, data_dir)
    unmatched_titles = title_search.get_unmatched_titles(
        matching.match_distinct_titles(inputs.listings, inputs.products)
    )
    return title_search.find_similar_products(unmatched_titles, inputs.products)


def competitor_price_gap(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compare each matched listing's shelf price with our retail price (MRP), flagging MRP mismatches."""
    return Inputs(spark, data_dir, mart_dir).price_gaps.select(
        *_OBSERVATION_KEY,
        "matched_product_id",
        "price_inr",
        "mrp_inr",
        "our_mrp_inr",
        "mrp_diff_pct",
        "mrp_mismatch_flag",
        "price_gap_inr",
        "price_gap_pct",
    )


def price_position_all_cities(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return the lowest trusted competitor price per product and city, with our price and the product's order value."""
    inputs = Inputs(spark, data_dir, mart_dir)
    return price_gaps.price_position_by_city(inputs.price_gaps, inputs["order_lines"])


def price_gap_by_city_category(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, mart_dir: str | None = None
) -> DataFrame:
    """Aggregate the gap between shelf prices and our MRP by city and category over the last seven days."""
    inputs = Inputs(spark, data_dir, mart_dir)
    gaps = price_gaps.price_gaps(
        inputs.matches_where(last_seven_days(as_of).covers("last_seen")),
        inputs.products,
    )
    return price_gaps.gap_by_city_and_category(gaps, inputs.products)


def match_rate_audit(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Count matched listings, unmatched listings by reason, and matches that fail the MRP check."""
    inputs = Inputs(spark, data_dir, mart_dir)
    return price_gaps.match_rate_by_reason(
        price_gaps.with_mrp_check(inputs.matched_listings, inputs.products)
    )


def price_position_audit(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Audit the price position for flagged matches and best sellers missing a Mumbai price, with reasons."""
    inputs = Inputs(spark, data_dir, mart_dir)
    best_sellers = sales.top_products_by_value(
        inputs["order_lines"], builds.TOP_PRODUCTS
    )
    return price_gaps.audit_price_position(
        inputs.price_gaps, best_sellers, builds.BENCHMARK_CITY
    )


def price_gap_history_build(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store and return weekly prices from detail pages allowed by robots.txt, compared with our MRP as of each date."""
    inputs = Inputs(spark, data_dir)
    inputs.require(["site_pages", "products", "product_price_history"])
    pages = inputs["site_pages"]
    price_windows = inputs["product_price_history"]
    observations = crawl.filter_allowed_urls(
        cards.extract_weekly_prices(pages, "url"), pages
    )
    gaps = price_gaps.build_gap_history(
        observations,
        cards.extract_listings_with_url(pages),
        inputs.products,
        price_windows,
    )
    return (
        Mart(spark, mart_dir)
        .store("competitor_price_gap_history", with_month(gaps, "observed_on"))
        .drop("month")
    )


def match_threshold_sweep(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Measure the trade-off between match coverage and suspected mismatches at higher similarity thresholds."""
    inputs = Inputs(spark, data_dir, mart_dir)
    return price_gaps.sweep_match_thresholds(
        price_gaps.with_mrp_check(inputs.matched_listings, inputs.products)
    )


def mismatch_review_queue(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store and return suspected mismatches for manual review, each with its best alternative candidate."""
    inputs = Inputs(spark, data_dir)
    queue = price_gaps.build_review_queue(inputs.price_gaps, inputs.products)
    return Mart(spark, mart_dir).store("mismatch_review_queue", queue)


def listing_price_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among successfully parsed listing prices, such as paise parsed as rupees."""
    return price_gaps.find_price_outliers(Inputs(spark, data_dir).listings)

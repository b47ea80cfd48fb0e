"""Reports on the crawled price-tracker pages."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import cards, crawl
from supplymart.sources.folder import SourceFolder
from supplymart.sources.mart import Mart


def robots_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether robots.txt allows each crawled URL, and report the matching rule."""
    pages = _read_site_pages(spark, data_dir)
    return crawl.with_robots_check(pages.select("url").distinct(), pages)


def crawl_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listing pages per city, marking those that a resumed crawl still needs to fetch."""
    return crawl.build_crawl_plan(_read_site_pages(spark, data_dir))


def listing_card_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card's ID, title, link, retailer, pack size and category."""
    parsed = cards.with_identity(cards.split_cards(_read_site_pages(spark, data_dir)))
    return parsed.select(*cards.CARD_KEY, *cards.IDENTITY_COLUMNS)


def listing_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card's shelf price and the city-specific HTML format it was parsed from."""
    parsed = cards.with_price(cards.split_cards(_read_site_pages(spark, data_dir)))
    return parsed.select(*cards.CARD_KEY, *cards.PRICE_COLUMNS)


def listing_card_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card's listed retail price (MRP), availability, rating and last-seen date."""
    parsed = cards.with_offer(cards.split_cards(_read_site_pages(spark, data_dir)))
    return parsed.select(*cards.CARD_KEY, *cards.OFFER_COLUMNS)


def listing_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings missing a price or title overall, by city and by availability, to detect page layout changes."""
    return cards.audit_parse_failures(
        cards.extract_listings(_read_site_pages(spark, data_dir))
    )


def failed_card_quarantine(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store and return the raw HTML of cards whose price failed to parse, for inspection."""
    pages = _read_site_pages(spark, data_dir)
    return Mart(spark, mart_dir).store(
        "quarantined_cards",
        cards.quarantine_failed_cards(cards.extract_listings(pages), pages),
    )


def product_page_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weekly price observations from the tables on product detail pages."""
    return cards.extract_weekly_prices(_read_site_pages(spark, data_dir))


def _read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(spark, data_dir)["site_pages"]

"""Extract competitor listings and price tables from raw price-tracker pages.

A *card* is the HTML element for one listing. It is keyed by the page's ``fetch_id`` and its ``position`` on the page,
because listing ids can be duplicated or missing. Fields that fail to parse are set to null and the row is kept.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from supplymart.functions import markup
from supplymart.functions.numbers import paise_to_rupees
from supplymart.functions.text import (
    NUMBER_PATTERN,
    DECIMAL_PATTERN,
    first_amount,
    strip,
)
from supplymart.functions.times import ISO_DATE, parse_iso_date
from supplymart.functions.urls import path_of
from supplymart.operators.crawl import filter_allowed_urls
from supplymart.operators.levels import totals_by_level
from supplymart.operators.shuffles import skew_safe_join, spread
from supplymart.workspace import checkpoint


class PriceMarkup(NamedTuple):
    """Selector and parsing options for a layout's shelf price, read from element text or an attribute in paise."""

    tag: str
    css_class: str
    paise_attribute: str | None = None
    number: str = NUMBER_PATTERN
    piece_separator: str = ""


CARD_CLASS = "product-item"
DETAIL_CLASS = "muted"
# Price selectors for the tracked cities. The first one that matches a card is used, even if its price fails to parse.
PRICE_MARKUPS = (
    PriceMarkup("span", "price"),
    PriceMarkup("span", "pricing-block", paise_attribute="data-price-paise"),
    PriceMarkup("div", "amt", number=DECIMAL_PATTERN, piece_separator=" "),
    PriceMarkup("b", "sellingPrice"),
)
# Maps card text to an availability status, in order of precedence.
AVAILABILITY_PHRASES = {"unavailable": "OUT_OF_STOCK", "in stock": "IN_STOCK"}

CARD_KEY = ("fetch_id", "position")
IDENTITY_COLUMNS = (
    "listing_id",
    "title_raw",
    "product_url",
    "retailer",
    "pack_size_raw",
    "category",
)
PRICE_COLUMNS = ("markup", "price_inr")
OFFER_COLUMNS = ("mrp_inr", "availability", "rating", "rating_count", "last_seen")
LISTING_COLUMNS = (
    "listing_id",
    "city",
    "title_raw",
    "retailer",
    "pack_size_raw",
    "category",
    "price_inr",
    *OFFER_COLUMNS,
    "product_url",
)
FAILURE_SAMPLE_SIZE = 5


def split_cards(pages: DataFrame) -> DataFrame:
    """Explode successfully fetched pages into one row per card, with raw ``card_html`` and ``details`` text."""
    fetched = spread(pages.filter("http_status = 200"), "fetch_id")
    exploded = fetched.select(
        "fetch_id", "url", "city", posexplode(_extract_card_elements("html"))
    )
    cards = exploded.selectExpr(
        "fetch_id", "pos + 1 AS position", "url", "city", "col AS card_html"
    )
    detail_lines = markup.elements("card_html", "div", DETAIL_CLASS)
    return cards.withColumn(
        "details", transform(detail_lines, lambda line: markup.extract_text(line, " "))
    )


def with_identity(cards: DataFrame) -> DataFrame:
    """Add the listing id, title and URL, plus the retailer, pack size and category from the first detail line."""
    extracted = cards.withColumns(
        {"_links": markup.elements("card_html", "a"), "_line": get("details", 0)}
    )
    line = col("_line")
    parts = when(line.contains(" . "), split(line, r" \. ")).otherwise(split(line, "·"))
    has_all_parts = array_size("_parts") >= 3
    return (
        extracted.withColumn("_parts", parts)
        .withColumns(
            {
                "listing_id": markup.extract_attribute("card_html", "data-listing-id"),
                "title_raw": markup.extract_text(
                    get(markup.elements(array_join("_links", ""), "strong"), 0)
                ),
                "product_url": markup.extract_attribute(get("_links", 0), "href"),
                **{
                    name: when(has_all_parts, strip(get("_parts", index)))
                    for index, name in enumerate(
                        ["retailer", "pack_size_raw", "category"]
                    )
                },
            }
        )
        .drop("_links", "_line", "_parts")
    )


def with_price(cards: DataFrame) -> DataFrame:
    """Add the shelf price and ``markup``, the CSS class of the element it was parsed from."""
    parsed_price = coalesce(*(_parse_price(selector) for selector in PRICE_MARKUPS))
    return cards.withColumn("_reading", parsed_price).select(
        *cards.columns, "_reading.*"
    )


def with_offer(cards: DataFrame) -> DataFrame:
    """Add MRP, availability and rating from the second detail line, and ``last_seen`` from the third."""
    offer = col("_offer")
    rating_pattern = r"(?U)rated\s*([0-9.]+)\s*\(\s*([0-9]+)\s*\)"
    status_cases = [
        when(offer.rlike(rf"(?i)\Q{phrase}\E"), status)
        for phrase, status in AVAILABILITY_PHRASES.items()
    ]
    return (
        cards.withColumn("_offer", get("details", 1))
        .withColumns(
            {
                "mrp_inr": first_amount(offer, after=r"(?U)MRP\s*₹\s*"),
                "availability": coalesce(*status_cases),
                "rating": regexp_extract(offer, rating_pattern, 1).try_cast("double"),
                "rating_count": regexp_extract(offer, rating_pattern, 2).try_cast(
                    "bigint"
                ),
                "last_seen": regexp_extract(get("details", 2), ISO_DATE, 0).try_cast(
                    "date"
                ),
            }
        )
        .drop("_offer")
    )


def extract_listings(pages: DataFrame) -> DataFrame:
    """Extract listings for all cities from pages allowed by robots.txt, without deduplicating."""
    return extract_listings_with_url(pages).drop("url")


def extract_listings_with_url(pages: DataFrame) -> DataFrame:
    """Return the same rows as ``extract_listings``, with the source page's ``url``."""
    # Parse first so that the join to the robots.txt rules shuffles a few fields per card instead of whole pages.
    parsed = with_offer(with_price(with_identity(split_cards(pages))))
    return filter_allowed_urls(parsed.select(*CARD_KEY, *LISTING_COLUMNS, "url"), pages)


def audit_parse_failures(listings: DataFrame) -> DataFrame:
    """Count listings with a missing price or title: overall, by city and by availability.

    Failures concentrated in one city indicate a layout change. They are expected for unavailable listings.
    """
    counts = listings.groupBy("city", "availability").agg(
        expr("count(*) AS listings"),
        expr("count_if(price_inr IS NULL) AS no_price"),
        expr("count_if(title_raw IS NULL) AS no_title"),
    )
    breakdowns = {"all": None, "city": "city", "availability": "availability"}
    totals = totals_by_level(
        counts,
        breakdowns,
        ["listings", "no_price", "no_title"],
        ("breakdown", "value"),
        "all",
    )
    return totals.selectExpr("*", "no_price = 0 AND no_title = 0 AS passed")


def sample_parse_failures(
    listings: DataFrame, pages: DataFrame, n: int = FAILURE_SAMPLE_SIZE
) -> DataFrame:
    """Return the raw HTML of the first ``n`` cards with a missing price."""
    failed = listings.filter("price_inr IS NULL").select(
        *CARD_KEY, "listing_id", "city"
    )
    return _with_card_html(
        broadcast(_group_cards_by_page(failed.orderBy(*CARD_KEY).limit(n))), pages
    )


def quarantine_failed_cards(
    listings: DataFrame, pages: DataFrame, sample_size: int = FAILURE_SAMPLE_SIZE
) -> DataFrame:
    """Return the raw HTML of all cards with a missing price, plus other cards of the same listing for comparison."""
    cards = checkpoint(
        listings.selectExpr(
            *CARD_KEY, "listing_id", "city", "price_inr IS NULL AS price_missing"
        )
    )
    failed = cards.filter("price_missing")
    priced = cards.filter("NOT price_missing")
    comparison_cards = skew_safe_join(
        priced, failed.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    quarantined = failed.unionByName(comparison_cards)
    card_key = struct(*CARD_KEY)
    max_sample_key = (
        quarantined.orderBy(*CARD_KEY).limit(sample_size).agg(F.max(card_key)).scalar()
    )
    # Avoid broadcasting the pages, which are far larger than their compressed file size suggests.
    cards_by_page = _group_cards_by_page(quarantined).hint("shuffle_hash")
    return _with_card_html(cards_by_page, pages).withColumn(
        "in_sample", card_key <= max_sample_key
    )


def extract_weekly_prices(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the dated price table rows from each product detail page, appending the page's ``extra_columns``."""
    listing_id = regexp_extract(path_of("url"), r"^/product/([0-9]+)\.html\z", 1)
    detail_pages = spread(
        pages.filter((col("http_status") == 200) & (listing_id != "")), "fetch_id"
    )

    def parse_observation(cells: Column) -> Column:
        day = when(
            array_size(cells) == 2, parse_iso_date(markup.extract_text(get(cells, 0)))
        )
        return struct(
            day.alias("observed_on"),
            first_amount(markup.extract_text(get(cells, 1))).alias("price_inr"),
        )

    rows = markup.extract_sibling_elements("html", "tr", ended_by="tr|table")
    cells = transform(
        rows, lambda row: markup.extract_sibling_elements(row, "td", ended_by="td|th")
    )
    observations = F.filter(
        transform(cells, parse_observation), lambda obs: obs["observed_on"].isNotNull()
    )
    return detail_pages.select(
        "fetch_id",
        listing_id.alias("listing_id"),
        "city",
        *extra_columns,
        posexplode(observations),
    ).selectExpr(
        "fetch_id", "pos + 1 AS position", "listing_id", "city", "col.*", *extra_columns
    )


def _extract_card_elements(html: Column | str) -> Column:
    return markup.elements(html, "div", CARD_CLASS)


def _parse_price(selector: PriceMarkup) -> Column:
    """Return ``markup`` and ``price_inr`` from the card's first element matching ``selector``, or null if none does."""

    def parse_element(element: Column) -> Column:
        if selector.paise_attribute:
            price = paise_to_rupees(
                markup.extract_attribute(element, selector.paise_attribute)
            )
        else:
            price = first_amount(
                markup.extract_text(element, selector.piece_separator), selector.number
            )
        return struct(lit(selector.css_class).alias("markup"), price.alias("price_inr"))

    return get(
        transform(
            markup.elements(
                "card_html", selector.tag, selector.css_class, selector.paise_attribute
            ),
            parse_element,
        ),
        0,
    )


def _group_cards_by_page(cards: DataFrame) -> DataFrame:
    return cards.groupBy("fetch_id").agg(
        collect_list(struct(*cards.columns)).alias("wanted")
    )


def _with_card_html(cards_by_page: DataFrame, pages: DataFrame) -> DataFrame:
    """Re-extract ``card_html`` for the output of ``_group_cards_by_page``, splitting each matching page only once."""
    return (
        pages.join(cards_by_page, "fetch_id")
        .select("wanted", posexplode(_extract_card_elements("html")))
        .selectExpr(
            "inline(filter(wanted, card -> card.position = pos + 1))",
            "col AS card_html",
        )
    )

"""Tests for product card parsing, price tables and crawl rules. All HTML, including malformed markup, is synthetic."""

import html
from datetime import date
from decimal import Decimal

from supplymart.functions import markup
from supplymart.operators import cards, crawl
from tests.support import evaluate_on_texts, source, collect_tuples

SITE = "https://tracker.example"
FOOTER = (
    '<footer><div class="muted">a . b . c</div><span class="price">49</span></footer>'
)


def pages(spark, *fetches):
    """Build a site_pages DataFrame with one row per (path, html) or (path, html, status) tuple."""
    rows = [
        {
            "fetch_id": n,
            "url": SITE + path,
            "city": "delhi",
            "html": text,
            "http_status": (status or [200])[0],
        }
        for n, (path, text, *status) in enumerate(fetches, 1)
    ]
    return source(spark, "site_pages", rows)


def collect_parsed_cards(spark, operator, columns, *contents):
    page = (
        "".join(f'<div class="product-item">{content}</div>' for content in contents)
        + FOOTER
    )
    parsed_df = operator(cards.split_cards(pages(spark, ("/", page))))
    return [row[1:] for row in collect_tuples(parsed_df, "position", *columns)]


def test_split_cards_uses_exact_class_name_and_matching_closing_tag(spark):
    expected_cards = [
        "<div class='x product-item'><div><div>deep</div></div><!-- </div> --></div>",
        '<DIV title="a > b" CLASS = "product-item\n promo">text</DIV >',
        "<div class=product-item>bare</div>",
    ]
    non_cards = [
        '<div class="product-item-ad">ad</div><div class="Product-Item"></div><div data-class="product-item"></div>',
        '<!-- <div class="product-item">old</div> --><span class="product-item"></span><divider class="product-item">',
        """<script>s = '<div class="product-item">';</script><div title=' class="product-item"'></div>""",
    ]
    page = (
        "".join(non_card + card for non_card, card in zip(non_cards, expected_cards))
        + "</div>"
        + FOOTER
    )
    cards_df = cards.split_cards(
        pages(spark, ("/", page), ("/", page, 503), ("/", None))
    )
    assert collect_tuples(cards_df, "position", "card_html") == list(
        enumerate(expected_cards, 1)
    )


def test_deeply_nested_card_ignores_footer_price(spark):
    nested_html = "<div>" * 200 + "no price" + "</div>" * 200
    card_contents = [
        '<span class="price">&#8377 120.50</span>',
        '<span class="price">1&comma;204&period;50</span>',
        nested_html,
    ]
    assert collect_parsed_cards(
        spark, cards.with_price, ["price_inr"], *card_contents
    ) == [(Decimal("120.50"),), (Decimal("1204.50"),), (None,)]


def test_href_preserves_query_parameters_resembling_html_entities(spark):
    links = ['<a href="/p?a=1&copy=2&region=3&amp;b=&copy">']
    assert evaluate_on_texts(
        spark, links, lambda link: markup.extract_attribute(link, "href")
    ) == ["/p?a=1&copy=2&region=3&b=©"]


def test_crawl_plan_reports_oversized_page_count_as_null(spark):
    plan_df = crawl.build_crawl_plan(
        pages(spark, ("/city/delhi/index.html", "page 1 of 99999999999"))
    )
    assert collect_tuples(plan_df, "page_no", "total_pages", "state") == [
        (1, None, "fetched")
    ]


def test_split_cards_extracts_nested_cards(spark):
    inner = '<div class="product-item">in</div>'
    outer = f'<div class="product-item">{inner}out</div>'
    assert collect_tuples(
        cards.split_cards(pages(spark, ("/", outer))), "position", "card_html"
    ) == [(1, outer), (2, inner)]


def test_pathological_markup_does_not_fail_or_hang(spark):
    opening_tag = '<div class="product-item">'
    pathological_pages = [
        opening_tag * 3000,
        opening_tag + "<div>" * 50_000,
        opening_tag + "<span>x</span>" * 50_000 + "</div>",
        opening_tag + '<a href="' + "x " * 50_000,
        "<div " + "a=b " * 50_000 + 'class="product-item"></div>',
        opening_tag
        + '<div class="muted">'
        + " " * 200_000
        + "x &#99999999999; &#xD800; &</div></div>",
        opening_tag + '<div class="muted">' + "<b " * 20_000 + "</div></div>",
        "<div " * 20_000,
    ]
    listings_df = cards.extract_listings(
        pages(spark, *(("/", page) for page in pathological_pages))
    )
    assert {row[0] for row in collect_tuples(listings_df)} >= {1, 2, 3, 4, 5, 6}


def test_entities_are_decoded_once_and_match_html_unescape(spark):
    texts = [
        "&#8377;5 &middot; O&#x27;Ruvi &amp;amp; &eacute;&Eacute; &#X1F600; &apos;",
        "R&D; a & b &unknown; &#; &#x; &a=1",
        "&#8377 120.50 &#0000000065;&#x41 &#8377120 &#1114109; &#0; &#xD800; &#150; &#xFEFF;",
        "1&comma;204&period;50 &centerdot; &AMP; &NotEqualTilde; &amp &notit; &copy=2 &nbsp1 &comma",
        "",
        None,
    ]
    assert evaluate_on_texts(spark, texts, markup.decode_entities) == [
        text and html.unescape(text) for text in texts
    ]


def test_identity_fields(spark):
    actual = collect_parsed_cards(
        spark,
        cards.with_identity,
        ["title_raw", "product_url", "retailer", "pack_size_raw", "category"],
        '<strong>no</strong><a><img></a><a href="/2"><strong>&nbsp;Tea <i>&amp;</i> Buns </strong></a>',
        """<a data-href="x" href='/p?a=1&amp;b=2'><strong></strong></a>"""
        '<div class="muted">A &middot; <b>1 g</b>&middot;C·D</div>',
        '<div class="small muted">A·x . 1.5 l . C</div>',
        '<div class="muted">A &middot; C</div><div class="muted">A . B . C</div>',
    )
    assert actual == [
        ("Tea&Buns", None, None, None, None),
        ("", "/p?a=1&b=2", "A", "1 g", "C"),
        (None, None, "A·x", "1.5 l", "C"),
        (None, None, None, None, None),
    ]


def test_listing_id_is_read_from_card_root_element(spark):
    page = (
        "<div data-listing-id='7' class='product-item'></div><div class=product-item data-listing-id=8></div>"
        '<div class="product-item" data-listing-id=""></div><div class="product-item"><i data-listing-id="9"></i></div>'
    )
    parsed_df = cards.with_identity(cards.split_cards(pages(spark, ("/", page))))
    assert collect_tuples(parsed_df, "position", "listing_id") == [
        (1, "7"),
        (2, "8"),
        (3, ""),
        (4, None),
    ]


def test_price_uses_highest_priority_markup_present(spark):
    selling_price_html = '<b class="sellingPrice">INR 1,012.505</b>'
    actual = collect_parsed_cards(
        spark,
        cards.with_price,
        cards.PRICE_COLUMNS,
        f'{selling_price_html}<span class="price-old">9</span><span class="deal price"><span>&#8377;</span>1,204.50</span>',
        f'<span class="price"></span>{selling_price_html}',
        '<span class="pricing-block">3</span><span data-price-paise="1250" class="pricing-block"></span>',
        f'<span class="pricing-block" data-price-paise="tbd"></span>{selling_price_html}',
        '<div class="amt"><em>Rs.</em> 2 for 12.50 <small>incl. 5.00 tax</small></div>',
        f'<div class="amt">Rs. 88</div>{selling_price_html}',
        f'<span class="pricing-block"></span><br>{selling_price_html}',
        "no price",
    )
    assert actual == [
        ("price", Decimal("1204.50")),
        ("price", None),
        ("pricing-block", Decimal("12.50")),
        ("pricing-block", None),
        ("amt", Decimal("12.50")),
        ("amt", None),
        ("sellingPrice", Decimal("1012.51")),
        (None, None),
    ]


def test_offer_fields(spark):
    def make_details_html(*lines):
        return "".join(f'<div class="muted">{line}</div>' for line in ("first", *lines))

    actual = collect_parsed_cards(
        spark,
        cards.with_offer,
        cards.OFFER_COLUMNS,
        make_details_html(
            "MRP&nbsp;&#8377; 1,250 . IN STOCK . rated4.2(31)", "Last seen: 2026-06-20"
        ),
        make_details_html(
            "MRP 9 . not in stock: <b>Unavailable</b> . rated 4.2.1 (3)",
            "2026-02-30 or 2026-03-01",
        ),
        make_details_html("Out of stock on 2026-06-20"),
    )
    assert actual == [
        (Decimal(1250), "IN_STOCK", 4.2, 31, date(2026, 6, 20)),
        (None, "OUT_OF_STOCK", None, 3, None),
        (None, None, None, None, None),
    ]


def test_quarantine_includes_all_cards_of_failed_listing_without_duplicates(spark):
    def make_card_html(id_attr, price=""):
        return f'<div class="product-item" {id_attr}><span class="price">{price}</span></div>'

    id_attr_7 = 'data-listing-id="7"'
    id_attr_8 = 'data-listing-id="8"'
    pages_df = pages(
        spark,
        (
            "/1",
            make_card_html(id_attr_7)
            + make_card_html(id_attr_8, 5)
            + make_card_html(""),
        ),
        (
            "/2",
            make_card_html("", 5)
            + make_card_html(id_attr_7, 5)
            + make_card_html(id_attr_7),
        ),
    )
    quarantined_df = cards.quarantine_failed_cards(
        cards.extract_listings(pages_df), pages_df, sample_size=3
    )
    assert collect_tuples(
        quarantined_df,
        "fetch_id",
        "position",
        "price_missing",
        "card_html",
        "in_sample",
    ) == [
        (1, 1, True, make_card_html(id_attr_7), True),
        (1, 3, True, make_card_html(""), True),
        (2, 2, False, make_card_html(id_attr_7, 5), True),
        (2, 3, True, make_card_html(id_attr_7), False),
    ]


def test_price_table_rows_require_two_cells_and_valid_date(spark):
    table_html = (
        "<table><tr><th>Week</th><th>Price</th></tr>"
        '<tr class="new"><td> <b>2026-06-23</b> </td><td>&#8377;1,154.925</td></tr>'
        "<tr><td>2026-02-30</td><td>1</td></tr><tr><td>by 2026-06-16</td><td>2</td></tr>"
        "<tr><td>2026-06-09</td><td>3</td><td>4</td></tr>"
        f"<tr><td>2026-06-02<td>n/a</table>{FOOTER}"
    )
    prices_df = cards.extract_weekly_prices(
        pages(
            spark, ("/product/12.html", table_html), ("/product/12.html?x", table_html)
        )
    )
    assert collect_tuples(prices_df) == [
        (1, 1, "12", "delhi", date(2026, 6, 23), Decimal("1154.93")),
        (1, 2, "12", "delhi", date(2026, 6, 2), None),
    ]


def test_robots_check_applies_first_matching_rule_from_latest_file(spark):
    rules = (
        "Disallow: /early\r\nUser-agent: otherbot\r\nDisallow: /\r\n\r\n USER-AGENT : * # everyone\r\n"
        "allow: /staff/open\r\nDisallow:\t/staff # drafts\r\nAllow: /staff/later\r\n# Disallow: /c\r\nDisallow: /a.c*\n"
        "User-agent: *bot\nDisallow: /b\nUser-agent: *\nDisallow: /q?x=1"
    )
    expected = {
        "/staff/open/1": (True, "/staff/open"),
        "/staff/later": (False, "/staff"),
        "/q?x=12": (False, "/q?x=1"),
        **dict.fromkeys(
            ["/Staff", "/early", "/abc", "/b", "/c", "/robots.txt"], (True, None)
        ),
    }
    robots_fetches = [
        ("/robots.txt", "User-agent: *\nDisallow: /"),
        ("/robots.txt", rules),
        ("/robots.txt", "", 404),
    ]
    pages_df = pages(spark, *((path, "") for path in expected), *robots_fetches)
    checked_df = crawl.with_robots_check(pages_df.select("url").distinct(), pages_df)
    assert {
        url.removeprefix(SITE): tuple(rest) for url, *rest in collect_tuples(checked_df)
    } == expected


def test_empty_disallow_rule_allows_all_urls(spark):
    pages_df = pages(spark, ("/robots.txt", "User-agent: *\nDisallow:\nDisallow: /"))
    assert collect_tuples(
        crawl.with_robots_check(pages_df.select("url"), pages_df),
        "allowed",
        "matched_prefix",
    ) == [(True, "")]


def test_build_crawl_plan(spark):
    pages_df = pages(
        spark,
        ("/city/a/index.html", "page 1 of 9"),
        ("/city/a/index.html", "PAGE 1\n of\xa03"),
        ("/city/a/index.html?p=2", "page 1 of 5"),
        ("/city/a/index_p2.html", None, None),
        ("/city/b/page/1.html", None),
        ("/city/c/page/1.html", "page 1 of 0"),
        ("/city/d/page/1.html", "page 1 of 25000"),
    )
    plan_df = crawl.build_crawl_plan(pages_df)
    assert collect_tuples(plan_df.filter("city < 'd'")) == [
        (f"{SITE}/city/a/index.html", "a", 1, 3, "fetched"),
        (f"{SITE}/city/a/index_p2.html", "a", 2, 3, "failed"),
        (f"{SITE}/city/a/index_p3.html", "a", 3, 3, "pending"),
        (f"{SITE}/city/b/page/1.html", "b", 1, 1, "fetched"),
    ]
    assert collect_tuples(plan_df.filter("city = 'd'"), "page_no") == [
        (n,) for n in range(1, 25001)
    ]

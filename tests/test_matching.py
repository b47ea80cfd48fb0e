"""Tests for matching listings to the product catalogue. Brands, products and retailers are fictional."""

import difflib
import random
from decimal import Decimal

from supplymart.operators import matching, price_gaps, title_search, titles
from tests.support import (
    assert_rows_equal,
    evaluate_on_texts,
    make_df,
    source,
    collect_tuples,
)


def make_products(spark, *names, brand="Acme", mrp=Decimal(100)):
    common_fields = {
        "brand": brand,
        "pack_size_value": 400.0,
        "pack_size_uom": "g",
        "mrp_inr": mrp,
    }
    return source(
        spark,
        "products",
        (
            {"product_id": n, "product_name": name, **common_fields}
            for n, name in enumerate(names, 1)
        ),
    )


def make_listings(spark, *rows):
    defaults = {
        "city": "mumbai",
        "title_raw": "Acme Oats 400g",
        "pack_size_raw": "400 g",
    }
    return source(
        spark,
        "competitor_listings",
        ({**defaults, "listing_id": f"{n:04}", **row} for n, row in enumerate(rows)),
    )


def test_clean_title(spark):
    raw_titles = [
        "Pack of 2 COMBO Acme \xa0Oats 400g (new)",
        "Combos |Best Before 6M-\tFamily Pack",
        "Écombo Pack  of 2",
        None,
    ]
    assert evaluate_on_texts(spark, raw_titles, titles.clean_title) == [
        "Acme Oats 400g",
        "Combos",
        "Écombo Pack of 2",
        "",
    ]


def test_pack_field_must_start_with_a_size(spark):
    raw_sizes = [
        " 400 ml",
        "1.5L jar",
        ".5\xa0Kg",
        "2 x 200 g",
        "400 gm",
        "1.2.5 g",
        None,
    ]
    parsed_df = titles.with_clean_title_and_pack(
        make_listings(spark, *({"pack_size_raw": size} for size in raw_sizes))
    )
    sizes = [
        row[1:]
        for row in collect_tuples(parsed_df, "listing_id", "pack_value", "pack_uom")
    ]
    assert sizes == [(400.0, "ML"), (1.5, "L"), (0.5, "KG"), *[(None, None)] * 4]


def test_pack_size_falls_back_to_last_size_in_title(spark):
    titles_and_sizes = [
        ("a 1kg 2 x 200g, 3 gm", "big"),
        ("b 1kg", "5 l"),
        ("c 1.2.5 g 7g_", None),
    ]
    recovered_df = titles.recover_pack_sizes(
        make_listings(
            spark,
            *(
                {"title_raw": title, "pack_size_raw": size}
                for title, size in titles_and_sizes
            ),
        )
    )
    assert [row[3:] for row in collect_tuples(recovered_df)] == [
        (200.0, "G", "title"),
        (5.0, "L", "field"),
        (None, None, "none"),
    ]


def test_brand_uses_longest_prefix_match(spark):
    products_df = source(
        spark,
        "products",
        [{"brand": brand} for brand in ("Acme", "ACME", "Acme Gold", "Délice", None)],
    )
    titles_df = make_df(
        spark,
        "title_clean string",
        [("acme gold tea",), ("AcmeValley",), ("Acm",), ("Delice",), ("Acme",), ("",)],
    )
    assert dict(collect_tuples(titles.with_brand(titles_df, products_df))) == {
        "acme gold tea": "ACME GOLD",
        "AcmeValley": "ACME",
        "Acme": "ACME",
        **dict.fromkeys(["Acm", "Delice", ""]),
    }


def test_returns_one_match_result_per_listing(spark):
    listings_df = make_listings(
        spark,
        {},
        {},
        {"title_raw": None},
        {"pack_size_raw": "0.4 kg"},
        {"title_raw": "Acme " + "z" * 35},
    )
    matched_df = matching.match_listings(
        listings_df, make_products(spark, None, "Acme Oats 400g", "ACME OATS 400G")
    )
    assert [
        row[1:]
        for row in collect_tuples(
            matched_df,
            "listing_id",
            "matched_product_id",
            "match_score",
            "match_reason",
        )
    ] == [
        (2, 1.0, "fuzzy_tiebreak_among_3_candidates"),
        (2, 1.0, "fuzzy_tiebreak_among_3_candidates"),
        (None, None, "no_brand_or_pack_parsed"),
        (None, None, "no_candidate_brand_pack_combo"),
        (None, 0.185, "below_threshold_0.45 (fuzzy_tiebreak_among_3_candidates)"),
    ]


def test_match_threshold_is_inclusive(spark):
    listings_df = make_listings(
        spark,
        {"title_raw": "Acme Oats" + "z" * 22},
        {"title_raw": "Acme Oats" + "z" * 23},
    )
    assert collect_tuples(
        matching.match_listings(listings_df, make_products(spark, "Acme Oats")),
        "match_score",
        "match_reason",
    ) == [
        (0.439, "below_threshold_0.45 (unique_brand_pack_match)"),
        (0.45, "unique_brand_pack_match"),
    ]


def test_best_match_in_large_candidate_set_equals_brute_force(spark):
    rng = random.Random(3)
    product_names, listing_titles = (
        [
            "ACME " + "".join(rng.choices("ABCD ", k=rng.randint(0, 9))) + "X"
            for _ in range(n)
        ]
        for n in (700, 40)
    )
    matched_df = matching.match_listings(
        make_listings(spark, *({"title_raw": title} for title in listing_titles)),
        make_products(spark, *product_names),
    )
    for title, product_id, score, candidate_count in collect_tuples(
        matched_df, "title_raw", "matched_product_id", "best_score", "candidates"
    ):
        scores = [
            difflib.SequenceMatcher(None, " ".join(title.split()), name).ratio()
            for name in product_names
        ]
        assert (product_id, score, candidate_count) == (
            scores.index(max(scores)) + 1,
            max(scores),
            len(product_names),
        )


def test_mrp_mismatch_is_flagged_only_above_ten_percent(spark):
    listings_df = make_listings(
        spark,
        *(
            {"mrp_inr": mrp and Decimal(mrp)}
            for mrp in ("110", "110.01", "89.99", "0", None)
        ),
    )
    flags = {}
    for product_mrp in (Decimal(100), Decimal(0), None):
        products_df = make_products(spark, "Acme Oats 400g", mrp=product_mrp)
        gaps_df = price_gaps.price_gaps(
            matching.match_listings(listings_df, products_df), products_df
        )
        flags[product_mrp] = [
            flag
            for _, flag in collect_tuples(gaps_df, "listing_id", "mrp_mismatch_flag")
        ]
    assert flags == {
        100: [False, True, True, True, False],
        0: [True, True, True, False, False],
        None: [False] * 5,
    }


def test_price_outliers_report_first_applicable_reason(spark):
    observations = [
        ("a", 0, 10),
        ("b", 21, 10),
        ("b", 20, 10),
        ("c", 10, None),
        ("c", 12, None),
        ("c", 13, 0),
        ("c", 26, None),
        (None, 99, None),
    ]
    rows = (
        {
            "listing_id": listing_id,
            "price_inr": Decimal(price),
            "mrp_inr": None if mrp is None else Decimal(mrp),
        }
        for listing_id, price, mrp in observations
    )
    outliers_df = price_gaps.find_price_outliers(make_listings(spark, *rows))
    assert collect_tuples(outliers_df, "price_inr", "median_price_inr", "reason") == [
        (0, None, "not_positive"),
        (21, None, "off_mrp"),
        (26, 12.5, "off_history"),
    ]


def test_title_search_matches_brute_force_jaccard_similarity(spark):
    rng = random.Random(4)
    product_names, listing_titles = (
        ["".join(rng.choices("ABÉ", k=rng.randint(1, 16))) for _ in range(200)]
        for _ in range(2)
    )

    def get_trigrams(text: str) -> set[str]:
        return {text[i : i + 3] for i in range(len(text) - 2)}

    expected = [
        (title, product_id, intersection_size / union_size)
        for title in set(listing_titles)
        for product_id, name in enumerate(product_names, 1)
        if (intersection_size := len(get_trigrams(title) & get_trigrams(name)))
        and 10 * intersection_size
        >= 6 * (union_size := len(get_trigrams(title) | get_trigrams(name)))
    ]
    assert len(expected) > 50
    assert_rows_equal(
        title_search.find_similar_products(
            make_df(spark, "title string", zip(set(listing_titles))),
            make_products(spark, *product_names),
        ),
        expected,
    )

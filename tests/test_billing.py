"""Tests for invoices, carriers and cursor pagination. All response bodies, including malformed ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from supplymart import session
from supplymart.operators import billing
from supplymart.periods import history
from tests.support import get_final_plan, source, collect_tuples


def make_responses(spark, *bodies, endpoint="freight_invoices"):
    """Build one response row per body. Pass a dict instead of a string to set other columns too."""
    defaults = {
        "pull_id": 1,
        "endpoint": endpoint,
        "fetched_at": datetime(2026, 1, 1),
        "http_status": 200,
    }
    rows = (body if isinstance(body, dict) else {"body": body} for body in bodies)
    return source(
        spark,
        "carrier_responses",
        ({**defaults, "response_id": n, **row} for n, row in enumerate(rows, 1)),
    )


def test_page_must_be_a_single_valid_json_object(spark):
    records_json = '[{"invoice_id": "A"}]'
    valid_bodies = [
        f' {{"invoices": [], "data": {records_json}}}\n',
        f'{{"invoices": "none", "results": {records_json}, "data": [{{}}, {{}}]}}',
        f'{{"page_size": 1, "page_size": 2, "data": {records_json}}}',
        f'{{"invoices": {{"a": [1]}}, "results": null, "data": {records_json}}}',
    ]
    invalid_bodies = [
        f'{{"data": {records_json}, "next_cur',
        f'{{"data": {records_json}',
        f'{{"data": {records_json}}} trailing',
        f'{{"data": {records_json}}}}}',
        f'{{"data": {records_json}}}{{"data": {records_json}}}',
        f'{{"page_size": tru, "data": {records_json}}}',
        f'{{"data": {records_json}, "x": NaN}}',
        "{'data': [{'invoice_id': 'A'}]}",
        f'[{{"data": {records_json}}}]',
        f'{{"data": {records_json}}}, 1]',
        f'{{"data": {records_json}}}, {{}}',
        "null",
        "7",
        "",
        None,
    ]
    pages_df = billing.parse_invoice_responses(
        make_responses(spark, *valid_bodies, *invalid_bodies, "{}")
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            pages_df.selectExpr("response_id", "readable", "size(records)")
        )
    ]
    assert actual == [(True, 1)] * len(valid_bodies) + [(False, 0)] * len(
        invalid_bodies
    ) + [(True, 0)]


def test_malformed_fields_and_records_do_not_affect_valid_ones(spark):
    base_record = {"invoice_date": "2026-06-30"}
    records = [
        {
            **base_record,
            "amount": "much",
            "service_date": "2026-02-30",
            "status": "PAID",
            "created_at_utc": "soon",
            "tax": {"amount": 1},
        },
        5,
        None,
        {"invoice_date": "2026-07-01"},
        {
            **base_record,
            "amount": -1050,
            "service_date": "2026-06-29",
            "created_at_utc": "2026-03-31T19:00:00",
        },
        {**base_record, "created_at_utc": "2026-03-31T19:00:00+05:30"},
    ]
    fact_df = billing.build_invoice_fact(
        make_responses(spark, json.dumps({"data": records})), history()
    )
    assert collect_tuples(
        fact_df, "position", "amount_inr", "service_date", "status", "created_at_ist"
    ) == [
        (1, None, None, "PAID", None),
        (5, Decimal("-10.50"), date(2026, 6, 29), None, datetime(2026, 4, 1, 0, 30)),
        (6, None, None, None, datetime(2026, 3, 31, 19)),
    ]


def test_type_coercion_is_consistent_across_pages(spark):
    amounts = [
        "1250",
        '"1250"',
        "1250.0",
        "1.25e3",
        "true",
        "1250.9",
        '"n/a"',
        "[1]",
        "1e30",
    ]
    records_json = ", ".join(
        f'{{"amount": {amount}, "distance_km": "NaN", "temperature_controlled": 1}}'
        for amount in amounts
    )
    bodies = [
        f'{{"page_size": 1, "page_size": 2, "invoices": "[7]", "data": [{records_json}{suffix}]}}'
        for suffix in ("", ", 5")
    ]
    records_df = billing.invoice_records(make_responses(spark, *bodies)).filter(
        "position < 10"
    )
    assert [
        row[2:]
        for row in collect_tuples(
            records_df,
            "response_id",
            "position",
            "amount",
            "distance_km",
            "temperature_controlled",
        )
    ] == ([(1250, None, None)] * 4 + [(None, None, None)] * 5) * 2


def test_parses_body_once_and_allows_duplicate_keys_in_any_session(spark):
    new_session = spark.newSession()
    new_session.conf.unset(session.ALLOW_DUPLICATE_JSON_KEYS)
    # "note" holds the records array's JSON as a string, which must not cause the array to be treated as a string.
    bodies = (
        '{"note": "[{}]", "data": [7], "data": [{"status": "A", "status": "B"}]}',
        '{"note": "[{}]", "data": [{}]}',
    )
    records_df = billing.invoice_records(make_responses(new_session, *bodies))
    assert collect_tuples(records_df, "response_id", "status") == [(1, "B"), (2, None)]
    assert get_final_plan(records_df).count(
        "parseJson"
    ) == 1 and "from_json" not in get_final_plan(records_df)


def test_deduplication_keeps_latest_invoice_including_nulls(spark):
    def make_page(*statuses):
        return json.dumps(
            {"data": [{"invoice_id": "A", "status": status} for status in statuses]}
        )

    responses_df = make_responses(
        spark,
        {"body": make_page("PAID", None), "fetched_at": datetime(2026, 2, 1)},
        make_page("PENDING"),
    )
    assert collect_tuples(
        billing.get_latest_invoices(billing.invoice_records(responses_df), "status")
    ) == [("A", None)]


def test_parses_carriers_from_supported_envelopes(spark):
    responses_df = make_responses(
        spark,
        ' [{"carrier_id": "a", "name": "Old", "regions": ["N"]}, {"name": "No id"}]',
        '{"carriers": [], "results": [{"carrier_id": "a", "name": "New", "regions": ["S", "N"], "sla_hours": 9}]}',
        '{"data": [{"carrier_id": "b", "regions": []}, {"sla_hours": "long", "carrier_id": "c", "regions": null}]}',
        '{"fleet": [{"carrier_id": "d"}]}',
        '[{"carrier_id": "e"}',
        endpoint="carriers",
    )
    assert collect_tuples(
        billing.carriers(responses_df),
        "carrier_id",
        "name",
        "sla_hours",
        "regions",
        "times_listed",
    ) == [
        ("a", "New", 9, "S, N", 2),
        ("b", None, None, "", 1),
        ("c", None, None, None, 1),
    ]


def test_field_profile_distinguishes_null_from_missing(spark):
    body = '{"data": [{"a": null, "A": "null", "tax": {"rate": 1}}, {"a": 1}, 5, null], "next_cursor": null}'
    profile_df = billing.profile_feed_fields(
        make_responses(spark, body, '{"data": [{"cut')
    )
    assert collect_tuples(
        profile_df, "level", "field", "occurrences", "null_values"
    ) == [
        ("envelope", "data", 1, 0),
        ("envelope", "next_cursor", 1, 1),
        ("record", "A", 1, 0),
        ("record", "a", 2, 1),
        ("record", "tax", 1, 0),
    ]


def test_detects_complete_broken_and_cyclic_cursor_chains(spark):
    def make_page(pull_id, cursor, next_cursor, invoice_count=1):
        body = json.dumps({"data": [{}] * invoice_count, "next_cursor": next_cursor})
        return {"pull_id": pull_id, "request_cursor": cursor, "body": body}

    responses_df = make_responses(
        spark,
        *(
            make_page(1, None, "lost"),
            make_page(1, None, "b", 2),
            make_page(1, "b", None, 3),
            make_page(1, "stray", "b"),
        ),
        *(make_page(2, None, "b"), make_page(2, "b", "c"), make_page(2, "C", None)),
        *(make_page(3, None, "b"), make_page(3, "b", "c"), make_page(3, "c", "b")),
        make_page(4, "b", None),
        {**make_page(5, None, None), "http_status": 503},
    )
    assert collect_tuples(billing.validate_cursor_chains(responses_df)) == [
        (1, "complete", 2, 5, 1, None),
        (2, "broken", 2, 2, 1, "c"),
        (3, "loop", 3, 3, 0, None),
        (4, "broken", 0, 0, 1, None),
        (5, "broken", 0, 0, 0, None),
    ]

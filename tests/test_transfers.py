"""Tests for file ingestion and export. All file contents, including malformed ones, are synthetic."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader

from supplymart.plans import transfers
from supplymart.sources import page_files
from supplymart.sources.csv_files import read_csv, write_csv
from supplymart.sources.folder import SourceFolder
from supplymart.sources.jdbc import read_database_table
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import SourceError, get_declared_columns
from tests.support import make_arrow_table, make_df, land_file, source, collect_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        "\\N",
        '\\"',
        "null",
        "007",
        "#note",
        " padded\t",
        "किराना 😀",
    ),
    *(
        "line\nbreak",
        "crlf\r\nbreak",
        "lone\rreturn",
        "\n",
        'quote"\n,end',
        "x" * 5000,
        "nul\x00byte",
    ),
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    typed_values = {
        "order_date": date(2026, 3, 8),
        "order_value_gross_inr": Decimal("-0.05"),
        "recorded_at": datetime(2026, 3, 8, 2, 30, 0, 123456),
    }
    orders_df = source(
        spark,
        "outlet_orders",
        [
            {},
            *(
                {"order_id": 1, "created_at": text, **typed_values}
                for text in EDGE_CASE_TEXTS
            ),
        ],
    )
    regions_df = source(
        spark, "regions", ({"status": text} for text in EDGE_CASE_TEXTS)
    )
    for name, df in {
        "outlet_orders": orders_df,
        "regions": regions_df,
        "outlets": source(spark, "outlets", []),
    }.items():
        write_csv(df, str(tmp_path / name))
        assert collect_tuples(
            read_csv(spark, str(tmp_path / name), name)
        ) == collect_tuples(df)


def test_loads_external_csv_with_crlf_line_endings(spark, tmp_path):
    lines = [
        ",".join(get_declared_columns("regions")),
        '1,N,"North, Upper",,"",2020-01-31,ACTIVE',
    ]
    (tmp_path / "regions.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    summary_df = transfers.load_csv_sources(
        spark, str(tmp_path), str(tmp_path / "mart"), ["regions"]
    )
    assert collect_tuples(summary_df) == [("regions", 1, 1, 19)]
    assert collect_tuples(SourceFolder(spark, tmp_path / "mart")["regions"]) == [
        (1, "N", "North, Upper", None, "", date(2020, 1, 31), "ACTIVE")
    ]


def test_csv_load_writes_nothing_on_missing_table_or_header_mismatch(spark, tmp_path):
    (tmp_path / "regions.csv").write_text(
        ",".join(get_declared_columns("regions")) + "\n"
    )
    (tmp_path / "outlets.csv").write_text(
        ",".join(reversed(get_declared_columns("outlets"))) + "\n"
    )
    for invalid_table, expected_error in [
        ("outlets", "header"),
        ("products", "not found"),
    ]:
        with pytest.raises(SourceError, match=expected_error):
            transfers.load_csv_sources(
                spark, str(tmp_path), str(tmp_path / "mart"), ["regions", invalid_table]
            )
    assert not (tmp_path / "mart").exists()


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_pages_are_loaded_byte_for_byte(spark, tmp_path, monkeypatch, arrow_can_open):
    if not arrow_can_open:
        monkeypatch.setattr(page_files, "_ARROW_SCHEMES", {"file": "unheard-of"})
    pages = {
        ("navi mumbai+", 1): "\ufeff <p>₹\r\n</p>\n\n",
        ("none", 2): "same",
        ("delhi", 30): "same",
    }
    for (city, fetch_id), text in pages.items():
        (tmp_path / city).mkdir()
        (tmp_path / city / f"{fetch_id}.html").write_bytes(text.encode())
    expected = [
        (key, city, len(text), hashlib.sha256(text.encode()).hexdigest())
        for (city, key), text in pages.items()
    ]
    assert collect_tuples(transfers.load_page_folder(spark, str(tmp_path))) == expected
    with pytest.raises(SourceError):
        transfers.load_page_folder(spark, str(tmp_path / "absent"))


def test_page_files_are_listed_on_executors_and_read_without_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_files, "BYTES_PER_BATCH", 100)
    paths = [*(f"mumbai/{n}.html" for n in range(800)), "2026/week 3/100%/800.html"]
    for path in [*paths, "mumbai/notes.txt", "mumbai/.7.html", "_drafts/8.html"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    (tmp_path / "delhi").mkdir()
    pages_df = page_files.read_page_files(spark, str(tmp_path))
    assert collect_tuples(pages_df) == [
        (n, path.split("/")[-2], path) for n, path in enumerate(paths)
    ]
    assert (
        not any(str(tmp_path) in input_file for input_file in pages_df.inputFiles())
        and len(pages_df.inputFiles()) < 20
    )
    partition_sizes = [
        n
        for _, n in collect_tuples(
            pages_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < 2 * len(paths) / spark.sparkContext.defaultParallelism
    assert page_files.read_page_files(spark, str(tmp_path / "delhi")).isEmpty()


def test_malformed_invoice_pages_are_quarantined(spark, tmp_path):
    valid_json = '{"data": [{"amount": 150}, {"amount": null}, {"amount": -20}]}'
    truncated_json = '{"data": [{"amount": 9}, {"amo'
    for month, lines in {
        "2026-03": [valid_json, truncated_json, valid_json],
        "2026-04": ["[]"],
    }.items():
        partition_dir = tmp_path / "landed" / f"fetch_month={month}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "pages.jsonl").write_text("\n".join(lines) + "\n")
    summary_df = transfers.load_invoice_files(
        spark, str(tmp_path / "landed"), str(tmp_path / "mart")
    )
    assert collect_tuples(summary_df) == [
        ("2026-03", 3, 1, 6, 260),
        ("2026-04", 1, 1, 0, 0),
    ]
    assert collect_tuples(
        Mart(spark, tmp_path / "mart")["quarantined_invoice_pages"]
    ) == [("2026-03", truncated_json), ("2026-04", "[]")]


def test_repeated_exports_leave_no_stale_files_for_recursive_readers(
    spark, tiny, tmp_path
):
    land_file(
        tmp_path,
        "deliveries",
        "other",
        make_arrow_table("deliveries", [{"planned_arrival": "1999-01-01"}]),
    )
    export_dir = tmp_path / "export"
    _, first, second = (
        collect_tuples(transfers.flat_mart_export(spark, folder, str(export_dir)))
        for folder in (str(tmp_path), tiny, tiny)
    )
    assert first == second and spark.read.csv(
        str(export_dir), header=True
    ).count() == len(first)
    assert {path.parent.name for path in export_dir.glob("*/*.csv")} == {
        f"export_month={row[-1]}" for row in first
    }
    assert sum(
        len(path.read_text().splitlines()) - 1 for path in export_dir.rglob("*.csv")
    ) == len(first)


def test_jdbc_read_partitions_by_key_range_and_casts_to_schema(spark, monkeypatch):
    """The JDBC reader is stubbed, so no database is required."""
    jdbc_calls = []

    def fake_jdbc(self, url, table, *partition_args, properties):
        jdbc_calls.append((table, *partition_args))
        if not partition_args:
            return make_df(spark, "lowest int, highest int", [(3, 90)])
        return make_df(
            spark,
            ", ".join(f"{name} string" for name in get_declared_columns("regions")),
            [("3", *"abcd", "2020-01-31", "e")],
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    regions_df = read_database_table(
        spark, "jdbc:example://nowhere", "regions", connections=4
    )
    assert jdbc_calls[-1] == ("regions", "region_id", 3, 91, 4)
    assert collect_tuples(regions_df) == [(3, *"abcd", date(2020, 1, 31), "e")]

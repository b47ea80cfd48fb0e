import os
from pathlib import Path

import pytest

from supplymart.plans import builds, incremental
from supplymart.session import build_session
from supplymart.sources.mart import Mart


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The test tables are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("supplymart-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def full_mart(spark, small, tmp_path_factory) -> Mart:
    """Build the core, freight, price and current-invoice tables from the small dataset. Treat as read-only."""
    mart = Mart(spark, tmp_path_factory.mktemp("full-mart"))
    for build in (
        builds.core_mart_build,
        builds.freight_mart_build,
        builds.price_gap_mart_build,
    ):
        build(spark, small, mart.path)
    incremental.invoice_status_upsert(spark, small, mart.path, cutoffs=[])
    return mart

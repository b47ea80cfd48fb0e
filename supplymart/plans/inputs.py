"""Source tables, prepared for use by the operators."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from supplymart.operators import billing, cleaning, inventory, matching, price_gaps
from supplymart.sources.folder import SourceFolder
from supplymart.sources.mart import Mart
from supplymart.sources.schemas import OPERATIONAL_TABLES


class Inputs(SourceFolder):
    """A source folder with lazily cleaned tables as attributes; raw tables stay available by name.

    When ``mart_dir`` is set, product matches are read from that mart instead of being recomputed.
    """

    def __init__(
        self, spark: SparkSession, path: str, mart_dir: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self._mart = Mart(spark, mart_dir) if mart_dir else None

    @cached_property
    def outlets(self) -> DataFrame:
        return cleaning.clean_outlets(self["outlets"])

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.quantities_to_eaches(self["order_lines"])

    @cached_property
    def returns(self) -> DataFrame:
        return cleaning.normalize_return_sign(self["returns_credit_notes"])

    @cached_property
    def invoice_records(self) -> DataFrame:
        return billing.invoice_records(self["carrier_responses"])

    @cached_property
    def orders(self) -> DataFrame:
        return self["outlet_orders"]

    @cached_property
    def deliveries(self) -> DataFrame:
        return self["deliveries"]

    @cached_property
    def products(self) -> DataFrame:
        return self["products"]

    @cached_property
    def listings(self) -> DataFrame:
        return self["competitor_listings"]

    @cached_property
    def stock(self) -> DataFrame:
        validated = inventory.validate_snapshots(
            self["inventory_snapshots"], self["warehouses"], self.products
        )
        return inventory.get_valid_snapshots(validated)

    @cached_property
    def latest_stock(self) -> DataFrame:
        return inventory.get_latest_snapshots(
            self["inventory_snapshots"], self["warehouses"], self.products
        )

    @cached_property
    def matched_listings(self) -> DataFrame:
        return self.matches_where(lit(True))

    @cached_property
    def price_gaps(self) -> DataFrame:
        return price_gaps.price_gaps(self.matched_listings, self.products)

    def matches_where(self, condition: Column) -> DataFrame:
        """Return product matches for listings that satisfy ``condition``, filtering before any matching runs."""
        if self._mart:
            return self._mart["competitor_listings_matched_all"].filter(condition)
        return matching.match_listings(self.listings.filter(condition), self.products)

    def operational_tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in OPERATIONAL_TABLES}

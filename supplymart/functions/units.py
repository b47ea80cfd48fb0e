"""Unit-of-measure conversions for order lines. An *each* is one sellable unit; a *case* holds several."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_eaches(qty_col: str) -> Column:
    """Convert an order-line quantity to eaches. Return null for units other than EACH or CASE."""
    return expr(
        f"CASE qty_uom WHEN 'EACH' THEN `{qty_col}` WHEN 'CASE' THEN `{qty_col}` * case_pack_at_order END"
    )


def to_cases(qty_col: str) -> Column:
    """Convert an order-line quantity to fractional cases. Return null for units other than EACH or CASE."""
    return expr(
        f"CASE qty_uom WHEN 'CASE' THEN `{qty_col}` WHEN 'EACH' THEN try_divide(`{qty_col}`, case_pack_at_order) END"
    )

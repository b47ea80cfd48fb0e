"""Aggregate additive measures at multiple reporting levels in a single pass over the data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from supplymart.functions.numbers import sums


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_by_level(
    df: DataFrame,
    levels: Mapping[str, str | None],
    names: tuple[str, str] = ("level", "member_id"),
) -> DataFrame:
    """Emit each row once per level, adding the level label and the row's member id at that level.

    ``levels`` maps a label to the column that identifies a member, or to None for the grand total.
    """
    stack_args = ", ".join(
        f"'{label}', {member_column or 'NULL'}"
        for label, member_column in levels.items()
    )
    return df.selectExpr(
        f"stack({len(levels)}, {stack_args}) AS ({names[0]}, {names[1]})", "*"
    )


def totals_by_level(
    df: DataFrame,
    levels: Mapping[str, str | None],
    measures: Sequence[str],
    names: tuple[str, str] = ("level", "member_id"),
    always: str | None = None,
) -> DataFrame:
    """Sum ``measures`` per member of each level, so that all levels add up to the same totals.

    ``always`` names a grand-total level that is returned, with zeros, even if the input is empty.
    """
    stacked = explode_by_level(df, levels, names).select(*names, *measures)
    if always:
        zero_exprs = [f"0 AS {measure}" for measure in measures]
        default_row = df.sparkSession.range(1, numPartitions=1).select(
            lit(always).alias(names[0]), *map(expr, zero_exprs)
        )
        stacked = union_all([stacked, default_row])
    return stacked.groupBy(*names).agg(*sums(*measures))

"""Join and repartitioning helpers for handling data skew.

The operators follow two rules. They pre-aggregate a fact to the join grain, so a hot key is reduced
map-side. Where every fact row must be preserved, they structure the join so that adaptive query
execution (AQE) can split the skewed partition. Spark chooses broadcast joins by size; a broadcast
hint is used only for a side whose size has been bounded or measured.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

MAX_BROADCAST_BYTES = 64 << 20
# Per-row hash table overhead, excluding the field data.
_BYTES_PER_ENTRY = 80
# Column metadata marking a stored table's bucket key in which no skew was detected.
EVEN_BUCKETS = {"even_buckets": True}


def skew_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join facts to a per-key lookup table so that AQE can split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle. A side that was just grouped
    by the join key needs no further shuffle, so a plain join would leave the hot key in one task.
    A null-safe comparison hashes a derived key, which gives both sides a shuffle that can be split.
    Facts whose join key is marked ``EVEN_BUCKETS`` need no skew handling and are joined without being shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    use_buckets = (
        len(keys) == 1
        and not nulls_match
        and facts.schema[keys[0]].metadata == EVEN_BUCKETS
    )
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        lookup = lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    condition = expr(
        " AND ".join(
            f"`{key}` {'=' if use_buckets else '<=>'} `{alias}`"
            for key, alias in aliases.items()
        )
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured in-memory size is within ``max_bytes``; otherwise the join shuffles.

    No hint is added if the session has disabled broadcast joins. The input is read twice, so materialize it first.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    row_size_sql = " + ".join(
        [f"{_BYTES_PER_ENTRY}L", *map(_field_size_sql, df.schema)]
    )
    return (
        broadcast(df)
        if (df.selectExpr(f"sum({row_size_sql})").first()[0] or 0) <= max_bytes
        else df
    )


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that is small on disk but expensive to parse across all cores.

    HTML and JSON compress so well that a single input split can take minutes to parse. Streams, and scans that
    already have at least one partition per core, are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, unique_key)


def keep_wide(distinct_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition small but CPU-intensive data by a composite ``key``, using the full shuffle partition count.

    AQE coalesces partitions by byte size, which would put minutes of text comparison on one core. The key is
    reversed because Spark optimizes away a repartition that matches the partitioning of the preceding ``distinct``.
    """
    n_partitions = int(
        distinct_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return distinct_rows.repartition(n_partitions, *reversed(key))


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    return (
        "8"
        if isinstance(field.dataType, AtomicType)
        else f"8 + 4L * coalesce(length(to_json(`{field.name}`)), 0)"
    )

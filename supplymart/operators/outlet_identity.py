"""Detection of potential duplicate outlets. Both reports run on raw outlets, and neither merges records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, expr

from supplymart.functions.text import null_if_empty
from supplymart.operators.cleaning import has_test_code, normalize_city
from supplymart.operators.graphs import connected_components
from supplymart.operators.shuffles import skew_safe_join

LINKING_IDENTIFIERS = ("gst_number", "phone")


def find_identity_collisions(outlets: DataFrame) -> DataFrame:
    """Find groups of outlets that share a name and city, or a tax number, and count their distinct identifiers.

    Different tax numbers, phones and locations indicate a coincidental name match; identical ones indicate a duplicate.
    """
    keyed = normalize_city(outlets).selectExpr(
        "*",
        "stack(2, 'name_city', outlet_name, city_clean, 'gst', gst_number, '-') AS (kind, key, second_key)",
    )
    coordinates = expr(
        "IF(latitude IS NULL OR longitude IS NULL, NULL, (latitude, longitude))"
    )
    return (
        keyed.filter("key <> '' AND second_key <> ''")
        .groupBy("kind", "key", "second_key")
        .agg(
            F.min("outlet_id").alias("first_outlet_id"),
            count("*").alias("outlet_count"),
            count_distinct(null_if_empty("gst_number")).alias("distinct_gst"),
            count_distinct(null_if_empty("phone")).alias("distinct_phones"),
            count_distinct(coordinates).alias("distinct_places"),
            count_if(has_test_code()).alias("test_outlets"),
        )
        .filter("outlet_count > 1")
        .drop("key", "second_key")
    )


def cluster_outlets(outlets: DataFrame) -> DataFrame:
    """Assign every outlet to a cluster, using connected components over shared tax numbers and phones."""
    identifiers = outlets.unpivot(
        "outlet_id", list(LINKING_IDENTIFIERS), "kind", "value"
    ).filter("value <> ''")
    # Link each outlet to the lowest outlet id, so an identifier shared by n outlets needs only n edges.
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("outlet_id").alias("a"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_safe_join(
        identifiers, shared_identifiers, ["kind", "value"]
    ).selectExpr("a", "outlet_id AS b")
    members = outlets.join(
        connected_components(edges), expr("outlet_id = node"), "left"
    ).select(
        "outlet_id",
        coalesce("component", "outlet_id").alias("cluster_id"),
        has_test_code().alias("is_test"),
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        expr("count(*) AS cluster_size"),
        expr("bool_or(is_test IS TRUE) AS has_test_outlet"),
    )
    return skew_safe_join(members.drop("is_test"), cluster_stats, "cluster_id")

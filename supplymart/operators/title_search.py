"""Trigram similarity search that suggests products for titles left unmatched by brand-and-pack matching.

This is an exact set-similarity join with the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). Trigrams are sorted by ascending frequency in
the catalogue. Two similar texts must share one of their first few trigrams in that order, so the join
runs on rare trigrams only and avoids a cross join of titles and product names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, upper

from supplymart.functions.similarity import trigrams
from supplymart.operators.levels import union_all
from supplymart.operators.shuffles import keep_wide, skew_safe_join
from supplymart.operators.titles import clean_title
from supplymart.workspace import checkpoint

MIN_SIMILARITY_PCT = 60


def get_unmatched_titles(title_matches: DataFrame) -> DataFrame:
    """Return the distinct cleaned, upper-cased ``title`` of unmatched ``matching.match_distinct_titles`` rows."""
    unmatched = title_matches.filter("matched_product_id IS NULL")
    return unmatched.select(upper(clean_title("title_raw")).alias("title")).distinct()


def find_similar_products(
    titles: DataFrame, products: DataFrame, min_similarity_pct: int = MIN_SIMILARITY_PCT
) -> DataFrame:
    """Return each distinct ``title`` and product pair whose trigram Jaccard ``similarity`` meets the threshold."""
    min_pct = int(min_similarity_pct)
    catalogue = products.filter("product_name IS NOT NULL").select(
        "product_id", upper("product_name").alias("name")
    )
    names = catalogue.selectExpr("name AS text", "true AS is_name").distinct()
    texts = union_all([names, titles.selectExpr("title AS text", "false AS is_name")])
    sorted_trigrams = checkpoint(
        _sort_trigrams_by_frequency(keep_wide(texts, texts.columns), names)
    )
    name_trigrams = sorted_trigrams.filter("is_name").selectExpr(
        "text AS name", "grams AS name_grams"
    )
    title_trigrams = sorted_trigrams.filter("NOT is_name").selectExpr(
        "text AS title", "grams AS title_grams"
    )

    def explode_prefixes(df: DataFrame, side: str) -> DataFrame:
        size_sql = f"array_size({side}_grams)"
        prefix_sql = (
            f"slice({side}_grams, 1, int({size_sql} * {100 - min_pct} div 100) + 1)"
        )
        return df.selectExpr(
            side,
            f"{size_sql} AS {side}_size",
            f"posexplode({prefix_sql}) AS ({side}_at, gram)",
        )

    # Positional filter: if this is the first shared trigram, the overlap is limited to it and those after it.
    max_overlap_sql = "least(title_size - title_at, name_size - name_at)"
    candidate_pairs = (
        explode_prefixes(title_trigrams, "title")
        .join(explode_prefixes(name_trigrams, "name"), "gram")
        .filter(
            f"{100 + min_pct} * {max_overlap_sql} >= {min_pct} * (title_size + name_size)"
        )
        .select("title", "name")
        .distinct()
    )
    return (
        candidate_pairs.join(title_trigrams, "title")
        .join(name_trigrams, "name")
        .selectExpr(
            "title",
            "name",
            "array_size(array_intersect(title_grams, name_grams)) AS shared",
            "array_size(title_grams) + array_size(name_grams) AS sizes",
        )
        .filter(f"{100 + min_pct} * shared >= {min_pct} * sizes")
        .join(catalogue, "name")
        .selectExpr("title", "product_id", "shared / (sizes - shared) AS similarity")
    )


def _sort_trigrams_by_frequency(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Add each text's trigrams as ``grams``, sorted by the number of catalogue names that contain them."""
    frequency = (
        names.select(explode(trigrams("text")).alias("gram")).groupBy("gram").count()
    )
    return (
        skew_safe_join(
            texts.withColumn("gram", explode(trigrams("text"))),
            frequency,
            "gram",
            "left",
        )
        .groupBy(*texts.columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(coalesce(count, 0), gram))).gram AS grams"
            )
        )
    )

"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into a tree, by default by domain, then language, then source. The token budget is allocated
top-down and split among siblings by weight. Each node is capped at ``max_epochs`` times its own token count. Any
excess is redistributed to its siblings, and to the parent's siblings only once they are all at capacity.

Each leaf then repeats its documents for as many full epochs as its budget covers. The remainder is filled with a
prefix of one more epoch, using a seeded shuffle order that differs per epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from supplymart.llm.tasks import column_named, row_as_struct
from supplymart.operators.ranking import running_total
from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import scratch_tables, store


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` maps each level to the weights of its values relative to their siblings. Unlisted values, including
    null, default to 1, and a weight of 0 excludes the branch. The budget is ``total_tokens`` if set, otherwise
    ``size`` times the corpus token count.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    size: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or set(self.weights) - set(self.levels):
            raise ValueError("A recipe needs levels, and weights only for those levels")
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*all_weights, self.size, self.total_tokens or 0) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights and budgets cannot be negative, and there must be an epoch"
            )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs`` once per zero-based ``epoch`` in which it is sampled.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the configured level columns. It is read twice; if counting tokens
    is expensive, materialise the counts or call ``plan_mixture`` and ``sample_documents`` directly. Sort by ``epoch``
    and ``shuffle_key`` to get the seeded order. Existing columns with those names are replaced; others pass through.

    Documents are never split, so a leaf may exceed its budget by less than the length of its last document. A null
    level value forms its own node. A null or negative ``n_tokens`` counts as 0, and the document is still sampled
    according to its position in the shuffle order. Rows in a leaf that share an id, including null, all count towards
    the budget and are sampled together. The sample depends only on the rows and the config, not on partitioning.
    Empty input produces empty output.
    """
    return sample_documents(docs, plan_mixture(docs, config), config)


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per leaf: its ``path`` of level values, ``supply`` and ``budget`` in tokens, and ``full_epochs``.

    ``last_drawn`` is the inclusive sampling key cutoff for the final partial epoch, or null if there is none.
    """
    tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("tokens")
    with scratch_tables(docs.sparkSession, "mixture") as keep:
        rows = docs.select(_leaf_path(config).alias("path"), "doc_id", tokens)
        doc_tokens = keep(
            rows.groupBy("path", "doc_id").agg(F.sum("tokens").alias("tokens"))
        )
        leaves = keep(
            _compute_budgets(
                keep(doc_tokens.groupBy("path").agg(F.sum("tokens").alias("supply"))),
                config,
            )
        )
        partial_epoch = skew_safe_join(
            doc_tokens,
            leaves.filter("rest > 0").select("path", "full_epochs", "rest"),
            "path",
        )
        keyed = partial_epoch.withColumn(
            "place", _sampling_key(config, col("full_epochs"), col("doc_id"))
        )
        cumulative = running_total(keyed, "tokens", ["place"], ["path"], "reached")
        cutoffs = cumulative.filter(
            "reached - tokens < rest AND rest <= reached"
        ).selectExpr("path", "place AS last_drawn")
        return store(leaves.join(cutoffs, "path", "left").drop("rest"))


def sample_documents(
    docs: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Apply a mixture plan to the documents it was built from; see ``mix``. Requires no token counts or sorting."""
    with_path = docs.select(
        _leaf_path(config).alias("path"),
        "doc_id",
        row_as_struct(docs.drop("epoch", "shuffle_key")),
    )
    rows = skew_safe_join(with_path, plan, "path")
    in_partial_epoch = _sampling_key(config, col("full_epochs"), col("doc_id")) <= col(
        "last_drawn"
    )
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    sampled = rows.withColumn(
        "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
    )
    return sampled.select(
        "row.*",
        "epoch",
        _sampling_key(config, col("epoch"), col("doc_id"))["key"].alias("shuffle_key"),
    )


def _compute_budgets(leaf_tokens: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate the budget top-down one level at a time."""
    weights = [_weight(config, depth) for depth in range(len(config.levels))]
    is_included = array_min(array(*weights)) > 0
    leaves = leaf_tokens.withColumn(
        "capacity", when(is_included, col("supply") * config.max_epochs).otherwise(0)
    )
    total_budget = (
        F.round(F.sum("supply") * config.size)
        if config.total_tokens is None
        else lit(config.total_tokens)
    )
    nodes = leaves.agg(
        array().cast("array<string>").alias("path"),
        total_budget.cast("bigint").alias("budget"),
    )
    for depth, weight in enumerate(weights):
        level = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        children = level.filter("capacity > 0").withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        nodes = _allocate_sibling_budgets(
            children.join(nodes.toDF("parent", "parent_budget"), "parent")
        )
    leaf_budgets = leaf_tokens.join(nodes, "path", "left").fillna(0, ["budget"])
    return leaf_budgets.selectExpr(
        "*",
        "int(budget div greatest(supply, 1)) AS full_epochs",
        "budget % greatest(supply, 1) AS rest",
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate whole tokens by water-filling: cap saturated siblings at capacity and split the remainder by weight."""
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = ordered_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = (
        col("parent_budget")
        - F.sum("capacity").over(cumulative_window)
        + col("capacity")
    )
    flagged = children.withColumn(
        "is_full",
        col("capacity")
        <= remaining_budget * col("weight") / F.sum("weight").over(reverse_window),
    )
    uncapped_weight = expr("IF(is_full, 0, weight)")
    uncapped_budget = col("parent_budget") - F.sum(
        expr("IF(is_full, capacity, 0)")
    ).over(sibling_window)
    cumulative_share = try_divide(
        F.sum(uncapped_weight).over(cumulative_window),
        F.sum(uncapped_weight).over(sibling_window),
    )
    allocated = flagged.withColumn(
        "given", F.round(uncapped_budget * cumulative_share).cast("bigint")
    )
    share = least(
        col("given") - lag("given", 1, 0).over(ordered_window), col("capacity")
    )
    return allocated.select(
        "path", when(col("is_full"), col("capacity")).otherwise(share).alias("budget")
    )


def _weight(config: MixtureConfig, depth: int) -> Column:
    level_weights = config.weights.get(config.levels[depth], {})
    map_args = [
        lit(item)
        for value, weight in level_weights.items()
        for item in (str(value), float(weight))
    ]
    weight_map = create_map(*map_args).cast("map<string, double>")
    return coalesce(try_element_at(weight_map, get("path", depth)), lit(1.0))


def _leaf_path(config: MixtureConfig) -> Column:
    return array(*[column_named(level).cast("string") for level in config.levels])


def _sampling_key(config: MixtureConfig, epoch: Column, doc_id: Column) -> Column:
    return struct(
        xxhash64(lit(config.seed), epoch, doc_id).alias("key"), doc_id.alias("doc_id")
    )

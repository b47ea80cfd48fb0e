"""A weight-of-evidence (WoE) scorecard: logistic regression on the log-odds of each feature's level.

Every feature is treated as categorical. A level's WoE is the difference in log-odds between its event rate and the
base rate, shrunk towards zero for rare levels. The per-level statistics stay in a table and are joined in,
so a feature may have millions of levels while the regression has one coefficient per feature.

To prevent target leakage, training rows are assigned to folds by a hash of their id, and each row's WoE is
computed out of fold. Coefficients are constrained to be non-negative, so a feature whose WoE does not
generalise across folds gets zero weight.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, stddev_pop

from supplymart.operators.levels import union_all
from supplymart.operators.shuffles import skew_safe_join
from supplymart.workspace import checkpoint

# Smoothing prior: each level gets pseudo-counts at the base rate, this many of them in the minority class.
PRIOR_EVENTS = 5
N_FOLDS = 5
# Distributed sums vary in their last bits between runs, so coefficients are rounded for reproducibility.
COEFFICIENT_DECIMALS = 6
# Each level stores a key and two counts per fold. Features with more levels than this use a shuffle join.
MAX_BROADCAST_LEVELS = 200_000


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. ``contributions`` holds the standard deviation of each feature's log-odds term."""

    inputs: Mapping[str, str]
    levels: Mapping[str, DataFrame]
    base_rate: float
    intercept: float
    coefficients: Mapping[str, float]
    contributions: Mapping[str, float]

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted probability as ``output_column``. Levels unseen in training get a WoE of zero."""
        terms = (
            f"{weight!r}D * {_weight_of_evidence_sql(feature, self.base_rate)}"
            for feature, weight in self.coefficients.items()
        )
        probability_sql = f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))"
        return _with_level_counts(df, self.inputs, self.levels).selectExpr(
            *df.columns, f"{probability_sql} AS {output_column}"
        )

    def summary(self) -> DataFrame:
        """Return one row per feature with its number of training ``levels``, ``coefficient`` and ``contribution``."""
        return union_all(
            feature_levels.selectExpr(
                f"'{feature}' AS input",
                "count(*) AS levels",
                f"{self.coefficients[feature]!r}D AS coefficient",
                f"{self.contributions[feature]!r}D AS contribution",
            )
            for feature, feature_levels in self.levels.items()
        )


def fit_scorecard(
    df: DataFrame, features: Mapping[str, str], label_column: str, id_expr: str
) -> Scorecard:
    """Fit a scorecard for the boolean ``label_column``. ``features`` maps names to SQL expressions over ``df``.

    Rows with the same value of ``id_expr`` share a fold. The input is scanned twice. Unless both classes are
    present, no regression is fitted and the model predicts the smoothed base rate for every row.
    """
    df = df.selectExpr("*", f"int(pmod(xxhash64({id_expr}), {N_FOLDS})) AS _fold")
    stack_args = ", ".join(
        f"'{feature}', {_level_hash_sql(expression)}"
        for feature, expression in features.items()
    )
    level_counts = checkpoint(
        df.selectExpr(
            label_column,
            "_fold",
            f"stack({len(features)}, {stack_args}) AS (input, level)",
        )
        .groupBy("input", "level")
        .agg(
            _out_of_fold_counts(label_column, "events"),
            _out_of_fold_counts(f"NOT {label_column}", "others"),
        )
    )
    cardinality_exprs = (f"count_if(input = '{feature}')" for feature in features)
    events, non_events, *cardinalities = level_counts.selectExpr(
        f"sum(events[{N_FOLDS}])", f"sum(others[{N_FOLDS}])", *cardinality_exprs
    ).first()
    events, non_events = (
        (total or 0) // len(features) for total in (events, non_events)
    )
    levels = {
        feature: _get_feature_levels(feature, level_counts, cardinality)
        for feature, cardinality in zip(features, cardinalities)
    }
    base_rate = (events + 0.5) / (events + non_events + 1)
    if not events or not non_events:
        zeros = dict.fromkeys(features, 0.0)
        return Scorecard(
            features, levels, base_rate, _log_odds(base_rate), zeros, zeros
        )

    woe_exprs = (
        f"{_weight_of_evidence_sql(feature, base_rate, without_fold='_fold')} AS {feature}"
        for feature in features
    )
    train_df = checkpoint(
        _with_level_counts(df, features, levels).selectExpr(
            f"int({label_column}) AS label", *woe_exprs
        )
    )
    regression = LogisticRegression(
        regParam=1 / (events + non_events),
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(features), [0] * len(features)),
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    intercept, *weights = (
        round(float(x), COEFFICIENT_DECIMALS)
        for x in (model.intercept, *model.coefficients)
    )

    stddevs = train_df.agg(*map(stddev_pop, features)).first()
    contributions = [weight * stddev for weight, stddev in zip(weights, stddevs)]
    return Scorecard(
        features,
        levels,
        base_rate,
        intercept,
        dict(zip(features, weights)),
        dict(zip(features, contributions)),
    )


def _out_of_fold_counts(condition: str, name: str) -> Column:
    """Build an array of counts where element ``i`` excludes fold ``i``. The last, at ``N_FOLDS``, covers all folds."""
    return array(
        *(
            expr(f"count_if({condition} AND _fold <> {fold})")
            for fold in range(N_FOLDS + 1)
        )
    ).alias(name)


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _level_hash_sql(expression: str) -> str:
    """Return SQL that hashes a value of any type, including null, to a 64-bit join key."""
    return f"xxhash64({expression})"


def _get_feature_levels(
    feature: str, level_counts: DataFrame, cardinality: int
) -> DataFrame:
    alias_exprs = (
        f"{name} AS _{name}_{feature}" for name in ("level", "events", "others")
    )
    levels = level_counts.filter(f"input = '{feature}'").selectExpr(*alias_exprs)
    return broadcast(levels) if cardinality <= MAX_BROADCAST_LEVELS else levels


def _with_level_counts(
    df: DataFrame, features: Mapping[str, str], levels: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.selectExpr(
        "*",
        *(
            f"{_level_hash_sql(expression)} AS _level_{feature}"
            for feature, expression in features.items()
        ),
    )
    for feature in features:
        df = skew_safe_join(df, levels[feature], f"_level_{feature}", "left")
    return df


def _weight_of_evidence_sql(
    feature: str, base_rate: float, without_fold: int | str = N_FOLDS
) -> str:
    """Return SQL for a feature's smoothed WoE, computed from all folds by default."""
    pseudo_count = PRIOR_EVENTS / min(base_rate, 1 - base_rate)
    events_sql = f"coalesce(_events_{feature}[{without_fold}], 0) + {pseudo_count * base_rate!r}D"
    non_events_sql = f"coalesce(_others_{feature}[{without_fold}], 0) + {pseudo_count * (1 - base_rate)!r}D"
    return f"(ln(({events_sql}) / ({non_events_sql})) - ({_log_odds(base_rate)!r}D))"

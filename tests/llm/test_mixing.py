import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, xxhash64

from supplymart.llm import jobs
from supplymart.llm.mixing import MixtureConfig, sample_documents, mix, plan_mixture
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, collect_tuples

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"
LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "c", 1000),
    ("books", "en", "d", 1000),
]


def collect_budgets(spark, leaves, **config_kwargs):
    plan_df = plan_mixture(
        make_df(spark, SCHEMA, [(n, *leaf) for n, leaf in enumerate(leaves)]),
        MixtureConfig(**config_kwargs),
    )
    return {
        path[-1]: budget for path, budget in collect_tuples(plan_df, "path", "budget")
    }


def test_shortfall_is_reallocated_to_siblings_first(spark):
    assert collect_budgets(spark, LEAVES, total_tokens=800, max_epochs=2) == {
        "a": 180,
        "b": 20,
        "c": 200,
        "d": 400,
    }


def test_shortfall_propagates_up_only_when_siblings_are_exhausted(spark):
    weights = {"domain": {"web": 9}, "lang": {"en": 8}}
    assert collect_budgets(
        spark, LEAVES, weights=weights, total_tokens=2000, max_epochs=1
    ) == {
        "a": 1000,
        "b": 10,
        "c": 790,
        "d": 200,
    }
    weights["lang"]["de"] = 0
    assert collect_budgets(
        spark, LEAVES, weights=weights, total_tokens=2000, max_epochs=1
    ) == {
        "a": 1000,
        "b": 10,
        "c": 0,
        "d": 990,
    }


def test_samples_full_epochs_then_prefix_of_seeded_shuffle(spark):
    rng = random.Random(2)
    config = MixtureConfig(total_tokens=30_001, max_epochs=3, seed=9)
    sources = ["hot"] * 6 + ["b", "b", "c", None]
    rows = [
        (
            n,
            rng.choice("xy"),
            rng.choice(["en", None]),
            rng.choice(sources),
            rng.randint(0, 99),
        )
        for n in range(500)
    ]
    docs_df = make_df(spark, SCHEMA, rows)
    plan_df = plan_mixture(docs_df.repartition(5), config)
    sort_keys = dict(
        docs_df.select(
            "doc_id",
            array(*(xxhash64(lit(9), lit(epoch), "doc_id") for epoch in range(3))),
        ).collect()
    )
    expected = []
    for path, available_tokens, remaining_budget in plan_df.select(
        "path", "supply", "budget"
    ).collect():
        for epoch in range(3):
            is_full_epoch = remaining_budget >= available_tokens
            for doc_id, *_, n_tokens in sorted(
                (row for row in rows if list(row[1:4]) == path),
                key=lambda row: sort_keys[row[0]][epoch],
            ):
                if is_full_epoch or remaining_budget > 0:
                    expected.append((doc_id, epoch))
                    remaining_budget -= n_tokens
    assert plan_df.agg(F.sum("budget")).first()[0] == 30_001
    assert collect_tuples(
        sample_documents(docs_df, plan_df, config), "doc_id", "epoch"
    ) == sorted(expected)


def reference_allocation(budget, token_counts, config, depth=0):
    """Recursively allocate a budget by weight, redistributing the excess from nodes that reach their cap."""
    if depth == len(config.levels):
        return dict.fromkeys(token_counts, budget)
    subtrees = {
        path[depth]: {
            leaf: token_counts[leaf]
            for leaf in token_counts
            if leaf[depth] == path[depth]
        }
        for path in token_counts
    }
    caps = {
        name: config.max_epochs * sum(leaves.values())
        for name, leaves in subtrees.items()
    }
    weights, allocated = {
        name: config.weights.get(config.levels[depth], {}).get(name, 1)
        for name in subtrees
    }, {}
    while weights:
        remaining_budget = budget - sum(allocated.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocated |= {
            name: caps[name] for name in shares if shares[name] >= caps[name]
        } or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in allocated
        }
    return {
        path: leaf_budget
        for name in subtrees
        for path, leaf_budget in reference_allocation(
            allocated[name], subtrees[name], config, depth + 1
        ).items()
    }


@pytest.mark.parametrize("size", [0.3, 1.1, 1.9])
def test_budgets_match_reference_allocation_on_random_trees(spark, size):
    rng = random.Random(size)
    token_counts = {
        tuple(rng.choices("abcd", k=3)): int(10 ** rng.uniform(1, 6)) for _ in range(40)
    }
    weights = {
        level: {name: rng.randint(1, 9) for name in "abc"}
        for level in MixtureConfig().levels
    }
    config = MixtureConfig(weights, size=size, max_epochs=2)
    plan_df = plan_mixture(
        make_df(
            spark,
            SCHEMA,
            [(0, *path, n_tokens) for path, n_tokens in token_counts.items()],
        ),
        config,
    )
    expected = reference_allocation(
        size * sum(token_counts.values()), token_counts, config
    )
    assert {
        tuple(path): budget
        for path, budget in collect_tuples(plan_df, "path", "budget")
    } == pytest.approx(expected, abs=3)


def test_mixture_job_meets_leaf_budgets_within_one_document(spark, small):
    domains = {"src1": "books", "src2": "reference"}
    levels = jobs.RECIPE.levels
    input_df = jobs.prepare_mixing_input(
        jobs.with_domain(jobs.read_documents(spark, small), domains)
    )
    leaf_stats = {
        row[:3]: row[3:]
        for row in collect_tuples(
            input_df.groupBy(*levels).agg(F.sum("n_tokens"), F.max("n_tokens"))
        )
    }
    token_counts = {path: n_tokens for path, (n_tokens, _) in leaf_stats.items()}
    expected = reference_allocation(
        sum(token_counts.values()), token_counts, jobs.RECIPE
    )
    sampled_totals = collect_tuples(
        jobs.source_mixture(spark, small, domains=domains)
        .groupBy(*levels)
        .sum("n_tokens")
    )
    assert len(sampled_totals) == len(leaf_stats) and all(
        domain == domains.get(source, "web") for domain, _, source, _ in sampled_totals
    )
    assert all(
        -3 <= row[3] - expected[row[:3]] <= leaf_stats[row[:3]][1] + 3
        for row in sampled_totals
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, 5),
        (1, None, None, None, 5),
        (None, "x", "en", "a", 10**12),
        (2, "x", "en", "a", None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, SCHEMA, rows),
        "epoch",
        "budget",
        "full_epochs",
        "tokens",
        "place",
    )
    mixed_df = mix(docs_df, MixtureConfig(size=9, max_epochs=2))
    assert Counter(collect_tuples(mixed_df, "doc_id", "budget")) == {
        (1, "theirs"): 4,
        (None, "theirs"): 2,
        (2, "theirs"): 2,
    }
    assert mix(docs_df.limit(0), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "fault",
    [{"weights": {"colour": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        MixtureConfig(**fault)

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from supplymart.llm import bin_completion, jobs, packing, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def path():
    return token_ids.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)


def brute_force_min_bins(sizes, capacity):
    """Return the optimal bin count using a subset DP that minimizes (bin count, load of the last bin)."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for (n_bins, load), size in candidates
            )
        )
    return dp[-1][0]


def count_gapless_sequences(packed_df, capacity):
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(4), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(15, 50), (15, 50), (1, 100)]))
            for _ in range(rng.randint(1, 10))
        ]
        bins = bin_completion.pack(sizes, 100)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            bin_completion.lower_bound(sizes, 100)
            <= len(bins)
            == brute_force_min_bins(sizes, 100)
        )
        n_improved += len(bins) < len(bin_completion.best_fit_decreasing(sizes, 100))
    assert n_improved


def fits_in_bins(n_bins, sizes, capacity):
    """Return whether the items fit in n_bins by recursively trying each feasible subset for the first item's bin."""
    if n_bins == 1 or not sizes:
        return sum(sizes) <= capacity
    subset_sums = np.array(sizes[:1])
    for size in sizes[1:]:
        subset_sums = np.append(subset_sums, subset_sums + size)
    subsets = np.flatnonzero(
        (subset_sums <= capacity)
        & (sum(sizes) - subset_sums <= (n_bins - 1) * capacity)
    )
    remainders = (
        [size for i, size in enumerate(sizes[1:]) if not subset >> i & 1]
        for subset in subsets
    )
    return any(
        fits_in_bins(n_bins - 1, remainder, capacity) for remainder in remainders
    )


def make_exact_fit_triples(count):
    rng = random.Random(count)
    pairs = [(rng.randint(1100, 1480), rng.randint(1100, 1480)) for _ in range(count)]
    return [size for pair in pairs for size in (*pair, 4096 - sum(pair))]


def test_packing_many_items_per_bin_matches_brute_force():
    assert (
        len(
            bin_completion.pack(
                [401, 414, 448, 507, 543, 594, 599, 621, 630, 641, 649, 701, 711, 733],
                4096,
            )
        )
        == 2
    )
    rng = random.Random(5)
    extra_bin_counts = Counter()
    for _ in range(300):
        weights, target_bins = [
            rng.uniform(1, 2) for _ in range(rng.randint(14, 18))
        ], rng.randint(2, 4)
        sizes = [int(4096 * target_bins * weight / sum(weights)) for weight in weights]
        bins = bin_completion.pack(sizes, 4096)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 4096
        assert not fits_in_bins(len(bins) - 1, sizes, 4096) and len(
            bin_completion.pack(sizes, 4096, None)
        ) == len(bins)
        extra_bin_counts[len(bins) - target_bins] += 1
    assert extra_bin_counts[0] and extra_bin_counts[1]


def test_closed_branch_resumes_from_last_position(monkeypatch):
    monkeypatch.setattr(bin_completion, "OPEN_BRANCHES", 1)
    assert [
        len(bin_completion.pack(make_exact_fit_triples(count), 4096, None))
        for count in range(8, 14)
    ] == [*range(8, 14)]


def test_keeps_improvements_when_step_budget_is_exhausted(monkeypatch):
    monkeypatch.setattr(bin_completion, "MIN_STEPS", 0)
    sizes = make_exact_fit_triples(3000)
    packings = [
        bin_completion.pack(sizes, 4096, steps)
        for steps in (0, 100, bin_completion.STEPS_PER_ITEM)
    ]
    assert all(
        Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
        for bins in packings
    )
    assert len(packings[0]) > len(packings[1]) > len(packings[2])
    assert len(packings[2]) - 3000 < (len(packings[0]) - 3000) / 2


def test_bin_completion_beats_best_fit_on_large_adversarial_shard():
    sizes = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert (
        len(bin_completion.best_fit_decreasing(sizes, 100)),
        len(bin_completion.pack(sizes, 100)),
    ) == (1100, 900)


@pytest.mark.parametrize("name", [jobs.TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_path = token_ids.resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "It's 42,5 <|endoftext|>x é ́ ΟΔΟΣ a\x1cb\x0bc ",
        generate_text(1, 500),
    ]
    texts += [
        "".join(random.Random(n).choices("aBsÉßÿ÷J\u030c'.,!$)4  ", k=20))
        for n in range(2_000)
    ]
    encoder = token_ids.Encoder(tokenizer_path)
    assert encoder.works_by_word == (name == jobs.TRAINING_TOKENIZER)
    ids, bounds = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_documents_round_trip_through_packed_sequences(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(documents(spark, texts), path, 64), 64, 200
    ).checkpoint()
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids in collect_tuples(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }
    restored = defaultdict(list)
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_tuples(
        packed_df.drop("ids")
    ):
        assert start == 64 * chunk_index == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(restored.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert count_gapless_sequences(packed_df, 64) == len(sequences)


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(spark, path):
    docs_df = add_conflicting_columns(
        make_df(
            spark,
            "doc_id bigint, text string",
            [(1, "a b")] * 200 + [(None, None)] * 100,
        ),
        "piece",
    )
    chunks_df = add_conflicting_columns(
        packing.chunk_documents(docs_df, path, 1000),
        "offset",
        "sequence_id",
        "shard",
        "salt",
    )
    packed_df = packing.pack_chunks(chunks_df, 1000, pieces_per_shard=50).checkpoint()
    assert Counter(collect_tuples(packed_df, "doc_id", "length", "shard")) == {
        (1, 3, "theirs"): 200,
        (None, 1, "theirs"): 100,
    }
    assert count_gapless_sequences(packed_df, 1000) == 6
    assert jobs.build_packing_manifest(docs_df.limit(0)).collect() == []


def test_packing_job_uses_minimum_number_of_sequences(spark, small, path):
    packed_df = jobs.packed_sequences(spark, small).checkpoint()
    assert count_gapless_sequences(packed_df, 4096) == -(
        -packed_df.groupBy().sum("length").first()[0] // 4096
    )
    doc = jobs.read_documents(spark, small).first()
    ids = Tokenizer.from_file(path).encode(doc.text, add_special_tokens=False).ids + [1]
    assert (doc.doc_id, 0, zlib.crc32(np.array(ids[:4096], "<u4"))) in collect_tuples(
        packed_df, "doc_id", "piece", "ids_crc32"
    )

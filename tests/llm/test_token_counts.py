import random
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from supplymart.llm import jobs, token_ids
from supplymart.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_annotates_edge_cases,
    documents,
    collect_ordered,
)


def build_reference_tokenizer(vocabulary):
    min_score = min(score for _, score in vocabulary.pieces)
    pieces = [
        ("<unk>", min_score),
        *vocabulary.pieces,
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def reference_token_counts(vocabulary, texts):
    return [
        len(encoding)
        for encoding in build_reference_tokenizer(vocabulary).encode_batch(
            [text or "" for text in texts]
        )
    ]


@pytest.mark.parametrize("seed", range(6))
def test_counts_match_reference_with_ties_and_unknown_characters(spark, seed):
    rng = random.Random(seed)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("▁abé", repeat=size)
    ]
    scored_pieces = tuple(
        (piece, -float(len(piece) + rng.randint(0, 1)))
        for piece in pieces
        if rng.random() < 0.6
    )
    vocabulary = UnigramVocabulary(scored_pieces, byte_fallback=seed % 2 == 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        *("".join(rng.choices("aaabbbé ▁?漢\n", k=n % 30)) for n in range(1500)),
    ]
    assert collect_ordered(
        count_tokens(documents(spark, texts), vocabulary), "n_tokens"
    ) == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens(spark, tmp_path):
    scores = {"▁": -1.0, "a": -1.0, "b": -9.0, "c": -1.0, "bc": -1.0, "▁ab": -2.0}
    build_reference_tokenizer(UnigramVocabulary(tuple(scores.items()))).save(
        str(tmp_path / "unigram.json")
    )
    vocabulary = UnigramVocabulary.from_tokenizers(str(tmp_path / "unigram.json"))
    assert collect_ordered(
        count_tokens(documents(spark, ["abc", None]), vocabulary), "n_tokens"
    ) == [3, 0]
    assert_annotates_edge_cases(
        spark, lambda docs_df: count_tokens(docs_df, vocabulary)
    )


def test_full_table_counts_match_unigram_and_approximate_bpe(spark, tiny):
    path = token_ids.resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    texts = collect_ordered(jobs.read_documents(spark, tiny), "text")
    counts = collect_ordered(jobs.document_token_counts(spark, tiny), "n_tokens")
    assert counts == reference_token_counts(
        UnigramVocabulary.from_sentencepiece(path), texts
    )
    assert sum(counts) == pytest.approx(
        sum(map(len, sentencepiece.SentencePieceProcessor(path).encode(texts))),
        rel=0.03,
    )

"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recurrence then tracks just two
values per position, the best score and the number of pieces on that path, so there is no lattice and no
backtracking.

Counts match those of a ``tokenizers`` Unigram model with a Metaspace pre-tokenizer, which follows these rules:

- Spaces become word boundary markers, every text starts with one, and a word runs from one marker to the next.
- Ties between paths of equal score are broken by the longest final piece.
- An out-of-vocabulary character scores 10 less than the lowest-scoring piece.
- A run of such characters is one token, or with byte fallback one token for each of its UTF-8 bytes.
"""

import json
import math
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from supplymart.llm import arrays, tasks

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their log probabilities."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_tokenizers(cls, path: str) -> "UnigramVocabulary":
        """Load the model from a ``tokenizers`` file. Its normaliser is not applied, so normalise the text first."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"{path} holds a {model['type']} model, not a unigram one")
        return cls(tuple(map(tuple, model["vocab"])), model.get("byte_fallback", False))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces of a SentencePiece model.

        A BPE model stores ranks instead of log probabilities, so its pieces are assigned probabilities by
        Zipf's law from their position in the file. Counts are then exact for the resulting unigram model,
        but only an estimate of the BPE token count.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        scores = [model.get_score(id_) for id_ in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = math.fsum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
        return cls(
            tuple(zip(model.id_to_piece(ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, replacing any existing column of that name.

    Null and empty texts have 0 tokens. Ties between segmentations follow the rules above. Time and memory are linear
    in the length of a text, even if it has no spaces. All rows are preserved, and only ``text`` is read.
    """
    counters: list[arrays.WordCache] = []

    def count_batch(texts: pa.Array) -> dict:
        if not counters:
            counters.append(_get_word_counter(vocabulary))
        space_delimited = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        words = arrays.Parts.of(pc.split_pattern(space_delimited, " "))
        counts = counters[0](words.distinct).to_numpy()[words.codes]
        # Ignore the empty first word that the split produces when a text is empty or starts with a boundary marker.
        starts = words.bounds[:-1]
        counts[
            starts[
                pc.equal(words.distinct.take(words.codes[starts]), "").to_numpy(
                    zero_copy_only=False
                )
            ]
        ] = 0
        return {"n_tokens": arrays.totals(counts, words.bounds)}

    return tasks.annotate(docs, count_batch, "n_tokens bigint")


class _Viterbi:
    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min((score for _, score in vocabulary.pieces), default=0.0)
            - UNKNOWN_PENALTY
        )
        self._characters = frozenset(
            piece for piece, _ in vocabulary.pieces if len(piece) == 1
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        """Return the number of tokens in the best-scoring segmentation of a word."""
        # Matches are ordered by end position, then longest first, as the tie-breaking rule requires.
        matches = self._automaton.iter(word) if len(self._automaton) else ()
        if not self._characters.issuperset(word):
            unknown = [
                (position, (1, None))
                for position, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        # Entry i describes the best path ending at character i. The sentinel at index -1 is the empty path.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, (length, score) in matches:
            path_score = scores[end - length] + (
                self._unknown_score if score is None else score
            )
            if path_score > scores[end]:
                n_added = 1
                if score is None:
                    n_added = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else end - 1 not in unknown_ends
                    )
                    unknown_ends.add(end)
                scores[end], counts[end] = path_score, counts[end - length] + n_added
        return counts[len(word) - 1]


@lru_cache(maxsize=1)
def _get_word_counter(vocabulary: UnigramVocabulary) -> arrays.WordCache:
    """Return the per-word token counter. Tasks in the same worker process share its automaton and cache."""
    viterbi = _Viterbi(vocabulary)
    return arrays.WordCache(
        lambda words: [viterbi.count(WORD_BOUNDARY_MARKER + word) for word in words],
        pa.int64(),
    )

"""Encode texts as token ids using a ``tokenizers`` file, which must be readable from every executor."""

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from supplymart.llm import arrays, tasks

ID_TYPE = np.dtype("<u4")
# Characters that are handled consistently across Unicode versions and normalisation forms.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '.,;:!?)]"%&*#$'
TEXTS_PER_CALL = 200


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def with_token_count(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without special tokens (0 for a null text)."""
    return tasks.annotate(
        docs,
        lambda texts: {"n_tokens": np.diff(encoder(tokenizer_path).encode(texts)[1])},
        "n_tokens bigint",
    )


class Encoder:
    """Batch encoder that produces the same ids as the underlying tokenizer.

    Some tokenizers use an end-of-word suffix, ignore case and whitespace, and split punctuation from letters. If a
    check on probe texts confirms this behaviour, each distinct word is encoded only once.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._stems = arrays.WordCache(self._encode_stems, pa.binary())
        self._rests = arrays.WordCache(self._encode_each, pa.binary())
        self.works_by_word = bool(suffix) and self._passes_trial()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self.works_by_word:
            return self._by_word(texts)
        return _unpack_ids(
            pa.array(self._encode_each(arrays.strings(texts)), pa.large_binary()),
            np.arange(len(texts) + 1),
        )

    def _passes_trial(self) -> bool:
        probes = [
            f"{space}{LETTERS}{punct}{space}Word{PUNCTUATION}"
            for space in arrays.WHITE_SPACE
            for punct in PUNCTUATION
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return self._by_word(pa.array(probes))[0].tobytes() == b"".join(
            self._encode_each(probes)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, using cached ids.

        ``LETTERS`` followed by ``PUNCTUATION`` are split into a stem and a suffix. Any other word is encoded whole.
        """
        words = arrays.split_words(texts)
        suffixes = pc.utf8_ltrim(words.distinct, LETTERS)
        can_split = pc.equal(pc.ascii_ltrim(suffixes, PUNCTUATION), "")
        stems = pc.if_else(
            can_split, pc.utf8_lower(pc.ascii_rtrim(words.distinct, PUNCTUATION)), ""
        )
        encoded_parts = _lookup_cached_ids(self._stems, stems), _lookup_cached_ids(
            self._rests, pc.if_else(can_split, suffixes, words.distinct)
        )
        encoded_words = pc.binary_join_element_wise(
            *encoded_parts, pa.scalar(b"", pa.large_binary())
        )
        return _unpack_ids(encoded_words.take(words.codes), words.bounds)

    def _encode_stems(self, stems: list[str]) -> Iterator[bytes]:
        """Encode each chunk of stems as one text, which is cheaper, then split the ids at end-of-word tokens."""
        for start in range(0, len(stems), TEXTS_PER_CALL):
            chunk = stems[start : start + TEXTS_PER_CALL]
            (ids,) = self._encode_each([" ".join(chunk)])
            offsets = (
                np.append(
                    0, np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
                )
                * ID_TYPE.itemsize
            )
            word_bounds = arrays.sizes_to_bounds(np.array(list(map(bool, chunk))))
            if len(offsets) == word_bounds[-1] + 1:
                yield from (
                    ids[begin:end]
                    for begin, end in pairwise(offsets[word_bounds].tolist())
                )
            else:
                yield from self._encode_each(chunk)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        chunks = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        batches = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batches
            for encoding in batch
        ]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the worker process's cached encoder, so that its tasks share the loaded tokenizer and word caches."""
    return Encoder(path)


def _lookup_cached_ids(cache: arrays.WordCache, words: pa.Array) -> pa.Array:
    encoded = words.dictionary_encode()
    return cache(encoded.dictionary).cast(pa.large_binary()).take(encoded.indices)


def _unpack_ids(
    packed_ids: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_bounds = (
        arrays.sizes_to_bounds(pc.binary_length(packed_ids).to_numpy())[bounds]
        // ID_TYPE.itemsize
    )
    return (
        np.frombuffer(packed_ids.buffers()[2] or b"", ID_TYPE, token_bounds[-1]),
        token_bounds,
    )

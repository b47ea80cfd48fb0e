"""Detect and redact personally identifiable information (PII).

Strict regexes detect email addresses, IP addresses, payment cards and international phone numbers. A linear-chain
conditional random field (CRF) detects entities that no single regex covers, such as names, street addresses, local
phone numbers, account numbers and credentials. It tags the tokens of each line using their word shapes ("Xx",
"d-d-d"), their lengths and cue words in English, German, French and Spanish.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from supplymart.llm import arrays, crf, tasks

Span = tuple[str, int, int]

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_CHARS = 5_000_000

# Words that contribute a lexical feature in addition to their shape.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau madame monsieur señor señora",
    "greeting": "dear regards signed contact",
    "name": "name heiße appelle llamo",
    "given name": """
        anna antonio barbara carlos carmen catherine charles christian claire claudia daniel david elena elizabeth emily
        emma francisco françois george isabel isabelle james javier jean jennifer john josé joseph juan julia jürgen
        klaus laura linda lucía manuel maria maría marie martin mary michael michel miguel monika nathalie nicolas paul
        peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""",
    "living": "lives lived wohnt wohne habite vive",
    "street": "street st road rd avenue ave lane drive boulevard square",
    "street before its name": "rue place chemin impasse allée quai calle avenida plaza paseo",
    "street as an ending": "straße strasse str weg gasse platz allee",
    "office": "customer support service services team resources department sales",
    "birth": "born dob birth geboren né née nací nacido nacida",
    "phone": "phone tel mobile call telefon téléphone teléfono",
    "account": "card account passport ssn iban konto compte cuenta",
    "secret": "password passwd pwd secret token api apikey bearer",
    "key prefix": "akia asia ghp sk xoxb",
    "spelt sign": "at dot",
}
_CUES = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_CUE_NAMES = [*_CUES.values(), None]
# Cues are matched on a word's leading letters, after any elided pronoun, or on a street name suffix.
_FIRST_LETTERS = r"^[\pP\pS]*(?:[ms]')?(?P<letters>AKIA|ASIA|\pL+)"
_STREET_ENDING = (
    rf"^\p{{Lu}}\pL+({CUE_WORDS['street as an ending'].replace(' ', '|')})$"
)
_OPENING = "\"'“‘«<["
_CLOSING = "\"'”’».,;:!?>]"

# The email and IP patterns also match the leading run on its own. Those matches are discarded, which avoids
# rescanning the run from each of its characters.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside, ``2k + 1`` begins a span of ``kinds[k]`` and ``2k + 2`` continues it.

    ``numbered`` holds the kinds whose training spans all contained a digit. Predicted spans of these kinds are
    discarded if they contain none.
    """

    kinds: list[str]
    field: crf.ChainField
    numbered: frozenset[str] = frozenset()

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for every predicted span, with surrounding punctuation stripped."""
        tokens = _Tokens.of(texts)
        labels = self.field.decode(tokens.sequences)
        tagged = np.flatnonzero(labels)
        kinds = (labels[tagged] - 1) // 2
        is_start = (labels[tagged] % 2 == 1) | np.isin(tagged, tokens.sequences.bounds)
        is_start |= (np.diff(tagged, prepend=-2) > 1) | (
            np.diff(kinds, prepend=-1) != 0
        )
        first_tokens = tagged[is_start]
        last_tokens = tagged[np.roll(is_start, -1)]
        for kind, start, end in zip(
            kinds[is_start],
            tokens.starts[first_tokens].tolist(),
            tokens.ends[last_tokens].tolist(),
        ):
            text_idx = int(np.searchsorted(tokens.text_bounds, start, "right")) - 1
            start, end = (
                offset - int(tokens.text_bounds[text_idx]) for offset in (start, end)
            )
            left_stripped = tokens.texts[text_idx][start:end].lstrip(_OPENING)
            stripped = left_stripped.rstrip(_CLOSING)
            if stripped and (
                self.kinds[kind] not in self.numbered or _has_digit(stripped)
            ):
                yield text_idx, (
                    self.kinds[kind],
                    end - len(left_stripped),
                    end - len(left_stripped) + len(stripped),
                )


def fit(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans`` (``kind``, ``start``, ``end``), e.g. from ``build_seed_examples``.

    Uses at most ``max_examples`` distinct rows, sampled by hash, and raises ``ValueError`` if they total more than
    ``max_chars`` characters. Null spans are ignored. A tagger trained without any spans detects nothing.
    """
    rows = examples.select(tasks.text_or_empty(), "spans").distinct()
    sample = rows.orderBy(xxhash64("text"), "text", "spans").limit(max_examples)
    if (sample.agg(F.sum(F.length("text"))).first()[0] or 0) > max_chars:
        raise ValueError(
            f"The examples hold more than {max_chars} characters; label shorter passages"
        )
    train_rows = sample.collect()
    spans = [
        (row_idx, span)
        for row_idx, row in enumerate(train_rows)
        for span in row.spans or ()
        if span and None not in span
    ]
    kinds = sorted({span.kind for _, span in spans})
    tokens = _Tokens.of(pa.array([row.text for row in train_rows], pa.string()))
    labels = np.zeros(len(tokens.starts), np.int64)
    for row_idx, span in spans:
        offset = tokens.text_bounds[row_idx]
        length = len(train_rows[row_idx].text)
        start_token = np.searchsorted(tokens.ends, offset + max(span.start, 0), "right")
        end_token = np.searchsorted(tokens.starts, offset + min(span.end, length))
        labels[start_token:end_token] = 2 * kinds.index(span.kind) + 2
        labels[start_token : min(start_token + 1, end_token)] -= 1
    digit_optional_kinds = {
        span.kind
        for row_idx, span in spans
        if not _has_digit(train_rows[row_idx].text[span.start : span.end])
    }
    return Tagger(
        kinds,
        crf.ChainField.fit(tokens.sequences, labels, 2 * len(kinds) + 1),
        frozenset(kinds) - digit_optional_kinds,
    )


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace the ``pii`` column with the PII spans detected in the full text of each row.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive) and ``by_pattern``. Regex spans
    come first, ordered by kind as in ``PATTERN_KINDS`` and then by start. Tagger spans follow, ordered by kind and
    start, excluding those already covered by regex matches. Null and empty texts have no spans. All rows are
    preserved, and only ``text`` is read.
    """
    schema = "pii array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    return tasks.annotate(
        docs, lambda texts: {"pii": _find_all_spans(texts, tagger)}, schema
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span detected by ``find`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Only ``text`` is modified. Null texts stay null, and
    all rows are preserved.
    """

    def mask_batch(texts: pa.Array) -> dict:
        # Return null for unchanged texts to avoid sending them back to the JVM.
        texts_with_spans = zip(arrays.strings(texts), _find_all_spans(texts, tagger))
        return {
            "masked": [
                _mask(text, [span[:3] for span in spans]) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    masked = tasks.annotate(
        docs.select(tasks.row_as_struct(docs.drop("text")), "text"),
        mask_batch,
        "masked string",
    )
    redacted = masked.select("row.*", coalesce("masked", "text").alias("text"))
    return redacted.select(*map(tasks.column_named, docs.columns))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    return [
        (kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[0])
    ]


def _has_digit(text: str) -> bool:
    return any(map(str.isdigit, text))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _find_all_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    strings = arrays.strings(texts)
    spans_by_text = [[] for _ in range(len(texts))]
    for text_idx, span in tagger.tag(texts):
        spans_by_text[text_idx].append(span)
    results = []
    for text, is_candidate, tagger_spans in zip(strings, candidate_mask, spans_by_text):
        pattern_spans = find_pattern_spans(text) if is_candidate else []
        if pattern_spans and tagger_spans:
            unmatched_chars = list(text)
            for _, start, end in pattern_spans:
                unmatched_chars[start:end] = " " * (end - start)
            tagger_spans = [
                span
                for span in tagger_spans
                if any(map(str.isalnum, unmatched_chars[span[1] : span[2]]))
            ]
        results.append(
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in sorted(tagger_spans)]
        )
    return results


def _mask(text: str, spans: list[Span]) -> str:
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        # Two adjacent numbers match as one and fail validation. Masking one may expose the other, so rescan.
        spans = find_pattern_spans(text)
    return text


@dataclass(frozen=True)
class _Tokens:
    """A tokenised batch of texts, with one sequence per line. Offsets are code points into the concatenated texts."""

    texts: list[str]
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sequences: crf.TokenSequences

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        strings = arrays.strings(texts)
        code_points, text_bounds = arrays.to_code_points(
            [text + "\n" for text in strings]
        )
        char_shapes = _shape_table().take(code_points)
        starts, ends = arrays.find_runs(char_shapes != ord(" "))
        line_bounds = np.unique(
            np.searchsorted(
                starts, np.append(0, np.flatnonzero(code_points == ord("\n")))
            )
        )
        shapes = arrays.split_words(
            pa.array([char_shapes.tobytes()], pa.large_string())
        )
        words = arrays.split_words(texts)
        letters = pc.struct_field(pc.extract_regex(words.distinct, _FIRST_LETTERS), 0)
        letters = pc.utf8_lower(
            pc.replace_substring_regex(letters, _STREET_ENDING, r"\1")
        )
        cues = (
            pc.index_in(letters, pa.array(list(_CUES), letters.type))
            .fill_null(len(_CUES))
            .to_numpy()
        )
        encoded = pa.array(
            shapes.codes.astype(np.int64) * len(_CUE_NAMES) + cues[words.codes]
        ).dictionary_encode()
        shape_names = arrays.strings(shapes.distinct)
        pairs = (
            divmod(code, len(_CUE_NAMES))
            for code in encoded.dictionary.to_numpy().tolist()
        )
        features = [
            (*_shape_features(shape_names[shape]), f"cue={_CUE_NAMES[cue]}")
            for shape, cue in pairs
        ]
        return cls(
            strings,
            text_bounds,
            starts,
            ends,
            crf.TokenSequences(features, encoded.indices.to_numpy(), line_bounds),
        )


@lru_cache(maxsize=20_000)
def _shape_features(shape: str) -> tuple[str, ...]:
    stripped = shape.lstrip(_OPENING).rstrip(_CLOSING + "#$%&*") or shape
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    n_digits = stripped.count("d")
    short_shape = short_shape if len(short_shape) <= 6 else "mixed"
    features = [
        f"shape={short_shape}",
        f"shape and last={short_shape} {shape[-1]}",
        f"long={len(stripped) >= 16}",
    ]
    if set(stripped) - set("Xx"):
        features += [
            f"first={shape[0]}",
            f"classes={''.join(sorted(set(stripped)))}",
            *(f"has={char}" for char in sorted(set(stripped))),
        ]
    if n_digits:
        features += [
            f"digits={min(n_digits, 21)}",
            f"length={len(stripped).bit_length()}",
            f"exact={stripped[:21]}",
        ]
    return (*features, f"opened={shape[0] in _OPENING + '('}")


@cache
def _shape_table() -> np.ndarray:
    """Build the lookup table from code point to shape character.

    Uppercase letters map to X, other letters to x, digits to d and whitespace to a space. ASCII punctuation is
    unchanged, and everything else maps to ~.
    """
    table = np.full(len(arrays.in_categories("L")), ord("~"), np.uint8)
    table[33:127] = np.arange(33, 127)
    for categories, shape in ((("L", "M"), "x"), (("Lu",), "X"), (("Nd",), "d")):
        table[arrays.in_categories(*categories)] = ord(shape)
    table[[ord(space) for space in arrays.WHITE_SPACE]] = ord(" ")
    return table

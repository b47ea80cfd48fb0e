"""A small labelled seed dataset for training the PII tagger until a team has labelled its own data.

Hand-written sentences show names and addresses in context. Templates filled with random values cover the many formats
of numbers and credentials, as well as hard negatives such as versions, prices and headings.
"""

import random
import re
import string
from collections.abc import Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from supplymart.llm.pii_sentences import ANNOTATED_SENTENCES, unmark

CONTEXTS_PER_SENTENCE = 6
EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# << and >> delimit the PII span. Braces are placeholders for a choice or a random value; see _expand_template.
PII_TEMPLATES = {
    "name": [
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Madame|Monsieur|Señor|Señora} <<{Word}>>",
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Madame|Monsieur|Señor|Señora} <<{Word} {Word}>>",
        "{Dear|my name is|My name is|Name:|signed by|Regards,|contact} <<{Word} {Word}>>",
    ],
    "address": [
        "<<{digits:1-4} {Word} {Street|Road|Avenue|Lane|Drive|Boulevard}>>",
        "<<{digits:1-4} {Word} {Word} {Street|Road|Avenue|Lane}>>",
        "<<{digits:1-4} {Word} {Street|Road|Avenue}, {Word} {digits:5-6}>>",
        "<<{digits:1-3} {rue|avenue|place|quai} {de la|des|du} {Word}>>",
        "<<{calle|Calle|Avenida|plaza} {de la |del |}{Word} {digits:1-3}>>",
    ],
    "birthdate": [
        "{born|born on|DOB|DOB:|date of birth:} <<{digits:2}/{digits:2}/{digits:4}>>",
        "{born|born on|DOB|DOB:|date of birth:} <<{digits:4}-{digits:2}-{digits:2}>>",
        "{born|born on|date of birth:} <<{digits:1-2} {Word} {digits:4}>>",
    ],
    "contact": [
        "<<{word}{.|_|}{word}@{word}.{com|org|net}>>",
        "<<{word}{.|}{digits:1-4}@{word}{|1|7}.{word}.{com|org}>>",
        "<<{word} {[at]|(at)} {word} {[dot]|(dot)} {com|org}>>",
        "<<+{digits:1-2} ({digits:3}) {digits:3}-{digits:4}>>",
        "<<({digits:3}) {digits:3}-{digits:4}>>",
        "<<{digits:3}-{digits:3}-{digits:4}>>",
        "{phone|Phone:|tel|Tel.|mobile|call} <<{digits:3-5} {digits:5-7}>>",
    ],
    "account": [
        "<<{digits:15-16}>>",
        "<<{digits:4}-{digits:4}-{digits:4}-{digits:4}>>",
        "{card|Card:} <<{digits:4} {digits:4} {digits:4} {digits:4}>>",
        "<<{digits:3}-{digits:2}-{digits:4}>>",
        "<<{upper:2}{digits:18-22}>>",
        "{passport|Passport:|account|account number|SSN} <<{|A|K}{digits:7-11}>>",
    ],
    "secret": [
        "<<AKIA{base32:16}>>",
        "<<{AKIA|ASIA}{upper:16}>>",
        "<<{ghp_|sk-|xoxb-}{mixed:24-40}>>",
        "<<{password|passwd|pwd|secret|token|api_key}={hex:10-32}>>",
        "<<{password|pwd|secret|apikey}={mixed:8-24}>>",
        '{token|secret|api_key|password} = "<<{hex:16-64}>>"',
        "{password:|Password:|token:|Bearer|password is} <<{mixed:10-40}>>",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "{Version|version|v.|Section|Table} {digits:1}{|.0|.1|.2.3}",
    "{Word} {Word} {Word}, {Version|version} {digits:1}{|.0}",
    "{upper:2} {upper:2}-{upper:2} {digits:1}.0",
    "{upper:2-5} {Word} {Word}",
    "{upper:1-24} {upper:1-24} {upper:1-24} {upper:1-24}",
    "{upper:2-24}!!! {upper:2-24}.!!! {upper:2-24}!!!",
    "{Word} {Word} {Word} {Word} {Word}",
    ", ".join(["{Word}"] * 20),
    "{word} | {Word} | {word}. | {word}{word}{word} |",
    "{word}{$$$|###|***} {Word}{%%%|&&&} {word}{word}{word}.{$$$|&&&|***}",
    "{word}{word}{word}{word}",
    "{digits:1-9}",
    "{digits:1-4} {Word} {word}",
    "{digits:1-4} {digits:1-4} {digits:1-4} {digits:1-4}",
    "{$|€|}{digits:1-3}{,|.}{digits:2-3}{|%}",
    "{digits:4}-{digits:2}-{digits:2}",
    "{digits:2}/{digits:2}/{digits:4}",
    "{digits:1-2} {Word} {digits:4}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "({digits:4}) {digits:1-4}-{digits:1-4}",
    "{upper:1-3}{digits:1-4}",
    "{commit|checksum|sha} {hex:7-40}",
    "https://{word}.{com|org}/{word}/{digits:1-6}",
    "{word}={word}",
    '{word} = "{word}"',
    "{the|a|your} {password|token|secret|name|street|road|card|account|phone|call|contact|drive|dear} {word}",
    "{word} {ms|mr|dr|mrs|prof|tel|sk|api|dot|lane|asia|mobile|birth|name|pwd|dob}{||.|,} {word} {word}",
    "{Ms|Mr|Dr|Herr|Tel|Sk|Dot|Lane|Asia|Dear|Name|Call|Card|Token|Born} {word} {word}",
    "{ms|mr|dr|tel|sk|at|name} {ms|mr|dr|tel|lane|at|dot} {word}",
    "{born|call|contact|signed} {in|at|by|on} {word}",
    "{St|Rd|Ave|Rue|Place|De|La|Des|Vive|Né}{|.|,} {st|de|la|des|du|né|vive|place}{|.|,} {Word} {word}",
    "{Word} {st|rd|ave|rue|de|la|des|du|del|né|lives|vive|weg}{|.|,} {st|de|la|des} {word}",
]

_COOCCURRING_KINDS = ("contact", "account", "secret")
_LOWERCASE_WORDS = ["{word}"] * 6 + [
    "{word}.",
    "{word},",
    "{a|is|on|by|at|of}",
    "{a|is|on|by|at|of}",
    "|",
    "{word}{***|!!!}",
]
_CAPITALISED_WORDS = [
    "{Word}",
    "{Word}",
    "{Word}",
    "{Word}.",
    "{Word}.",
    "{Word},",
    "{upper:1-9}{|.|,|!!}",
    "{A|Y|Of|At}{|.|,}",
]
_FILLER_WORDS = _LOWERCASE_WORDS * 2 + _CAPITALISED_WORDS
_ALPHABETS = {
    "digits": string.digits,
    "upper": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "base32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits,
}


def build_seed_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Return each hand-written sentence in several contexts plus ``count`` synthetic examples, with their ``spans``."""
    schema = StructType.fromDDL(EXAMPLE_SCHEMA)
    examples = pa.array(
        [
            *generate_handwritten_examples(seed),
            *generate_synthetic_examples(count, seed),
        ],
        to_arrow_type(schema),
    )
    return spark.createDataFrame(pa.Table.from_struct_array(examples), schema)


def generate_handwritten_examples(
    seed: int,
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield each annotated sentence on its own and between random sentence fragments.

    Also yields negative examples so the tagger learns that capitalisation alone does not indicate a name.
    """
    rng = random.Random(seed)
    for sentence in ANNOTATED_SENTENCES:
        yield unmark(sentence)
        for _ in range(CONTEXTS_PER_SENTENCE - 1):
            yield unmark(_expand_template(f"{{word}}. {sentence} {{Word}}", rng))
        for prefix in ("{word}.", "{Word}. {Word}."):
            yield _expand_template(
                prefix + " {Word}" * rng.randint(2, 5) + " {word}", rng
            ), []


def generate_synthetic_examples(
    count: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate single-line examples, split evenly between PII, hard negatives and filler text."""
    rng = random.Random(seed)
    positives = (
        (kind, rng.choice(PII_TEMPLATES[kind])) for kind in cycle(PII_TEMPLATES)
    )
    hard_negatives = cycle((None, template) for template in HARD_NEGATIVE_TEMPLATES)
    fillers = _generate_filler_phrases(rng)
    examples = []
    for kind, template in map(
        next, islice(cycle([positives, hard_negatives, fillers]), count)
    ):
        punctuation = rng.choice(["", "", ".", ","])
        left_context, right_context = (
            [
                (None, filler)
                for filler in rng.choices(_FILLER_WORDS, k=rng.randint(0, 3))
            ]
            for _ in range(2)
        )
        if kind in ("name", "address") and punctuation != ".":
            # A capitalised word directly after a name or address would read as part of it.
            right_context[:1] = [(None, rng.choice(_LOWERCASE_WORDS))]
        if kind in _COOCCURRING_KINDS and rng.random() < 0.5:
            adjacent_kind = rng.choice(_COOCCURRING_KINDS)
            left_context.append(
                (adjacent_kind, rng.choice(PII_TEMPLATES[adjacent_kind]))
            )
        examples.append(
            _render_example(
                [*left_context, (kind, template + punctuation), *right_context], rng
            )
        )
    return examples


def _render_example(
    templates: list[tuple[str | None, str]], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for kind, template in templates:
        annotated = _expand_template(template, rng)
        if kind:
            spans.append(
                (
                    kind,
                    len(text) + annotated.index("<<"),
                    len(text) + annotated.index(">>") - 2,
                )
            )
        text += annotated.replace("<<", "").replace(">>", "") + " "
    return text.rstrip(), spans


def _generate_filler_phrases(rng: random.Random) -> Iterator[tuple[None, str]]:
    """Yield non-PII phrases indefinitely: ordinary sentences, short capitalised phrases and a single repeated word."""
    for template in cycle(
        dict.fromkeys(
            [*_FILLER_WORDS, "at", "{At|at}{|.|,}", "{St|st|rue|weg|né}{|.|,}"]
        )
    ):
        yield None, " ".join(rng.choices(_FILLER_WORDS, k=5))
        yield None, " ".join(rng.choices(_CAPITALISED_WORDS, k=rng.randint(1, 4)))
        yield None, " ".join([_expand_template(template, rng)] * 7)


def _expand_template(template: str, rng: random.Random) -> str:
    """Replace the placeholders in ``template`` with random values.

    ``{a|b}`` picks one alternative, ``{word}`` and ``{Word}`` generate a lowercase or capitalised word, and
    ``{hex:2-5}`` generates 2 to 5 characters from the named alphabet.
    """

    def expand_placeholder(match: re.Match) -> str:
        name, _, length_spec = match[1].partition(":")
        if "|" in match[1]:
            return rng.choice(match[1].split("|"))
        if name in _ALPHABETS:
            length_bounds = [int(length) for length in length_spec.split("-")]
            return "".join(
                rng.choices(
                    _ALPHABETS[name], k=rng.randint(length_bounds[0], length_bounds[-1])
                )
            )
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        return word.capitalize() if name == "Word" else word

    return re.sub(r"\{(.*?)\}", expand_placeholder, template)

"""Decoding HTML character references as a browser does, in the JVM."""

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, lit, replace, struct

# Nearly every entity on a price tracker is one of these, and a plain replacement is far cheaper than a lookup.
_COMMON_ENTITIES = ("&middot;", "&#8377;")
# A few old names also work without their semicolon. The longest that fits is meant.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# It is searched from the end, where the short and common names are.
_ENTITY_LOOKUP = "".join(
    f",{name}={html5[name].encode().hex()}"
    for name in sorted(html5, key=len, reverse=True)
)
# Numbers from 128 to 159 mean Windows characters, not the control codes that Unicode has there.
_WINDOWS_1252_HEX = (
    "".join(unescape(f"&#{number};") for number in range(128, 160)).encode().hex()
)

_TOKEN = r"([^&]+|&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]+[;=]?|&)"


def decode_entities(text: Column | str, in_attribute: bool = False) -> Column:
    """Replace numeric and named references by their characters, once, leaving unknown names alone.

    In an attribute, a name without its semicolon is not decoded before a letter, digit or equals sign, so
    ``?a=1&copy=2`` survives.
    """
    for entity in _COMMON_ENTITIES:
        text = replace(text, lit(entity), lit(unescape(entity)))
    given = struct(text.alias("text"), lit(_ENTITY_LOOKUP).alias("names"))
    decoded = f"""array_join(transform(regexp_extract_all(given.text, '{_TOKEN}'), token -> CASE
        WHEN NOT startswith(token, '&') THEN token
        WHEN startswith(token, '&#') THEN {_numeric_entity_sql()}
        ELSE {_named_entity_sql(in_attribute)} END), '')"""
    decode = f"given -> IF(contains(given.text, '&'), {decoded}, given.text)"
    return call_function("transform", array(given), expr(decode))[0]


def _numeric_entity_sql() -> str:
    digits = "trim(LEADING '0' FROM btrim(token, '&#xX;'))"
    number = f"IF(length({digits}) BETWEEN 1 AND 7, int(conv({digits}, IF(token ILIKE '&#x%', 16, 10), 10)), 0)"
    return f"""transform(array({number}), code -> CASE
        WHEN code BETWEEN 128 AND 159 THEN substr(string(X'{_WINDOWS_1252_HEX}'), code - 127, 1)
        WHEN code = 0 OR code > {0x10FFFF} OR code BETWEEN {0xD800} AND {0xDFFF} THEN '�'
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32') END)[0]"""


def _named_entity_sql(in_attribute: bool) -> str:
    bare = f"regexp_extract(token, '^&({_LEGACY_ENTITY_NAMES}){'$' if in_attribute else ''}')"
    meaning = "unhex(substring_index(substring_index(given.names, concat(',', name, '='), -1), ',', 1))"
    decoded = f"name -> named_struct('meaning', string({meaning}), 'rest', substr(token, length(name) + 2))"
    known = f"filter(transform(array(substr(token, 2), {bare}), {decoded}), it -> it.meaning <> '')"
    return f"coalesce(get(transform({known}, it -> concat(it.meaning, it.rest)), 0), token)"

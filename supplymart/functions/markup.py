"""Picking elements, attributes and text out of HTML with expressions that run in the JVM.

An element ends at its own closing tag, so nothing after it leaks in. Comments, scripts and styles are passed
over. Every repeated group is possessive: Java matches any other kind by recursion, and one long page would
overflow the stack and take its executor down.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    call_function,
    contains,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from supplymart.functions.entities import decode_entities

_QUOTED = r""""[^"]*"|'[^']*'"""
_TAG_REST = rf"(?:[^<>=]+|=\s*+(?:{_QUOTED})?+)*+>"
_ATTRIBUTE = rf"[^\s<>=]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s<>]*+))?+\s*+"
_NON_RENDERED = (
    r"<(?:!--.*?(?:-->|\z)|s(?:cript|tyle)[\s>].*?(?:</s(?:cript|tyle)\s*>|\z))"
)
_SPLIT_DELIMITER = "\x00"

# A tag's key is its depth times this, plus its number among the tags of its name.
_DEPTH_MULTIPLIER = 1 << 32


def elements(
    html: Column | str,
    tag: str,
    css_class: str | None = None,
    having: str | None = None,
) -> Column:
    """The source text of every ``tag`` element with the whole class name and the attribute, in document order.

    Nested elements are included, at any depth. One that is never closed runs up to the next of its kind.
    """
    opening = _opening_tag_pattern(tag, css_class, having)
    between_tags = _until_tag_pattern(rf"</?{tag}[\s/>]")
    pieces = regexp_extract_all(
        html, lit(rf"(?is)\G{between_tags}(</?{tag}(?:{_TAG_REST})?+{between_tags})")
    )
    # Most elements hold no tag of their own name and need no counting. One that does gives an empty match.
    flat = rf"(?is)\G{_until_tag_pattern(opening)}(?=<)(?:(<{_TAG_REST}{between_tags}</{tag}\s*>)|.*)"
    found = regexp_extract_all(html, lit(flat))
    if css_class:
        # A text that never spells the class out cannot hold such an element.
        found = when(~contains(html, lit(css_class)), array()).otherwise(found)
    nested = _extract_nested_elements(pieces, opening)
    return transform(
        array(found), lambda it: when(array_contains(it, ""), nested).otherwise(it)
    )[0]


def extract_sibling_elements(html: Column | str, tag: str, ended_by: str) -> Column:
    """Like ``elements``, for tags that do not nest and may omit their closing tag, such as ``td``.

    Each element stops at the next opening or closing tag whose name matches the pattern ``ended_by``.
    """
    content = _until_tag_pattern(rf"</?(?:{ended_by})[\s/>]")
    return regexp_extract_all(
        html,
        lit(
            rf"(?is)\G{_until_tag_pattern(_opening_tag_pattern(tag))}(<{_TAG_REST}{content})"
        ),
    )


def extract_attribute(element: Column | str, name: str) -> Column:
    """The decoded value of an attribute in the element's opening tag; null if it is absent."""
    value = r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    found = regexp_extract_all(
        element, lit(rf"(?i)^<[^\s>]++{_skip_to_attribute_pattern(name)}{value}")
    )
    return decode_entities(get(found, 0), in_attribute=True)


def extract_text(element: Column | str, separator: str = "") -> Column:
    """An element's pieces of text, decoded and stripped, with ``separator`` between those that are not empty."""
    broken_at_tags = regexp_replace(
        element, rf"(?is)</?[a-z]{_TAG_REST}|{_NON_RENDERED}", _SPLIT_DELIMITER
    )
    stripped_piece = r"(?U)([^\s\x00](?:[^\x00]*[^\s\x00])?)"
    return array_join(
        regexp_extract_all(decode_entities(broken_at_tags), lit(stripped_piece)),
        separator,
    )


def _extract_nested_elements(pieces: Column, opening: str) -> Column:
    """The elements that begin with ``opening``, from a text that is cut before every tag of their name.

    A tag's depth is the opening tags before it less the closing ones, so sorting by depth and place puts each
    closing tag right after the tag that it closes.
    """
    wanted = rf"(?is)\A{opening}".replace("'", r"\x27")

    def places(kind: str) -> str:
        return f"array_remove(transform(pieces, (piece, at) -> IF({kind} startswith(piece, '</'), at, -1)), -1)"

    keys = f"""sort_array(concat(
        transform({places("NOT")}, (at, opened) -> (2 * opened - at) * {_DEPTH_MULTIPLIER} + at),
        transform({places("")}, (at, closed) -> (at - 2 * closed - 1) * {_DEPTH_MULTIPLIER} + at)))"""
    same_depth = (
        f"get(keys, k + 1) < key - pmod(key, {_DEPTH_MULTIPLIER}) + {_DEPTH_MULTIPLIER}"
    )
    spans = f"""transform(array({keys}), keys -> transform(keys, (key, k) -> named_struct(
        'first', int(pmod(key, {_DEPTH_MULTIPLIER})),
        'last', IF({same_depth}, int(pmod(keys[k + 1], {_DEPTH_MULTIPLIER})), NULL))))[0]"""
    is_wanted = f"NOT startswith(pieces[span.first], '</') AND pieces[span.first] RLIKE r'{wanted}'"
    found = f"sort_array(filter({spans}, span -> {is_wanted}))"
    end = "coalesce(span.last, get(found, k + 1).first, size(pieces))"
    source = f"""concat(
        array_join(slice(pieces, span.first + 1, {end} - span.first), ''),
        IF(span.last IS NULL, '', left(pieces[span.last], instr(pieces[span.last], '>'))))"""
    cut = f"pieces -> transform(array({found}), found -> transform(found, (span, k) -> {source}))[0]"
    return call_function("transform", array(pieces), expr(cut))[0]


def _skip_to_attribute_pattern(name: str) -> str:
    """From just after a tag's name to just after the attribute's."""
    wanted = rf"{name}(?=[\s=/>])"
    return rf"\s++(?:(?!{wanted}){_ATTRIBUTE})*+{wanted}"


def _opening_tag_pattern(
    tag: str, css_class: str | None = None, having: str | None = None
) -> str:
    conditions = [r"[\s/>]"]
    if css_class:
        name = f"(?-i:{re.escape(css_class)})"
        quoted = "|".join(
            rf"{quote}(?:[^{quote}]*\s)?{name}[\s{quote}]" for quote in "\"'"
        )
        conditions.append(
            rf"{_skip_to_attribute_pattern('class')}\s*+=\s*+(?:{quoted}|{name}[\s>])"
        )
    if having:
        conditions.append(_skip_to_attribute_pattern(having))
    return (
        f"<{tag}" + "".join(f"(?={condition})" for condition in conditions) + _TAG_REST
    )


def _until_tag_pattern(tag: str) -> str:
    """Everything before the next visible match of ``tag``, or before the end."""
    return rf"(?:[^<]+|{_NON_RENDERED}|(?!{tag})<)*+"

"""Document fingerprints from which the paragraph-level difference between two versions can be decoded.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the 64-bit digests of a
text's paragraphs. Each digest is added to one cell in each of three rows. Subtracting two tables cancels all shared
digests, regardless of text length. A pure cell holds a single digest, which can be recovered, and removing that
digest makes further cells pure. If this peeling stalls, the tables were too small for the difference, and it is
retried with wider ones (Eppstein et al., "What's the Difference?", 2011).

A paragraph is a non-empty line, and a text is treated as the set of its paragraphs: order and duplicates are
ignored. Only non-empty cells are stored, so cost scales with the number of paragraphs and not the table width.
Everything here is a row-level Spark SQL expression.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    get,
    lit,
    nvl,
    pmod,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from supplymart.llm.tasks import column_named, row_as_struct

SKETCH_DEPTH = 3
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
PASSES_PER_WIDTH = 9
# The largest width has more cells than a Spark string can have paragraphs.
N_WIDTHS = 16

_SIGNED_DIGESTS_TYPE = "array<struct<digest: bigint, count: int>>"
_DIFF_FIELDS = ("removed", "added", "likeness", "width")


def fingerprint(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add a ``fingerprint`` string of at most ``3 * width`` cells, replacing any existing column of that name.

    All rows are preserved, including duplicates, and equal texts get equal fingerprints. Null and empty texts get a
    fingerprint with no cells. Texts are never truncated, and no other column is read.
    """
    return docs.withColumn(
        "fingerprint", compute_fingerprint(col("text"), _long_literal(width))
    )


def compute_fingerprint(text: Column, width: Column) -> Column:
    """Compute a text's fingerprint. At the width a comparison needed, two fingerprints reproduce it without the texts."""
    return _serialize_sketch(_build_sketch(paragraph_digests(text), width), width)


def compare_versions(
    pairs: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "change",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add or replace ``output_col`` with a struct describing how the text columns ``old_col`` and ``new_col`` differ.

    Its fields are the ``old_fingerprint`` and ``new_fingerprint``; the sorted digests of the paragraphs ``removed``
    and ``added``; ``likeness``, the Jaccard similarity of the two paragraph sets; and the ``width`` at which
    peeling succeeded. Null is treated as empty, and two empty texts have similarity 1. All rows are preserved.
    """
    version_digests = array(
        paragraph_digests(column_named(old_col)),
        paragraph_digests(column_named(new_col)),
    )
    df = pairs.select(
        row_as_struct(pairs.drop(output_col)),
        version_digests.alias("versions"),
        _long_literal(width).alias("width"),
    )
    df = df.withColumn(
        "sketches",
        transform(
            "versions", lambda digests: _build_sketch(digests, _long_literal(width))
        ),
    )
    # Sketches are linear, so the difference of two wider ones is the sketch of these signed digests.
    signed_digests = concat(
        _attach_sign(col("versions")[0], 1), _attach_sign(col("versions")[1], -1)
    )
    fingerprint_cols = [
        _serialize_sketch(col("sketches")[i], width).alias(f"{version}_fingerprint")
        for i, version in enumerate(("old", "new"))
    ]
    return _reconcile(df.withColumn("retry", signed_digests)).select(
        "row.*", struct(*fingerprint_cols, *_DIFF_FIELDS).alias(output_col)
    )


def compare_fingerprints(
    pairs: DataFrame, old_col: str, new_col: str, output_col: str = "change"
) -> DataFrame:
    """Compare two stored fingerprint columns and add a struct of ``removed``, ``added``, ``likeness`` and ``width``.

    Without the texts there is no retry. ``likeness`` is null, and the lists are partial, if the texts differ in
    more paragraphs than about twice the width. The struct is null if a fingerprint is null or the widths differ.
    """
    fingerprint_cols = [column_named(old_col), column_named(new_col)]
    old_width, new_width = (
        substring_index(text, "/", 1).cast("bigint") for text in fingerprint_cols
    )
    df = pairs.select(
        row_as_struct(pairs.drop(output_col)),
        array(*map(_deserialize_sketch, fingerprint_cols)).alias("sketches"),
        when(old_width == new_width, old_width).alias("width"),
        lit(None).cast(_SIGNED_DIGESTS_TYPE).alias("retry"),
    )
    return _reconcile(df).select(
        "row.*", when(col("width").isNotNull(), struct(*_DIFF_FIELDS)).alias(output_col)
    )


def paragraph_digests(text: Column) -> Column:
    unix_text = replace(coalesce(text, lit("")), lit("\r\n"), lit("\n"))
    paragraphs = array_remove(split(unix_text, "\n"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _build_sketch(digests: Column, width: Column) -> Column:
    return _merge_entries(
        flatten(
            transform(digests, lambda digest: _digest_entries(digest, lit(1), width))
        )
    )


def _reconcile(df: DataFrame) -> DataFrame:
    """Subtract the two ``sketches``, peel the result and add the diff columns. ``likeness`` is null if cells remain."""
    old_sketch = col("sketches")[0]
    new_sketch = col("sketches")[1]
    negated = transform(
        new_sketch,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    peeled = df.withColumn(
        "cells", _merge_entries(concat(old_sketch, negated))
    ).withColumn("peeled", _peel())
    recovered = col("peeled.found")
    diffs = peeled.withColumns(
        {
            "removed": sort_array(
                F.filter(recovered, lambda item: item["count"] > 0)["digest"]
            ),
            "added": sort_array(
                F.filter(recovered, lambda item: item["count"] < 0)["digest"]
            ),
            "n_old": aggregate(
                old_sketch, lit(0), lambda acc, cell: acc + cell["count"]
            )
            / SKETCH_DEPTH,
            "width": col("peeled.width"),
        }
    )
    similarity = expr(
        "coalesce(try_divide(n_old - size(removed), n_old + size(added)), 1D)"
    )
    return diffs.withColumn("likeness", when(size("peeled.cells") == 0, similarity))


def _peel() -> Column:
    """Decode by repeatedly removing the digests in pure cells. On a stall, rebuild a wider sketch from ``retry``."""
    empty_digests = array().cast(_SIGNED_DIGESTS_TYPE)

    def make_state(
        cells: Column, recovered: Column, width: Column, passes: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            recovered.alias("found"),
            width.alias("width"),
            passes.alias("passes"),
        )

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return _attach_sign(array_distinct(pure_cells["digest"]), sign)

    def build_entries(signed_digests: Column, sign: int, width: Column) -> Column:
        return flatten(
            transform(
                signed_digests,
                lambda item: _digest_entries(
                    item["digest"], item["count"] * sign, width
                ),
            )
        )

    def run_pass(state: Column, _: Column) -> Column:
        cells = state["cells"]
        width = state["width"]
        passes = state["passes"]

        def advance_state(pure_digests: Column) -> Column:
            remaining_cells = _merge_entries(
                concat(cells, build_entries(pure_digests, -1, width))
            )
            peeled_state = make_state(
                remaining_cells, concat(state["found"], pure_digests), width, passes + 1
            )
            retry_state = make_state(
                _merge_entries(
                    build_entries(col("retry"), 1, width * WIDTH_GROWTH_FACTOR)
                ),
                empty_digests,
                width * WIDTH_GROWTH_FACTOR,
                lit(0),
            )
            can_retry = col("retry").isNotNull()
            should_peel = (size(pure_digests) > 0) & ~(
                can_retry & (passes >= PASSES_PER_WIDTH)
            )
            return (
                when(should_peel, peeled_state)
                .when(can_retry, retry_state)
                .otherwise(state)
            )

        pure_digests = concat(find_pure_digests(cells, 1), find_pure_digests(cells, -1))
        return when(size(cells) > 0, _let(pure_digests, advance_state)).otherwise(state)

    initial_state = make_state(col("cells"), empty_digests, col("width"), lit(0))
    return aggregate(
        array_repeat(lit(0), (PASSES_PER_WIDTH + 1) * N_WIDTHS), initial_state, run_pass
    )


def _attach_sign(digests: Column, sign: int) -> Column:
    return transform(
        digests, lambda digest: struct(digest.alias("digest"), lit(sign).alias("count"))
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _digest_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's cell entries, one for each row of the sketch."""
    cell_indices = [
        pmod(xxhash64(digest, lit(row)), width) * SKETCH_DEPTH + row
        for row in range(SKETCH_DEPTH)
    ]
    return array(
        *[_make_cell(index, count, digest, _checksum(digest)) for index in cell_indices]
    )


def _merge_entries(entries: Column) -> Column:
    """Merge entries with the same cell index, and drop the cells that cancel out."""

    def merge(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check")
        )
        return _make_cell(acc["place"], acc["count"] + entry["count"], digest, checksum)

    def merge_runs(sorted_entries: Column) -> Column:
        def merge_run(start: Column, end: Column) -> Column:
            merged = aggregate(
                sequence(start + 1, end - 1),
                sorted_entries[start],
                lambda acc, i: merge(acc, sorted_entries[i]),
            )
            return when(end == start + 1, sorted_entries[start]).otherwise(merged)

        def merge_all(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: merge_run(
                    start, nvl(get(starts, i + 1), size(sorted_entries))
                ),
            )

        run_starts = transform(
            sorted_entries,
            lambda entry, i: when(
                ~entry["place"].eqNullSafe(get(sorted_entries, i - 1)["place"]), i
            ),
        )
        return _let(F.filter(run_starts, lambda start: start.isNotNull()), merge_all)

    cells = _let(sort_array(entries), merge_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(F.hash(digest), 1)


def _serialize_sketch(cells: Column, width: Column | int) -> Column:
    """Serialize a sketch as its width followed by each cell's four fields in hexadecimal."""
    serialized_cells = transform(
        cells,
        lambda cell: concat_ws(
            ":", *[F.hex(cell[name]) for name in ("place", "count", "digest", "check")]
        ),
    )
    return concat_ws("/", lit(width).cast("string"), serialized_cells)


def _deserialize_sketch(text: Column) -> Column:
    def parse_cell(serialized_cell: Column) -> Column:
        dtypes = ("bigint", "int", "bigint", "int")
        return _make_cell(
            *[
                conv(split(serialized_cell, ":")[i], 16, -10).cast(dtype)
                for i, dtype in enumerate(dtypes)
            ]
        )

    return transform(F.filter(split(text, "/"), lambda _, i: i > 0), parse_cell)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]

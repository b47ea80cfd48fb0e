"""Helpers for running NumPy and Arrow code over a text column inside Spark tasks, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from supplymart import session
from supplymart.sources import files
from supplymart.workspace import new_output_path

# Intermediate arrays take tens of bytes per byte of text, so this determines a worker's memory usage.
SLICE_BYTES = 2 << 20
SLICES_PER_GROUP = 12

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def annotate(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns of ``schema`` to every row, replacing any of the same name, without a shuffle.

    ``compute`` receives an Arrow array of whole texts (nulls become empty strings) and returns the new columns by name.
    """
    prepare_session(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for (text_slice,) in iter_slices(texts):
            result = compute(text_slice)
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    @arrow_udf(output_schema)
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(annotate_batch, batches)
        release_memory()

    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [
        column_named(name) for name in docs.columns if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator (inline) so that filter pushdown cannot make Spark evaluate it twice.
    return docs.select(
        *passthrough_cols, inline(array(annotate_texts(text_or_empty())))
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column_named, docs.columns)).alias("row")


def column_named(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def iter_slices(
    texts: pa.Array, *other_columns: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Split parallel arrays into slices of about ``SLICE_BYTES`` of text. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield tuple(column[start:end] for column in (texts, *other_columns))


def map_slices_in_groups(
    batches: Iterable[pa.RecordBatch], compute: Callable
) -> Iterator[list]:
    """Apply ``compute`` to each slice and yield the results in groups large enough to pre-aggregate before a shuffle.

    The first column of each batch must contain the texts.
    """
    results = (
        compute(*columns)
        for batch in batches
        for columns in iter_slices(*batch.columns)
    )
    while group := list(islice(results, SLICES_PER_GROUP)):
        yield group
    release_memory()


def release_memory() -> None:
    """Release Arrow's unused pooled buffers. Workers outlive their tasks, so these accumulate across operators."""
    pa.default_memory_pool().release_unused()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for tasks that process texts or vectors in Python."""
    session.apply_recommended_setting(spark, session.ARROW_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_output_path(spark, package_dir.name)}.zip"
            files.create_bytes(spark, path, archive.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)

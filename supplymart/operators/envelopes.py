"""Parse JSON envelopes whose records may be nested under any of several keys.

Each body is parsed once into a VARIANT, which preserves the original type of every value. Extracting typed values
returns null only where the type does not match, so a malformed field or record does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StructType,
)

from supplymart import session

# Holds every top-level field of an object as a string. JSON null becomes SQL null.
FIELD_MAP_TYPE = "map<string, string>"


def parse_envelopes(
    df: DataFrame,
    record_type: str,
    record_keys: Sequence[str],
    text_keys: Sequence[str] = (),
    bare: bool = False,
) -> DataFrame:
    """Parse the JSON ``body`` and add ``readable``, ``records``, the envelope's ``fields`` and its ``text_keys``.

    ``readable`` is true if the body is exactly one valid JSON object. ``records`` is the first non-empty array under
    ``record_keys`` or, if ``bare`` is set, a top-level array; otherwise it is empty. ``record_type`` is either
    ``FIELD_MAP_TYPE`` or a struct whose fields can then be extracted with ``cast_record_fields``.
    For duplicate keys, the last value is used.
    """
    session.apply_recommended_setting(
        df.sparkSession, session.ALLOW_DUPLICATE_JSON_KEYS
    )
    records_ddl = f"array<{_to_raw_schema(DataType.fromDDL(record_type))}>"
    envelope_ddl = ", ".join(
        [
            *(f"{key}: {records_ddl}" for key in record_keys),
            *(f"{key}: string" for key in text_keys),
        ]
    )
    # The parser ignores trailing content after the first value. To detect it, parse [body, hash] with the body's
    # hash as a sentinel: if there is trailing content, the second element will not match the hash.
    with_sentinel = df.withColumn("_seal", xxhash64("body"))
    parsed = _with_column_evaluated_once(
        with_sentinel, "_parsed", "try_parse_json(concat('[', body, ',', _seal, ']'))"
    )
    cast_template = "IF(try_variant_get(_parsed, '$[1]', 'bigint') = _seal, try_variant_get(_parsed, '$[0]', '{}'), NULL)"
    arrays = [
        *(f"_envelope.{key}" for key in record_keys),
        *([cast_template.format(records_ddl)] if bare else []),
    ]
    when_clauses = " ".join(
        f"WHEN array_size({array}) > 0 THEN {array}" for array in arrays
    )
    return _with_column_evaluated_once(
        parsed, "_envelope", cast_template.format(f"struct<{envelope_ddl}>")
    ).selectExpr(
        *df.columns,
        "_envelope IS NOT NULL AS readable",
        f"CASE {when_clauses} ELSE array() END AS records",
        f"{cast_template.format(FIELD_MAP_TYPE)} AS fields",
        *(f"_envelope.{key}" for key in text_keys),
    )


def cast_record_fields(record_column: str, record_type: str) -> list[Column]:
    """Cast the fields of ``record_column``, an element of an envelope's ``records``, to their declared types.

    A field that fails to cast becomes null without affecting the others. Quoted numbers are accepted as numbers.
    Casting after the records are exploded lets Spark generate code for the casts and prune those of unused fields.
    """
    schema = DataType.fromDDL(record_type)
    return [
        expr(
            f"{_cast_field_sql(f'{record_column}.{field.name}', field.dataType)} AS {field.name}"
        )
        for field in schema
    ]


def _with_column_evaluated_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column through a generator so that it is evaluated once, however many filters and projections use it."""
    return df.selectExpr("*", f"explode_outer(array({sql})) AS {name}")


def _to_raw_schema(record_type: DataType) -> str:
    """Return the DDL for ``record_type`` with non-array struct fields typed as strings.

    Casting directly from VARIANT would truncate 1250.9 to 1250 and coerce true to 1.
    """
    if not isinstance(record_type, StructType):
        return record_type.simpleString()
    fields = (
        (
            field.simpleString()
            if isinstance(field.dataType, ArrayType)
            else f"{field.name}:string"
        )
        for field in record_type
    )
    return f"struct<{', '.join(fields)}>"


def _cast_field_sql(field_sql: str, data_type: DataType) -> str:
    type_name = data_type.simpleString()
    cast_sql = f"try_cast({field_sql} AS {type_name})"
    if isinstance(data_type, IntegralType):
        decimal_sql = f"try_cast({field_sql} AS decimal(38, 18))"
        return f"coalesce({cast_sql}, IF({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS {type_name}), NULL))"
    if isinstance(data_type, DoubleType):
        return f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    return (
        f"CASE {field_sql} WHEN 'true' THEN true WHEN 'false' THEN false END"
        if isinstance(data_type, BooleanType)
        else field_sql
    )

"""Strict JSON parsing, and serialization of JSON fragments for published documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_json_strict(body: str, schema: str) -> Column:
    """Parse ``body`` into a struct, returning null unless it is exactly one valid JSON object matching ``schema``.

    On its own, ``from_json`` partially parses truncated documents and ignores trailing content. To detect both, the
    body is parsed as the first of two array elements in an envelope, followed by a sentinel. A body that escapes the
    envelope cannot forge a replacement, because the sentinel field name is random.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            F.expr(body),
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(parsed[_SENTINEL_FIELD]) == 2)
            & F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        )
        return F.when(
            is_valid, F.get(parsed[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD)
        )

    return F.transform(F.array(envelope), unwrap_envelope)[0]


def lenient_cast_sql(text: str, sql_type: str) -> str:
    """Return SQL that casts a JSON value read as text to ``sql_type``. 12.0 is a valid bigint; nonzero numbers are true."""
    number = f"try_cast({text} AS double)"
    return {
        "string": text,
        "bigint": f"coalesce(try_cast({text} AS bigint), try_cast({number} AS bigint))",
        "boolean": f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false ELSE {number} != 0 END",
    }[sql_type]


def to_json_value(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_unclosed_json_object(value: Column) -> Column:
    """Serialize a struct to a JSON object without its closing brace, so that more fields can be appended."""
    return F.regexp_replace(to_json_value(value), r"\}\z", "")


def to_json_string(value: str) -> Column:
    """Serialize text as a quoted and escaped JSON string."""
    return F.expr(f"trim(BOTH '[]' FROM to_json(array({value})))")


def to_json_number_array(*numbers: str) -> Column:
    """Serialize numbers as a JSON array, preserving integers and writing non-finite values as null."""
    elements = (
        f"if(abs(double({number})) < double('Infinity'), string({number}), 'null')"
        for number in numbers
    )
    return F.expr(f"concat('[', concat_ws(',', {', '.join(elements)}), ']')")


def replace_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinite values, which JSON cannot represent, with null."""
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: replace_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, element: replace_non_finite(element, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            replace_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.when(F.abs(value) < float("inf"), value)


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, (FloatType, DoubleType))

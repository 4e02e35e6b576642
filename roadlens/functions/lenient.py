"""Tolerant conversion of JSON scalar text into typed columns.

Producers disagree on encodings: flags come as `true`/`false` or `1`/`0`, speeds as
numbers or numeric text, times with or without a fraction, in UTC or with an offset.
JSON objects are first read with every scalar field as a string (Spark's JSON reader
keeps the token text: `85`, `true`, `"85"` all become the string 85/true), and
these helpers turn that text into the declared type. Anything that does not
convert becomes null; the row is never dropped here.

All helpers are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# ISO 8601 date-time (extended format) that carries its own zone: `Z` or a `+hh:mm` offset.
_ZONED_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\s*$"

# A decimal number, with or without fraction and exponent, or how JSON writers spell what isn't finite.
_DECIMAL = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*$"


def to_boolean(text: Column) -> Column:
    """`true`/`1` is true, `false`/`0` is false, anything else null."""
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def to_double(text: Column) -> Column:
    """JSON number or numeric text; `"fast"`, `"85d"` and `"0x1p3"` give null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _integral(text: Column, target: str) -> Column:
    # `80` converts directly; `80.0` converts through double when it is whole.
    direct = text.try_cast(target)
    as_double = to_double(text)
    whole = F.when(as_double == F.floor(as_double), as_double.try_cast(target))
    return F.coalesce(direct, whole)


def to_int(text: Column) -> Column:
    return _integral(text, "int")


def to_long(text: Column) -> Column:
    return _integral(text, "bigint")


def to_instant(text: Column) -> Column:
    """ISO 8601 with `Z` or an offset, fraction optional, cut to microseconds.

    Text without a zone, or with impossible fields, gives null.
    """
    return F.when(text.rlike(_ZONED_TIME), text.try_cast("timestamp"))


def to_string_array(text: Column) -> Column:
    """A JSON array (kept as its raw text) to array<string>; anything else gives null."""
    return F.from_json(text, ArrayType(StringType()))


def raw_schema(schema: StructType) -> StructType:
    """The schema to read a JSON object with: every field as its raw token text."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def convert(text: Column, dtype: DataType) -> Column:
    """Convert raw token text to `dtype` with the tolerant rules above."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BooleanType):
        return to_boolean(text)
    if isinstance(dtype, DoubleType):
        return to_double(text)
    if isinstance(dtype, IntegerType):
        return to_int(text)
    if isinstance(dtype, LongType):
        return to_long(text)
    if isinstance(dtype, TimestampType):
        return to_instant(text)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
        return to_string_array(text)
    raise TypeError(f"no tolerant conversion to {dtype.simpleString()}")


def typed_fields(raw: Column, schema: StructType) -> list[Column]:
    """Typed columns, named as in `schema`, from a struct of raw token texts."""
    return [convert(raw[f.name], f.dataType).alias(f.name) for f in schema.fields]


def coerce_types(df, schema: StructType):
    """Bring a table read as text (or partly typed) to `schema`, tolerantly.

    Text columns are converted with the rules above; columns already of the right
    type are kept; columns the table lacks become nulls, so report queries can
    still run over snapshots that miss a field. Columns outside `schema` are dropped.
    """
    columns = []
    for field in schema.fields:
        if field.name not in df.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType == field.dataType:
            columns.append(F.col(field.name))
        else:
            columns.append(convert(F.col(field.name).cast("string"), field.dataType).alias(field.name))
    return df.select(*columns)

"""Coerce loosely typed batches to a table schema. Values that cannot be converted become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from adloom.functions.numbers import read_amount
from adloom.functions.times import to_instant, read_instant, to_wall_time

_NESTED_TYPES = (ArrayType, MapType, StructType)
_FLOAT_TYPES = (FloatType, DoubleType)
_TIMEZONE_NAIVE_TYPES = (TimestampNTZType, DateType)


def coerce(batch: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns that appear in `schema` to their target types, leaving the others unchanged.

    Strings are parsed as ISO timestamps or numeric amounts; integer columns accept only whole
    numbers. NaN and the string `nan`, which dataframe libraries use for missing values, become null.
    Nested values are serialised to JSON for string columns. Naive timestamps are treated as UTC.
    """
    target_types = {field.name: field.dataType for field in schema}
    return batch.withColumns(
        {
            field.name: _convert(
                F.col(field.name), field.dataType, target_types[field.name]
            )
            for field in batch.schema
            if field.name in target_types
        }
    )


def conform(batch: DataFrame, schema: StructType) -> DataFrame:
    """Coerce `batch` to exactly the columns of `schema`, in order, filling missing ones with null."""
    return coerce(batch, schema).to(schema.toNullable())


def normalise(batch: DataFrame) -> DataFrame:
    """Serialise nested values to JSON and convert timestamps to naive UTC, truncated to seconds."""
    converted_cols = {}
    for field in batch.schema:
        if isinstance(field.dataType, _NESTED_TYPES):
            converted_cols[field.name] = _as_json(F.col(field.name))
        elif isinstance(field.dataType, TimestampType):
            converted_cols[field.name] = to_wall_time(
                F.timestamp_seconds(F.unix_seconds(field.name))
            )
    return batch.withColumns(converted_cols)


def _as_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, _FLOAT_TYPES):
        value = F.when(~F.isnan(value), value)
    if isinstance(target_type, StringType):
        return _to_text(value, source_type)
    if source_type == target_type:
        return value
    if isinstance(target_type, TimestampType):
        return _to_instant(value, source_type)
    if isinstance(target_type, _TIMEZONE_NAIVE_TYPES):
        return to_wall_time(_to_instant(value, source_type)).cast(target_type)
    if isinstance(target_type, NumericType):
        return _to_number(value, source_type, target_type)
    return value.try_cast(target_type)


def _to_text(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        return F.when(value != "nan", value)
    if isinstance(source_type, _NESTED_TYPES):
        return _as_json(value)
    return (
        to_wall_time(value) if isinstance(source_type, TimestampType) else value
    ).cast("string")


def _to_instant(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, TimestampType):
        return value
    if isinstance(source_type, _TIMEZONE_NAIVE_TYPES):
        return to_instant(value.cast("timestamp_ntz"))
    return read_instant(_to_text(value, source_type))


def _to_number(
    value: Column, source_type: DataType, target_type: NumericType
) -> Column:
    number = (
        value
        if isinstance(source_type, NumericType)
        else read_amount(_to_text(value, source_type))
    )
    converted = number.try_cast(target_type)
    if isinstance(target_type, IntegralType):
        return F.when(converted == number, converted)
    return converted

"""Schema merging and type widening for DataFrames whose schemas were inferred separately.

For example, `value` may be an integer in a batch of whole amounts, a string in a batch with a quoted amount,
and missing from a batch with no amounts. Each column and nested field is widened to the narrowest common type.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_keys,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tierline.functions.times import parse_timestamp
from tierline.schema import quoted

MAX_DECIMAL_DIGITS = 38
LONG_AS_DECIMAL = DecimalType(19, 0)

DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
COMPLEX_TYPES = (StructType, ArrayType, MapType)


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a common supertype. Integers mixed with floats widen to double, and incompatible types to string."""

    def both_are(*types: type) -> bool:
        return isinstance(left, types) and isinstance(right, types)

    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if VariantType() in (left, right):
        return VariantType()
    if both_are(StructType):
        return common_schema([left, right])
    if both_are(ArrayType):
        return ArrayType(common_type(left.elementType, right.elementType))
    if both_are(MapType):
        return MapType(
            common_type(left.keyType, right.keyType),
            common_type(left.valueType, right.valueType),
        )
    if both_are(IntegralType):
        return LongType()
    if both_are(IntegralType, DecimalType):
        decimal_types = [
            dtype if isinstance(dtype, DecimalType) else LONG_AS_DECIMAL
            for dtype in (left, right)
        ]
        scale = max(dtype.scale for dtype in decimal_types)
        precision = scale + max(
            dtype.precision - dtype.scale for dtype in decimal_types
        )
        return (
            DecimalType(precision, scale)
            if precision <= MAX_DECIMAL_DIGITS
            else DoubleType()
        )
    if both_are(NumericType):
        return DoubleType()
    return TimestampType() if both_are(*DATETIME_TYPES) else StringType()


def common_schema(
    schemas: Iterable[StructType], overrides: Iterable[StructField] = ()
) -> StructType:
    """Merge schemas, keeping fields in first-seen order. `overrides` are always included with their declared types."""
    fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, common_type(existing.dataType, field.dataType)
        )
    return StructType(
        list((fields | {field.name.lower(): field for field in overrides}).values())
    )


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Recursively cast a value to `target_type`. Missing fields and unparseable strings become null."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    match source_type, target_type:
        case StructType(), StructType():
            fields = _cast_fields(
                {field.name: value[field.name] for field in source_type},
                source_type,
                target_type,
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda x: cast_value(
                    x, source_type.elementType, target_type.elementType
                ),
            )
        case MapType(), MapType():
            rekeyed = transform_keys(
                value,
                lambda k, _: cast_value(k, source_type.keyType, target_type.keyType),
            )
            return transform_values(
                rekeyed,
                lambda _, v: cast_value(
                    v, source_type.valueType, target_type.valueType
                ),
            )
        case StringType(), VariantType():
            return parse_object_variant(value)
        case _, TimestampType():
            return parse_timestamp(value, source_type.simpleString())
    if not isinstance(source_type, COMPLEX_TYPES):
        return value.try_cast(target_type)
    return (
        to_variant_object(value)
        if target_type == VariantType()
        else to_json(value).try_cast(target_type)
    )


def parse_object_variant(text: Column) -> Column:
    """Parse a JSON object into a variant. Other text and objects with duplicate keys become string variants."""
    return coalesce(
        when(ltrim(text).startswith("{"), try_parse_json(text)), text.cast("variant")
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls."""
    column_types = dict(df.dtypes)
    if all(
        column_types.get(field.name) == field.dataType.simpleString()
        for field in schema
    ):
        return df.selectExpr(*map(quoted, schema.names))
    return df.select(
        *_cast_fields(
            {name: col(quoted(name)) for name in column_types}, df.schema, schema
        )
    )


def union_widened(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, allowing missing columns and widening conflicting types."""
    schema = common_schema(df.schema for df in dfs)
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))


def _cast_fields(
    values: dict[str, Column], source_schema: StructType, target_schema: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}

    def cast_field(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        return (
            cast_value(values[source.name], source.dataType, field.dataType)
            if source
            else lit(None).cast(field.dataType)
        )

    return [cast_field(field).alias(field.name) for field in target_schema]

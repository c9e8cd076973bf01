"""Casting and type inference for sheet cells.

A cell has a ``kind`` (text, number, date, boolean or error) and a ``text``. A cell whose text does not match its
declared kind is treated as text, as are digits or dates entered in a text cell.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rosterdock.functions.text import NULL_TOKENS, blank_to_null, full_match

MAX_TEXT_LENGTH = 4000

# The types that a column can be inferred as, narrowest first.
INTEGER_TYPE = LongType()
BIG_INTEGER_TYPE = DecimalType(38, 0)
DECIMAL_TYPE = DecimalType(18, 4)
TIMESTAMP_TYPE = TimestampNTZType()
STRING_TYPE = StringType()
STORAGE_TYPES = (
    INTEGER_TYPE,
    BIG_INTEGER_TYPE,
    DECIMAL_TYPE,
    TIMESTAMP_TYPE,
    STRING_TYPE,
)
STORAGE_TYPES_BY_NAME = {
    data_type.simpleString(): data_type for data_type in STORAGE_TYPES
}

_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(STORAGE_TYPES)}


def cell_text(cell: Column, null_tokens: Collection[str] = NULL_TOKENS) -> Column:
    """Return a cell's text, or null if the cell is missing, an error or one of ``null_tokens``."""
    return F.when(
        ~cell["kind"].eqNullSafe("error"), blank_to_null(cell["text"], null_tokens)
    )


def _is_number(kind: Column, text: Column) -> Column:
    return (kind == "number") & full_match(text, r"-?[0-9]+(?:\.[0-9]+)?")


def _is_integer(kind: Column, text: Column) -> Column:
    return (kind == "number") & full_match(text, r"-?[0-9]+(?:\.0+)?")


def cast_cell(kind: Column, text: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it does not fit. Values are never truncated to fit.

    Fractions are rounded to the type's scale, with ties away from zero. Besides ``STORAGE_TYPES``, this supports
    the other primitive types, which manually created tables may use.
    """
    match data_type:
        case StringType():
            return F.when(F.length(text) <= MAX_TEXT_LENGTH, text)
        case IntegralType() | DecimalType(scale=0):
            return F.when(
                _is_integer(kind, text),
                F.substring_index(text, ".", 1).try_cast(data_type),
            )
        case FractionalType():
            return F.when(_is_number(kind, text), text.try_cast(data_type))
        case TimestampNTZType() | TimestampType() | DateType():
            is_well_formed = full_match(text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
            return F.when((kind == "date") & is_well_formed, text.try_cast(data_type))
        case BooleanType():
            return F.when(kind == "boolean", text.try_cast(data_type))
    raise TypeError(f"sheet cells cannot be stored as {data_type.simpleString()}")


def fits_storage_type(
    kind: Column,
    text: Column,
    type_name: Column,
    candidate_types: Iterable[DataType] = STORAGE_TYPES,
) -> Column:
    """Check whether a cell can be cast to the type named by ``type_name``. A null cell fits every type."""
    is_castable = F.when(text.isNull(), True)
    for data_type in candidate_types:
        cast_value = cast_cell(kind, text, data_type)
        is_castable = is_castable.when(
            type_name == data_type.simpleString(), cast_value.isNotNull()
        )
    return is_castable.otherwise(False)


def required_types_mask(kind: Column, text: Column) -> Column:
    """Aggregate a column's non-null cells into a bitmask of the narrowest type that each requires."""
    integer_bit = F.when(
        F.substring_index(text, ".", 1).try_cast(INTEGER_TYPE).isNotNull(),
        _TYPE_BITS[INTEGER_TYPE],
    )
    return F.bit_or(
        F.when(
            _is_integer(kind, text), integer_bit.otherwise(_TYPE_BITS[BIG_INTEGER_TYPE])
        )
        .when(_is_number(kind, text), _TYPE_BITS[DECIMAL_TYPE])
        .when(
            cast_cell(kind, text, TIMESTAMP_TYPE).isNotNull(),
            _TYPE_BITS[TIMESTAMP_TYPE],
        )
        .when(text.isNotNull(), _TYPE_BITS[STRING_TYPE])
    )


def storage_type(types_mask: Column) -> Column:
    """Return the common type's name for a ``required_types_mask``. Numeric types widen; other mixes become string."""
    return (
        F.when(types_mask < _TYPE_BITS[BIG_INTEGER_TYPE], INTEGER_TYPE.simpleString())
        .when(types_mask < _TYPE_BITS[DECIMAL_TYPE], BIG_INTEGER_TYPE.simpleString())
        .when(types_mask < _TYPE_BITS[TIMESTAMP_TYPE], DECIMAL_TYPE.simpleString())
        .when(types_mask == _TYPE_BITS[TIMESTAMP_TYPE], TIMESTAMP_TYPE.simpleString())
        .otherwise(STRING_TYPE.simpleString())
    )


def storage_type_for(data_type: DataType) -> DataType:
    """Map a Spark type to its storage type. Booleans and other unmapped types fall back to string."""
    match data_type:
        case IntegralType():
            return INTEGER_TYPE
        case DecimalType(scale=0):
            return BIG_INTEGER_TYPE
        case FractionalType():
            return DECIMAL_TYPE
        case TimestampNTZType() | TimestampType() | DateType():
            return TIMESTAMP_TYPE
    return STRING_TYPE

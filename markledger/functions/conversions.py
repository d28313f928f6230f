"""Strict conversion of staged strings to their declared types.

Spark's casts are lenient: they parse ``7e1`` as a number and ``2025`` as a date. These conversions accept
a single format, return null for anything else and never raise on malformed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from markledger.spec import Field

# Accepted formats. ``\z`` is used because ``$`` also matches before a trailing newline.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]*\.)?[0-9]+ *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TRUE_VALUES = ("1", "true")
FALSE_VALUES = ("0", "false")

UNROUNDED_TYPE = DecimalType(18, 14)


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a plain decimal with any number of digits, rounding half-up to ``data_type``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def to_unrounded_decimal(text: Column) -> Column:
    """Parse a score without rounding, for comparison with a pass mark.

    Beyond the 13th decimal place, only the first non-zero digit is kept. Unlike rounding, this never
    moves a value onto the pass mark: 49.999... stays below 50 however many nines follow.
    """
    shortened = F.regexp_replace(
        text, rf"(\.[0-9]{{{UNROUNDED_TYPE.scale - 1}}})0*([1-9]?)[0-9]*", "$1$2"
    )
    return to_decimal(
        F.when(F.length(text) > UNROUNDED_TYPE.scale, shortened).otherwise(text),
        UNROUNDED_TYPE,
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format, from year 1 onwards."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_flag(text: Column) -> Column:
    """Parse a boolean from 1/0 or case-insensitive true/false."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def cast_to_field_type(text: Column, field: Field) -> Column:
    """Cast text to the field's type, returning null if invalid. String fields are never truncated or modified."""
    match field.data_type:
        case StringType():
            return text
        case DecimalType():
            return to_decimal(text, field.data_type)
        case IntegralType():
            return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(field.data_type))
        case DateType():
            return to_date(text)
        case BooleanType():
            return to_flag(text)
    raise TypeError(
        f"{field.name}: no conversion from text to {field.data_type.simpleString()}"
    )


def is_invalid_value(text: Column, converted: Column, field: Field) -> Column:
    """Check whether text is non-null but invalid for the field, given its ``cast_to_field_type`` result."""
    is_valid = (
        converted.isNotNull()
        if field.max_length is None
        else F.length(text) <= field.max_length
    )
    return text.isNotNull() & ~is_valid


def type_error_reason(text: Column, field: Field) -> Column:
    """Return the reason code for text that is invalid for the field, or null if the text is valid or null."""
    match field.data_type:
        case StringType():
            reason = F.lit("too_long")
        case DateType():
            reason = F.lit("not_a_date")
        case BooleanType():
            reason = F.lit("not_a_flag")
        case numeric_type:
            pattern = (
                DECIMAL_PATTERN
                if isinstance(numeric_type, DecimalType)
                else INTEGER_PATTERN
            )
            reason = F.when(text.rlike(pattern), "out_of_range").otherwise(
                "not_a_number"
            )
    return F.when(
        is_invalid_value(text, cast_to_field_type(text, field), field), reason
    )

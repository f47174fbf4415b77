"""Strict parsers for the numbers and dates that the portal exports as strings.

Each parser returns null for invalid input. A plain cast is too permissive: it accepts ``NaN`` and
``1e3`` as decimals, ``2025`` as a date and control characters as padding.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, replace, when

_INTEGER_CHARACTERS = string.digits + "+-" + string.whitespace
_DECIMAL_PATTERN = r"\A\s*+[+-]?\d++(?:[.,]\d++)?\s*+\z"
_DOTTED_DATE_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer: ``07``, `` 7 `` and ``+7`` are 7; ``7.0`` and empty text are null."""
    # Validating characters with a trim costs about a third as much as a regex. The cast then
    # validates their order.
    has_valid_chars = btrim(text, lit(_INTEGER_CHARACTERS)) == ""
    return when(has_valid_chars, text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with a decimal comma or point: ``1,5`` is 1.5, never 15."""
    return when(
        text.rlike(_DECIMAL_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``dd.mm.yyyy`` or ``yyyy-mm-dd``."""
    iso_text = regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return when(iso_text.rlike(_ISO_DATE_PATTERN), iso_text.try_cast("date"))


def is_unparseable(text: Column, parsed_value: Column) -> Column:
    """Check whether a non-null string failed to parse."""
    return text.isNotNull() & parsed_value.isNull()

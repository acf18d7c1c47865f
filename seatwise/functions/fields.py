"""Column expressions for raw CSV lines and typed values.

Feeds are headerless CSV: fields split at commas; a field in double quotes
may hold commas and ``""`` inside it stands for one quote; nothing is
trimmed.  Lines are ragged (the catalog feed carries any number of
prerequisite fields), so ``spark.read.csv`` -- which fixes the width from
the first line -- cannot be used.  Instead each line is tokenised with one
regular expression and every token is unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: a quoted part (with doubled quotes and any
# text up to the next comma) or a plain run of non-comma characters.  A quote
# that is never closed runs to the end of the line.  Possessive repeats keep
# the matcher's stack flat, so a field may have any length.
_FIELD_TOKEN = r'(?s),("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED_HEAD = r'(?s)^"((?:[^"]++|"")*+)'
_QUOTED_TAIL = r'(?s)^"(?:[^"]++|"")*+"(.*)$'

# An integer: optional sign and ASCII digits, surrounding spaces allowed.
_INT_TEXT = r"^ *[+-]?[0-9]+ *$"
# A decimal number: optional sign, digits, optional point and fraction digits.
_DECIMAL_TEXT = r"^ *([+-]?)([0-9]+)(?:\.([0-9]+))? *$"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _unquote(field: Column) -> Column:
    quoted = field.rlike(_QUOTED_HEAD)
    inner = F.replace(F.regexp_extract(field, _QUOTED_HEAD, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_TAIL, 1)
    return F.when(quoted, F.concat(inner, tail)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields (array of strings, empties kept).

    Lines without a quote are cut at their commas, which is many times faster.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_TOKEN), 1)
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(F.split(line, ",", -1))


def field_count(line: Column, fields: Column) -> Column:
    """Number of fields of a line; an empty line has none."""
    return F.when(line == "", F.lit(0)).otherwise(F.size(fields))


def field(fields: Column, position: int) -> Column:
    """1-based field, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def parse_int_text(text: Column) -> Column:
    """INT from text made of an optional sign and ASCII digits (spaces around allowed)."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("int"))


def is_null_word(text: Column) -> Column:
    return F.lower(text) == "null"


def round_decimal_text(text: Column) -> Column:
    """Round a decimal text half away from zero to an INT; null when not a
    decimal number or outside the INT range.

    The rounding works on the digits themselves: the magnitude goes up by one
    exactly when the first fraction digit is 5 or more.  This avoids any
    intermediate binary or limited-scale decimal value.
    """
    sign = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    whole = F.regexp_extract(text, _DECIMAL_TEXT, 2)
    frac = F.regexp_extract(text, _DECIMAL_TEXT, 3)
    carry = F.when(F.substring(frac, 1, 1) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    magnitude = whole.try_cast("decimal(38,0)") + carry
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    in_range = (signed >= F.lit(INT_MIN)) & (signed <= F.lit(INT_MAX))
    return F.when(text.rlike(_DECIMAL_TEXT) & in_range, signed.cast("int"))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(_DECIMAL_TEXT)


def cut_trailing_spaces(value: Column, limit: int) -> Column:
    """Store a value in a column of ``limit`` characters: trailing spaces
    beyond the limit are cut; any other excess is kept (and then refused)."""
    head = F.substring(value, 1, limit)
    rest = F.substring(value, limit + 1, 2 ** 31 - 1)
    return F.when(F.char_length(value) > limit, F.concat(head, F.rtrim(rest))).otherwise(value)


def too_long(value: Column, limit: int) -> Column:
    """True when a value exceeds its limit even after cutting trailing spaces."""
    return (F.char_length(value) > limit) & (F.char_length(cut_trailing_spaces(value, limit)) > limit)


def valid_student_id(student_id: Column) -> Column:
    from seatwise.schemas import STUDENT_ID_PATTERN
    return F.coalesce(student_id.rlike(STUDENT_ID_PATTERN), F.lit(False))

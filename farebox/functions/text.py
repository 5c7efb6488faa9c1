"""Strict and lenient conversion of text fields.

Raw CSV lines and JSON messages carry numbers as text. Strict rules decide whether a
line loads at all; lenient rules turn what can be read into values and the rest into
NULL. Every rule is a regular expression plus a safe cast, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits only: '1.0' and 'x' are not integers.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits and at most one decimal point: '12.5.0' is not a decimal.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Second-precision timestamp text.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

KIND_INTEGER = "int"
KIND_DECIMAL = "double"
KIND_TIME = "timestamp"
KIND_TEXT = "string"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(text: Column | str) -> Column:
    """Empty text is a missing value."""
    c = _col(text)
    return F.when(c != F.lit(""), c)


def int_strict(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def double_strict(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def time_strict(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN)))


def parse_strict(text: Column | str, kind: str) -> Column:
    """Value of a non-empty field under the strict rule for ``kind``; NULL if it fails."""
    if kind == KIND_INTEGER:
        return int_strict(text)
    if kind == KIND_DECIMAL:
        return double_strict(text)
    if kind == KIND_TIME:
        return time_strict(text)
    return _col(text)


def int_lenient(text: Column | str) -> Column:
    """Integer from integer text or decimal text without a fraction ('1.0' gives 1).

    '1.5', 'nan', '' and any other text give NULL. The text before the point is what is read,
    so a fraction of any length is neither rounded nor lost.
    """
    c = F.trim(_col(text))
    return F.when(c.rlike(DECIMAL_TEXT) & ~c.rlike(r"\..*[1-9]"), whole_part(c).try_cast("int"))


def whole_part(number: Column) -> Column:
    """The sign and the digits before the point of plain decimal text, as text."""
    return F.concat(F.regexp_extract(number, r"^[+-]?", 0), F.lit("0"),
                    F.regexp_extract(number, r"^[+-]?([0-9]*)", 1))


def double_lenient(text: Column | str) -> Column:
    """Double from plain decimal text; 'nan', '' and malformed text give NULL."""
    c = F.trim(_col(text))
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def epoch_millis_lenient(text: Column | str) -> Column:
    """Epoch milliseconds from number text, fraction truncated; NULL if unreadable."""
    c = F.trim(_col(text))
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return (F.when(c.rlike(DECIMAL_TEXT), whole_part(c).try_cast("bigint"))
            .when(c.rlike(number), c.try_cast("decimal(38,18)").try_cast("bigint")))

"""Decoders for coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor names by vendor id; any other id has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_codes(code: Column | str, mapping: dict) -> Column:
    """CASE chain over a small fixed mapping; unmapped codes give NULL."""
    c = _col(code)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(
            c == F.lit(key), F.lit(value))
    return out if out is not None else F.lit(None)


def vendor_name(vendor_id: Column | str) -> Column:
    return decode_codes(vendor_id, VENDOR_NAMES)


def hex_digits(digits: Column) -> Column:
    """Decimal text of any length in lower-case hexadecimal, without leading zeros.

    Eight decimal digits at a time are added to a list of numbers of seven hexadecimal digits each,
    the lowest first.
    """
    step = F.lit(10 ** 8)

    def add(limbs: Column, part: Column) -> Column:
        grown = F.aggregate(
            limbs, F.struct(part.alias("over"), F.array().cast("array<bigint>").alias("limbs")),
            lambda so_far, n: F.struct(
                F.shiftright(n * step + so_far["over"], 28).alias("over"),
                F.concat(so_far["limbs"], F.array((n * step + so_far["over"]) % (1 << 28)))
                .alias("limbs")))
        return F.when(grown["over"] > 0, F.concat(grown["limbs"], F.array(grown["over"]))
                      ).otherwise(grown["limbs"])

    limbs = F.aggregate(eights(digits), F.array().cast("array<bigint>"), add)
    return F.ltrim(F.array_join(F.transform(F.reverse(limbs), lambda n: F.format_string("%07x", n)),
                                ""), F.lit("0"))


def eights(digits: Column) -> Column:
    """Decimal text as numbers of eight digits each, the highest first."""
    count = F.ceil(F.length(digits) / 8).cast("int")
    padded = F.lpad(digits, count * 8, F.lit("0"))
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda n: F.substring(padded, n * 8 + 1, F.lit(8)).cast("bigint"))


def base_code(base_num: Column | str) -> Column:
    """Short code of a dispatching base number.

    Drop the first character, trim, read a decimal integer n of any length; prefix 's/' when 7
    divides n, else 'a/' when 3 does, else 'e/'; then n in lower-case hex with at least three
    digits, never cut. NULL when the rest is not an integer.
    """
    rest = F.btrim(F.substring(_col(base_num), 2, 1 << 30), F.lit(" \t\n\x0b\f\r"))
    n = F.when(rest.rlike(r"^[0-9]+$"), rest)
    rest_of = F.aggregate(eights(n), F.lit(0).cast("bigint"),
                          lambda so_far, part: (so_far * 10 ** 8 + part) % 21)
    prefix = (F.when(rest_of % 7 == 0, F.lit("s/"))
              .when(rest_of % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    code = hex_digits(n)
    return F.when(n.isNotNull(), F.concat(prefix, F.lpad(code, F.greatest(F.length(code), F.lit(3)),
                                                         F.lit("0"))))


def upper_label(text: Column | str) -> Column:
    return F.upper(_col(text))

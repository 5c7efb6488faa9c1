"""Row fingerprints and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.time import SECOND_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Stable text of a value: timestamps to the second, everything else as cast."""
    col = _col(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, SECOND_PATTERN)
    if data_type is None or isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def row_fingerprint(cols: list[Column], binary: bool = False, separator: str = "") -> Column:
    """MD5 of the concatenated text of ``cols``, NULL as empty.

    Hex text by default, the 16-byte digest with ``binary``. With no separator (the
    default) adjacent fields can run together, so (1, 23) and (12, 3) print alike;
    pass a separator to tell them apart.
    """
    text = F.concat_ws(separator, *[F.coalesce(c, F.lit("")) for c in cols])
    digest = F.md5(text)
    return F.unhex(digest) if binary else digest


def fingerprint_columns(df, names: list[str], binary: bool = False, separator: str = "") -> Column:
    """Fingerprint of named columns of ``df``, rendering each by its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return row_fingerprint([as_text(n, types[n]) for n in names], binary=binary,
                           separator=separator)


NULL_MARKER = "_null_"


def surrogate_key(cols: list[Column]) -> Column:
    """Hex MD5 of the columns' text joined by '-', with a marker for NULL."""
    return F.md5(F.concat_ws("-", *[F.coalesce(c, F.lit(NULL_MARKER)) for c in cols]))

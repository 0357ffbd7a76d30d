"""Text limits and strict number parsing as JVM-side column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.schemas import STRING_LIMIT_BYTES


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def exceeds_bytes(col, max_bytes: int = STRING_LIMIT_BYTES) -> Column:
    """True where the UTF-8 encoding of a string is longer than ``max_bytes``."""
    return F.octet_length(_c(col)) > max_bytes


def truncate_utf8(col, max_bytes: int = STRING_LIMIT_BYTES) -> Column:
    """Cut a string to its longest prefix of at most ``max_bytes`` UTF-8 bytes
    that ends on a character boundary.

    A UTF-8 character is at most 4 bytes, so one of the byte prefixes of
    length ``max_bytes`` down to ``max_bytes - 3`` ends on a boundary; the
    longest one that is valid UTF-8 is the answer.  Shorter strings and nulls
    pass through unchanged.
    """
    c = _c(col)
    raw = c.cast("binary")
    prefixes = [F.substring(raw, 1, max_bytes - k).cast("string") for k in range(4)]
    cut = F.when(F.is_valid_utf8(prefixes[0]), prefixes[0])
    for p in prefixes[1:]:
        cut = cut.when(F.is_valid_utf8(p), p)
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(cut)


_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_int(col, type_name: str = "int") -> Column:
    """Read a string as an integer: white space around it is ignored; blank,
    non-numeric or out-of-range text gives null."""
    digits = F.regexp_extract(_c(col), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast(type_name))

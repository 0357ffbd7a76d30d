"""Fingerprints of whole texts by winnowing, in Spark's own functions.

Every run of ``RUN`` words is hashed, and of each ``WINDOW`` successive hashes the
least is kept, the last one of equals.  Texts that share any ``RUN + WINDOW - 1``
words in a row therefore share a mark, wherever it stands; its position tells
where.  On average two of ``WINDOW + 1`` hashes are kept.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 4  # words hashed together
WINDOW = 8  # hashes of which one is kept
WHITE_SPACE = " \t\n\x0b\f\r"
# Characters of scripts that put no space between words, from Thai to Chinese; each counts as a word.
_ALONE = "[฀-໿က-႟぀-ヿ㐀-鿿]"
_LOW = 0xFFFFFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _windows(values: Column, size: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of each ``size`` successive elements and the place of the first; of all elements if there are fewer."""
    places = F.greatest(F.size(values) - (size - 1), F.least(F.size(values), F.lit(1)))
    return F.transform(F.slice(values, F.lit(1), places),
                       lambda first, place: combine(place, first, *(F.get(values, place + k) for k in range(1, size))))


def marks(text: Column) -> Column:
    """The fingerprint of a text: an array of longs, each a hash above 32 bits of position, in the order of the text.

    A text with fewer than ``RUN`` words has one mark, made of all of them.  A
    text without words, and a null one, has none.  While it works this takes
    about 30 times the memory of the text."""
    text = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    spaced = F.when(text.rlike(_ALONE), F.trim(F.regexp_replace(text, f"({_ALONE})", " $1 "))).otherwise(text)
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(spaced, r"\s+"))

    # The position counts backwards, so that the least of equal hashes is the last one.
    def placed(place: Column, *run: Column) -> Column:
        return F.shiftleft(F.xxhash64(*run).bitwiseAND(F.lit(_LOW >> 1)), 32) + (F.lit(_LOW) - place)

    hashed = _let(words, lambda w: _windows(w, RUN, placed))
    return F.array_distinct(_let(hashed, lambda h: _windows(h, WINDOW, lambda place, *window: F.least(*window))))


def hashes(marks: Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.transform(marks, lambda m: F.shiftright(m, 32).cast("int"))


def likeness_of_hashes(one: Column, other: Column) -> Column:
    """The share of hashes that two fingerprints have in common, 0 to 1; 1 for two without any."""
    def ratio(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
            F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))

    return _let(F.struct(one.alias("a"), other.alias("b")), ratio)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are."""
    return likeness_of_hashes(hashes(one), hashes(other))


def written(marks: Column) -> Column:
    """A fingerprint as a string of ``position:hash``, positions counted in words from 0 and hashes in hexadecimal digits."""
    return F.array_join(F.transform(marks, lambda m: F.concat(
        (F.lit(_LOW) - m.bitwiseAND(F.lit(_LOW))).cast("string"), F.lit(":"), F.lower(F.hex(F.shiftright(m, 32))))), " ")

"""Document fingerprints by winnowing.

The hashes of every run of ``k`` words are taken in order, and of each ``window`` consecutive
hashes the least is kept, the rightmost of equal ones. Two texts that share ``k + window - 1``
consecutive words therefore always share a kept hash. Kept hashes come with their positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
K, WINDOW = 4, 12
POSITION = (1 << 31) - 1  # the low bits of a packed value: the greater the position, the less the value


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all uses inside ``use``, also inside its lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def winnow(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of (hash, position), in order of position.

    Texts with fewer than ``k`` words have one hash, that of all their words; a missing text counts
    as empty. Equal texts have equal fingerprints.
    """
    def grams(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))), lambda i: F.shiftleft(
            F.xxhash64(*(F.get(words, i + j) for j in range(k))).bitwiseAND(0xFFFFFFFF), 31) + (POSITION - i))

    def minima(packed: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(packed) - window + 1, F.lit(1))),
                                            lambda i: F.array_min(F.slice(packed, i, window))))

    packed = _with(_with(F.split(F.coalesce(text, F.lit("")), SPACES), grams), minima)
    return F.transform(packed, lambda v: F.struct(F.shiftrightunsigned(v, 31).alias("hash"),
                                                  (POSITION - v.bitwiseAND(POSITION)).cast("int").alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common, from 0 to 1."""
    return F.size(F.array_intersect(a["hash"], b["hash"])) / F.size(F.array_union(a["hash"], b["hash"]))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's hashes in order, as text."""
    return F.array_join(F.transform(fingerprint["hash"], lambda h: F.hex(h)), " ")

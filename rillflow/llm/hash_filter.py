"""A set of 64-bit hashes as a bit map of fixed size, built by Spark and read inside tasks.

The map may answer yes for a hash that was never added, but never no for one
that was.  Its size doesn't depend on the number of hashes, so it can be
broadcast whatever the corpus; a fuller map only lets more rows through to the
exact step that must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.workers import ship_by_value

ship_by_value(__name__)

FILTER_BITS = 1 << 27
_PAGE_BITS = 32768


class HashFilter:
    """Bits set for the hashes of one DataFrame column."""

    def __init__(self, pages: dict[int, bytes]):
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for page, bits in pages.items():
            start = page * _PAGE_BITS // 8
            self.bits[start:start + _PAGE_BITS // 8] = np.frombuffer(bits, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(FILTER_BITS - 1)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def hash_filter(rows: DataFrame, column: str) -> HashFilter:
    """The filter of all values of a column of hashes."""
    place = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    pages = rows.select((place / _PAGE_BITS).cast("int").alias("page"), (place % _PAGE_BITS).alias("bit")).groupBy(
        "page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return HashFilter({r["page"]: bytes(r["bits"]) for r in pages.toLocalIterator()})

"""A filter of fixed size over 64-bit hashes, for sending a table of any length to all tasks."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It never grows; beyond some ten million hashes it only lets more others through.
FILTER_BITS = 1 << 26


def shared_filter(hashes: DataFrame) -> Broadcast:
    """A broadcast bitmap with two bits for each value of the table's one column."""
    value = F.col(hashes.columns[0])
    halves = hashes.select(F.explode(F.array(value, F.shiftrightunsigned(value, 32))).alias("half"))
    bits = halves.select(F.col("half").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").cast("int") % 32)).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return hashes.sparkSession.sparkContext.broadcast(table)


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes that may be in the filter: all that are, and few others."""

    def known(bit: np.ndarray) -> np.ndarray:
        bit = bit & np.uint64(FILTER_BITS - 1)
        return (table[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1

    hit = np.flatnonzero(known(hashes))
    return hit[known(hashes[hit] >> np.uint64(32))]

"""A fixed-size summary of a set of numbers, small enough to broadcast for any set.

A task that holds much data per row asks it which rows can matter, before anything is
shuffled.  It never misses a member.  Others pass with the probability that their bit
is taken, so a huge set lets most rows through: that costs time, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from . import text_arrays as ta

BITS = 1 << 26  # 8 MB


def _place(numbers: np.ndarray) -> np.ndarray:
    return (ta.mix(numbers.view(np.uint64)) & np.uint64(BITS - 1)).astype(np.int64)


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = _place(batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], ["word", "bit"])


class BitFilter:
    def __init__(self, words: Broadcast):
        self._words = words

    @classmethod
    def of(cls, numbers: DataFrame) -> BitFilter:
        """The filter of a single long column; at most one number per 64 bits reaches the driver."""
        words = numbers.mapInArrow(_bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        out = np.zeros(BITS // 64, np.int64)
        out[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(numbers.sparkSession.sparkContext.broadcast(out))

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        """Whether each number may be in the set."""
        place = _place(numbers)
        return (self._words.value[place >> 6] >> (place & 63)) & 1 == 1

    def release(self) -> None:
        """Free the executors' copies once what was filtered is written; a later use sends them again."""
        self._words.unpersist()

    def column(self, number: Column | str) -> Column:
        """The same of a long column without nulls."""
        return F.arrow_udf(lambda numbers: pa.array(self(numbers.to_numpy())), BooleanType())(number)

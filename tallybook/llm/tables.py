"""Intermediate tables and id filters that several operators use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.session import shared_dir

# Size of the filter below: one megabyte, whatever the number of ids.
SLOTS = 1 << 23


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so later
    steps neither compute it again nor lose it with an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_slot(id_col: str) -> Column:
    """The slot of an id in the array that ``id_bits`` makes."""
    return F.pmod(F.xxhash64(id_col), F.lit(SLOTS))


def id_bits(ids: DataFrame) -> np.ndarray:
    """A fixed-size array that is true at the slots of all ids in the column ``id``.

    It holds no ids, so it can be sent to every task to skip most rows of other ids
    before a join; a few of those pass, none of the ids is lost.
    """
    slot = id_slot("id") + 1
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("map"))
    bits = np.zeros(SLOTS, bool)
    for row in maps.collect():
        part = np.unpackbits(np.frombuffer(row["map"], np.uint8), bitorder="little")
        begin = (row["bucket"] - 1) * len(part)
        bits[begin:begin + len(part)] = part
    return bits

"""Shards of nearly equal size in which copies of a text stay together.

Texts are put into groups by their hash, so all copies of a text are in one group, and the
groups are kept in order.  The smallest capacity with which the ordered groups fit into the
shards is found by binary search; the cuts then come as close to equal sizes as that
capacity allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallybook.llm.tables import cut

# Groups of texts; their sizes are the only thing that reaches the driver.
GROUPS = 1 << 16

# Parts of a shard that are numbered side by side.
PARTS = 1 << 10


def contiguous_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """Begins of the shards 1, 2, ... in a list of group sizes, so that the largest shard is
    as small as possible without splitting or moving a group."""
    total = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(n_shards):
            at = bisect_right(total, total[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([*sizes, -(-total[-1] // n_shards)]), total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    # The first place at which each later shard may begin for the rest to fit.
    earliest = [len(sizes)]
    for _ in range(n_shards - 1):
        earliest.append(bisect_left(total, total[earliest[-1]] - low))
    cuts, at = [], 0
    for left, first in zip(range(n_shards, 1, -1), reversed(earliest[1:])):
        goal = total[at] + (total[-1] - total[at]) / left
        near = bisect_left(total, goal)
        if near > at and goal - total[near - 1] < total[min(near, len(sizes))] - goal:
            near -= 1
        last = bisect_right(total, total[at] + low) - 1
        at = max(first, min(near, last))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard from 0 to ``n_shards`` - 1 for every document, and its place there:
    ``(id_col, size, text_crc32, shard, slot)``.

    ``size`` is the UTF-8 length of the text plus 1 and is what the shards share evenly; a null
    text counts as empty.  Equal texts come into the same shard, so one with a very common text
    may be larger than the others.  ``slot`` counts from 0 without gaps.  An empty table gives
    no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(
        id_col, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()
    cuts = contiguous_cuts([g["size"] for g in groups], n_shards)
    # A shard begins at the first group after each cut; empty shards at the end have none.
    begins = [groups[at]["group"] if at < len(groups) else GROUPS for at in cuts]
    shard = sum(((F.col("group") >= begin).cast("int") for begin in begins), F.lit(0))
    rows = rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64(id_col), F.lit(PARTS))})
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_col))
    return (rows.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))

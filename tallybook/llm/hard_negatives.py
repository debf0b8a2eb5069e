"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor the rows of its own label with the highest scores are its positives.  The
hard negatives of a positive are the rows of other labels that score almost as high, but not
higher.

Vectors are dealt into blocks, anchors into batches, and every batch meets every block in a
task of its own.  There the components of the block lie in one sorted list per dimension.  An
anchor reads all lists from the end that its sign in the dimension favours, some places
deeper in each round, and scores the rows that turn up.  No row further down can score more
than the anchor would with the values just read.  Once this threshold is below what every
search still needs, the anchor is done with the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.tables import cut

# Components are scored as whole multiples of 1 / SCALE.
SCALE = 256

# Rows that meet in one task: vectors of a block and anchors of a batch.
BLOCK_ROWS = 1 << 13
BATCH_ROWS = 1 << 14

# Places of each sorted list that the first round reads, and how much deeper the next ones go.
FIRST_DEPTH, DEEPER = 16, 8

LOWEST, HIGHEST = -(1 << 62), 1 << 62


class SortedBlock:
    """Integer vectors with one list for each dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.lists = np.take_along_axis(vectors.T, self.order, 1)
        self.vectors = vectors
        self.largest = int(np.abs(vectors).max(initial=0))
        self.exact = vectors.astype(float)

    def accesses(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows not seen before, their scores, and the most that any later row can score."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        # Floating point is faster, and exact as long as all sums stay below 2 ** 53.
        small = self.largest * int(np.abs(anchor).sum()) < 1 << 53
        vectors, anchor = (self.exact, anchor.astype(float)) if small else (self.vectors, anchor)
        seen, scored = np.zeros(n, bool), np.zeros(n, bool)
        begin, end = 0, min(FIRST_DEPTH, n)
        while begin < n:
            if end == n or not len(up) + len(down):
                seen[:], end = True, n
            else:
                seen[self.order[up, n - end:n - begin]] = True
                seen[self.order[down, begin:end]] = True
            new = np.flatnonzero(seen & ~scored)
            scored[new] = True
            bound = (anchor[up] * self.lists[up, n - end]).sum() + (anchor[down] * self.lists[down, end - 1]).sum()
            yield new, (vectors[new] @ anchor).astype(np.int64), LOWEST if end == n else int(bound)
            begin, end = end, min(end * DEEPER, n)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` rows in each range of scores, from ``low`` to ``high``.

        Only rows marked in ``wanted`` count.  Higher scores come first, then smaller ids.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(low)
        needed = low.copy()
        for rows, scores, bound in self.accesses(anchor):
            useful = wanted[rows] & (scores >= needed.min()) & (scores <= high.max())
            ids, scores = self.ids[rows[useful]], scores[useful]
            for i in range(len(low)):
                inside = (scores >= needed[i]) & (scores <= high[i])
                if inside.any():
                    found[i] = first_rows(np.concatenate([found[i][0], ids[inside]]),
                                          np.concatenate([found[i][1], scores[inside]]), k)
                    if len(found[i][1]) == k:
                        needed[i] = found[i][1][-1]
            if (bound < needed).all():
                break
        return found


def first_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores, ties by smaller ids, in this order."""
    if len(ids) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _meet(anchors: DataFrame, rows: DataFrame, n: int, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, range, other_id, score)``: for every anchor and each of its ranges of scores
    the first ``k`` rows of its own label, or of all others.

    ``anchors`` has the columns of ``rows`` and the arrays ``low`` and ``high``.
    """
    blocks, batches = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_anchors // BATCH_ROWS))
    every_block, every_batch = (F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (blocks, batches))
    nothing = F.lit(None).cast("array<long>")
    both = anchors.select("id", "label", "vector", "low", "high", every_block.alias("block"),
                          F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch")).unionByName(
        rows.select("id", "label", "vector", nothing.alias("low"), nothing.alias("high"),
                    F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every_batch.alias("batch")))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asked = table.column("low").is_valid()
        anchors, rows = table.filter(asked), table.filter(pc.invert(asked))
        found = {"anchor_id": [], "range": [], "other_id": [], "score": []}
        if anchors.num_rows and rows.num_rows:
            width = max(pc.max(pc.list_value_length(table.column("vector"))).as_py(), 1)
            ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
            block = SortedBlock(ids, _matrix(rows.column("vector"), width))
            vectors = _matrix(anchors.column("vector"), width)
            for i, (anchor, label, low, high) in enumerate(zip(*(
                    anchors.column(c).to_pylist() for c in ("id", "label", "low", "high")))):
                wanted = (labels == label) & (ids != anchor) if same_label else labels != label
                best = block.best(vectors[i], wanted, np.array(low), np.array(high), k)
                for place, (others, scores) in enumerate(best):
                    found["anchor_id"].append(np.full(len(others), anchor))
                    found["range"].append(np.full(len(others), place))
                    found["other_id"].append(others)
                    found["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.int64))
                         for name, parts in found.items()})

    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "other_id")
    return (both.repartition(min(blocks * batches, 1 << 16), "block", "batch").groupBy("block", "batch")
            .applyInArrow(search, "anchor_id long, range long, other_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width`` columns; shorter ones end with zeros."""
    lists = column.combine_chunks()
    size = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` tells which rows are anchors.  A score is the inner product of two vectors
    whose components are rounded down to multiples of 1/256, counted in units of 1/65536; it
    must fit 62 bits.  An anchor's positives are the ``n_positives`` other rows of its label
    with the highest scores, its negatives for each of them the ``n_negatives`` best rows of
    other labels that score at least ``least_percent`` % of the positive and at most as much.
    Ties go to the smaller id.  Where there are fewer such rows, all are returned; an anchor
    without any has no row in the result.

    Rows without an id, label or vector, or with a null or non-finite component take no part.
    An exact repetition of a row counts once.  The shorter of two vectors counts as ending
    with zeros.  Other columns are not looked at.
    """
    component = F.col(vector_col)
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(component, lambda x: F.abs(x) < float("inf"))  # false for NaN, too
    rows = cut(vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
               .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).distinct())
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    anchors = rows.filter("anchor").drop("anchor")

    anything = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    positives = cut(_meet(anything, rows, n, n_anchors, n_positives, same_label=True)
                    .select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("other_id").alias("positive_id"),
                            F.col("score").alias("positive_score")))

    ranges = (positives.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.array_sort(F.collect_list(F.struct("range", "positive_score"))).alias("found"))
              .select("id", F.col("found.positive_score").alias("high")))
    least = F.expr(f"transform(high, s -> (s * {least_percent} + pmod(-s * {least_percent}, 100)) div 100)")  # rounded up
    near = anchors.join(ranges, "id").withColumn("low", least)
    return (_meet(near, rows, n, n_anchors, n_negatives, same_label=False).join(positives, ["anchor_id", "range"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))

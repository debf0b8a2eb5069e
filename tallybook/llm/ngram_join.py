"""Similarity join of documents on word n-grams (Jaccard), as near-duplicate groups.

The join is a product of the sparse document-by-n-gram incidence matrix with its own
transpose, computed in blocks of n-grams:

1. Each document's set of n-gram hashes is ordered, n-grams that many documents share
   last.  Two sets that are similar enough must share an n-gram in the first few of
   this order, so only those enter the product.
2. Documents with equal sets are one row of the matrix.
3. Columns of n-grams that only one set has are dropped; most are.
4. A first product pairs each column's documents with the smallest id in it, which joins
   most copies into components in a number of steps that is linear in the entries.
5. A second product pairs documents of different components.  The place of a common n-gram
   in the order of a set bounds what it shares with another one, and so the other's size:
   documents that share a template but differ early on are never paired.

Pairs must share enough of the n-grams that entered the products before they are checked on
their whole sets.

So no link between different texts is lost, and within a large group of near copies the
pairs are not spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.arrays import (LOWER_ASCII, byte_set, find_words, hash_runs, hash_words, mix,
                                  pieces, text_bytes)
from tallybook.llm.components import connected_components
from tallybook.llm.tables import cut, id_bits, id_slot
from tallybook.session import job_dir

# Words are runs of bytes other than the space and the control characters 9 to 13.
NOT_SPACE = ~byte_set((32, 32), (9, 13))

# At most this many of the most widespread n-grams are ranked by their frequency; it
# bounds what is sent to the tasks (16 bytes each) and does not change any result.
RANKED_NGRAMS = 200_000


# Pairs of a column that are looked at together.
PAIRS_AT_ONCE = 1_000_000


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, one text after the other,
    and their numbers.  A text of fewer words has its whole sequence as the only one."""
    data, offsets = text_bytes(texts)
    data = LOWER_ASCII[data]
    words = find_words(data, offsets, NOT_SPACE)
    hashes = hash_words(data, words)
    runs = hash_runs(hashes, size)
    sets = []
    for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - begin >= size:
            sets.append(np.unique(runs[begin:end - size + 1]))
        else:
            sets.append(hash_runs(hashes[begin:end], end - begin) if end > begin else runs[:0])
    count = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else runs[:0], count


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest elements that a set of size ``n`` shares with any set similar to it."""
    return -(-n * percent // 100)


def _widespread(docs: DataFrame, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread n-grams over all documents, sorted, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            ngram, n = np.unique(ngram_sets(piece.column(text_col), size)[0], return_counts=True)
            often = n > 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(ngram[often].view(np.int64)), pa.array(n[often])], names=["ngram", "n"])

    counts = (docs.select(text_col).mapInArrow(count, "ngram long, n long")
              .groupBy("ngram").agg(F.sum("n").alias("n")))
    counts = cut(counts)
    # The lowest count from which on the n-grams stay within the bound.
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    fits = np.cumsum([row["count"] for row in steps]) <= RANKED_NGRAMS
    least = min([row["step"] for row, ok in zip(steps, fits) if ok], default=2**31)
    kept = counts.filter(step >= least).toPandas()
    ngram = kept["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ngram)
    return ngram[order], kept["n"].to_numpy(np.int64)[order]


def _prefixes(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per document: set size, two hashes of the set, and the n-grams that enter the product."""
    ranked, frequency = _widespread(docs, text_col, size)
    shipped = docs.sparkSession.sparkContext.broadcast((ranked, frequency))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, frequency = shipped.value
        for piece in pieces(batches, text_col):
            flat, count = ngram_sets(piece.column(text_col), size)
            row = np.repeat(np.arange(len(count)), count)
            common = np.zeros(len(flat), np.int64)
            if len(ranked):
                at = np.minimum(np.searchsorted(ranked, flat), len(ranked) - 1)
                common = np.where(ranked[at] == flat, frequency[at], 0)
            # The hashes are sorted within each text already; a stable sort keeps that.
            order = np.lexsort((common, row)) if common.any() else slice(None)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(count) - count, count)
            length = np.where(count > 0, count - _least_shared(count, percent) + 1, 0)
            kept = flat[order][place < np.repeat(length, count)]
            ends = np.concatenate([[0], np.cumsum(count)])
            total = np.concatenate([[0], np.cumsum(mix(flat), dtype=np.uint64)])
            other = np.concatenate([[0], np.cumsum(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
            yield pa.RecordBatch.from_arrays([
                piece.column(id_col), pa.array(count),
                pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)),
                pa.array((other[ends[1:]] - other[ends[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                         pa.array(kept.view(np.int64))),
            ], names=["id", "n", "hash1", "hash2", "ngrams"])

    return docs.select(id_col, text_col).mapInArrow(
        run, "id long, n long, hash1 long, hash2 long, ngrams array<long>")


def _by_column(entries: DataFrame) -> DataFrame:
    """The entries of each column in one task, one after the other, in order of their ids."""
    return entries.repartition("ngram").sortWithinPartitions("ngram", "id")


def _shared(entries: DataFrame) -> DataFrame:
    """The entries of columns that more than one set has; the others can't link anything.

    ``entries`` has a row ``(ngram, id, spot)`` for each entry of the matrix, where ``spot`` holds the
    set's size and the n-gram's place in its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, twice = None, False  # the row before this batch, and whether its column had another one
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ngram = batch.column("ngram").to_numpy()
            again = np.append(last is not None and last.column("ngram")[0].as_py() == ngram[0], ngram[1:] == ngram[:-1])
            if last is not None and (twice or again[0]):
                yield last
            kept = again[:-1] | again[1:]
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(kept))
            last, twice = batch.slice(batch.num_rows - 1), bool(again[-1])
        if last is not None and twice:
            yield last

    columns = _by_column(entries).mapInArrow(run, "ngram long, id long, spot long")
    return columns.select("ngram", "id", F.shiftright("spot", 32).alias("n"),
                          F.col("spot").bitwiseAND((1 << 32) - 1).alias("pos"))


def _room(n: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Largest size of a set that may be similar to one of size ``n`` if the first n-gram that they
    share is at ``place`` in the order of the latter: all that they share comes from there on."""
    return (n - place) * (100 + percent) // percent - n


def _pairs_in_columns(column: np.ndarray, component: np.ndarray, n: np.ndarray, place: np.ndarray,
                      percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries of one column whose sets are of different components and may be similar.
    Columns are numbered from 0 on.

    In each column the entries are ordered by size, so the possible partners of a set are a range
    of larger ones.  Most sets of a column are often of one component already; among these no pair
    is looked at.
    """
    order = np.lexsort((n, column))
    column, component, n, place = column[order], component[order], n[order], place[order]
    by_group = np.lexsort((component, column))
    begin = np.flatnonzero((np.diff(column[by_group], prepend=-1) != 0) | (np.diff(component[by_group], prepend=-1) != 0))
    size = np.diff(np.append(begin, len(column)))
    largest = np.lexsort((size, column[by_group[begin]]))
    largest = largest[np.diff(column[by_group[begin[largest]]], append=-1) != 0]
    main = component == component[by_group[begin[largest]]][column]

    room = _room(n, place, percent)
    high = np.minimum(room, 100 * n // percent)
    width = int(n.max(initial=0)) + 2
    for small, large in ((np.flatnonzero(~main), np.arange(len(n))), (np.flatnonzero(main), np.flatnonzero(~main))):
        key = column[large] * width + n[large]
        small = small[high[small] >= n[small]]
        first = np.searchsorted(large, small, "right")
        end = np.searchsorted(key, column[small] * width + np.minimum(high[small], width - 2), "right")
        count = np.maximum(end - first, 0)
        total = np.cumsum(count)
        at = 0
        while at < len(small):
            upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            some = count[at:upto]
            x = np.repeat(small[at:upto], some)
            y = large[np.repeat(first[at:upto] - np.cumsum(some) + some, some) + np.arange(some.sum())]
            good = (component[x] != component[y]) & (room[y] >= n[x])
            yield order[x[good]], order[y[good]]
            at = upto


def _product(postings: DataFrame, percent: int, leaders: bool) -> DataFrame:
    """Candidate pairs ``(a, b)`` of one product over the blocks of ``postings``.

    ``postings`` has a row ``(ngram, component, id, n, pos)`` for each entry of the matrix:
    the set's size and the n-gram's place in its order.
    With ``leaders`` a column pairs its smallest id with the others; otherwise it pairs
    ids of different components.
    """

    def count(ngram, component, ids, n, place):
        """Pairs of complete columns, each once."""
        first = np.flatnonzero(np.diff(ngram, prepend=ngram[0] - 1))
        size = np.diff(np.append(first, len(ngram)))
        if leaders:
            x, y = np.repeat(first, size), np.arange(len(ngram))
            good = ((x != y) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
                    & (_room(n[x], place[x], percent) >= n[y]) & (_room(n[y], place[y], percent) >= n[x]))
            found = [(x[good], y[good])]
        else:
            found = _pairs_in_columns(np.repeat(np.arange(len(first)), size), component, n, place, percent)
        known, local = np.unique(ids, return_inverse=True)
        for x, y in found:
            pair = np.unique(np.minimum(local[x], local[y]) * len(known) + np.maximum(local[x], local[y]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[pair // len(known)]), pa.array(known[pair % len(known)])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []  # what has come of the last column, which may go on
        for batch in batches:
            if batch.num_rows == 0:
                continue
            columns = [c.to_numpy() for c in batch.columns]
            if not leaders and rest and rest[0][0][0] == columns[0][-1]:
                rest.append(columns)
                continue
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if leaders:  # all that the rest of it needs is its smallest id
                columns = [np.concatenate(parts) for parts in zip(*rest, columns)]
                yield from count(*columns)
                last = int(np.searchsorted(columns[0], columns[0][-1]))
                rest = [[c[last:last + 1] for c in columns]]
                continue
            whole = [*rest, [c[:last] for c in columns]]
            if rest or last:
                yield from count(*(np.concatenate(parts) for parts in zip(*whole)))
            rest = [[c[last:] for c in columns]]
        if rest and not leaders:
            yield from count(*(np.concatenate(parts) for parts in zip(*rest)))

    return (_by_column(postings.select("ngram", "component", "id", "n", "pos"))
            .mapInArrow(run, "a long, b long").distinct())


def _likely(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that share enough of the n-grams that ``found`` holds of both sets.

    Of the ``overlap`` n-grams that two similar sets share, all but the last few come early in the
    order of either set, so that they are among those that entered the product.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shipped = found.sparkSession.sparkContext.broadcast(id_bits(ids))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shipped.value[batch.column("slot").to_numpy()])).select(["id", "n", "ngrams"])

    some = (found.filter("id is not null").select("id", "n", "ngrams", id_slot("id").alias("slot"))
            .mapInArrow(choose, "id long, n long, ngrams array<long>"))
    both = pairs.join(some.toDF("a", "n", "x"), "a").join(some.toDF("b", "m", "y"), "b")
    overlap = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    last = F.ceil(F.greatest("n", "m") * percent / 100)  # what may come later in one of the sets, and one more
    return both.filter(F.size(F.array_intersect("x", "y")) > overlap - last).select("a", "b").distinct()


def _links(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shipped = docs.sparkSession.sparkContext.broadcast(id_bits(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(shipped.value[batch.column("slot").to_numpy()]))
            for piece in pieces([chosen], text_col):
                flat, n = ngram_sets(piece.column(text_col), size)
                ends = pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(id_col), pa.ListArray.from_arrays(ends, pa.array(flat.view(np.int64)))],
                    names=["id", "ngrams"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                x, y = piece.column("x"), piece.column("y")
                n, m = pc.list_value_length(x).to_numpy(), pc.list_value_length(y).to_numpy()
                pair = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)])
                ngram = np.concatenate([x.flatten().to_numpy(), y.flatten().to_numpy()])
                order = np.lexsort((ngram, pair))
                pair, ngram = pair[order], ngram[order]
                twice = (pair[1:] == pair[:-1]) & (ngram[1:] == ngram[:-1])
                common = np.bincount(pair[1:][twice], minlength=len(n))
                linked = pa.array(100 * common >= percent * (n + m - common))
                yield piece.select(["a", "b"]).filter(linked)

    slots = docs.select(id_col, text_col, id_slot(id_col).alias("slot"))
    # Not stored: both joins read the same shuffle of the sets, which are the largest part of all data here.
    whole = slots.mapInArrow(sets, "id long, ngrams array<long>")
    return (pairs.join(whole.select(F.col("id").alias("a"), F.col("ngrams").alias("x")), "a")
            .join(whole.select(F.col("id").alias("b"), F.col("ngrams").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Near-duplicate groups: ``(id_col, n_ngrams, component)`` for every document.

    Two documents are linked when their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component`` is the smallest id that a
    document reaches over links, itself included.  Letters A to Z count as lower case.
    Texts with fewer words have their whole sequence as the only n-gram.  Null texts,
    empty ones and those without a word have an empty set and no links.  Ids are integers;
    repeated rows give repeated results, and a row without an id is in the group of the
    documents with the same set, if there are any.  Other columns are not looked at.
    """
    found = cut(_prefixes(docs, id_col, text_col, size, percent))
    sets = found.filter("n > 0 and id is not null").groupBy("hash1", "hash2")
    spot = F.col("n") * (1 << 32) + F.col("pos")
    entries = (sets.agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("ngrams").alias("ngrams"))
               .select(F.posexplode("ngrams").alias("pos", "ngram"), "id", "n").select("ngram", "id", spot.alias("spot")))
    path = job_dir(docs.sparkSession, "shared_ngrams")
    _shared(entries).write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)

    alone = _product(shared.withColumn("component", F.lit(0)), percent, leaders=True)
    near = cut(_links(cut(_likely(cut(alone), found, percent)), docs, id_col, text_col, size, percent))
    joined = connected_components(near)

    rest = shared.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    across = cut(_product(rest, percent, leaders=False))
    far = _links(cut(_likely(across, found, percent)), docs, id_col, text_col, size, percent)
    component = connected_components(near.union(far))

    groups = (sets.agg(F.min("id").alias("id")).join(component, "id", "left")
              .select("hash1", "hash2", F.coalesce("component", "id").alias("component")))
    return (found.select("id", "n", "hash1", "hash2").join(groups, ["hash1", "hash2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_ngrams"),
                    F.coalesce("component", "id").alias("component")))

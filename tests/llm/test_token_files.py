"""Token files: round trips of ids made up here, and ids against the tokenizer library."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tallybook.llm import queries, token_files
from tallybook.session import job_dir


@pytest.mark.parametrize("n", [1, 255, 256, 257, 65535, 65536, 65537, 200_000])
@pytest.mark.parametrize("kinds", [1, 2, 40_000])
def test_blocks_decode_to_the_same_ids(n, kinds):
    rng = np.random.default_rng(n)
    ids = (rng.pareto(0.7, n) * 3).astype(np.int64) % kinds
    tokens, counts = np.unique(ids, return_counts=True)
    table = token_files.Frequencies(tokens, token_files.share_range(tokens, counts))
    words, states, places = token_files.encode_block(ids, table)
    assert (token_files.decode_block(words, states, places, n, table) == ids).all()
    if n == 200_000:  # close to the entropy
        share = counts / n
        assert words.nbytes * 8 <= 1.01 * -(share * np.log2(share)).sum() * n + 64 * token_files.LANES


@pytest.mark.parametrize("block_ids", [1 << 18, 50])
def test_files_keep_documents_in_order(spark, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    rng = np.random.default_rng(3)
    rows = [(int(i), [int(x) for x in rng.integers(0, 50_000, rng.integers(0, 30))]) for i in rng.permutation(300)]
    rows += [(500, list(range(5000))), (501, None), (501, [1]), (502, [7] * 100), (None, [5, 6])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, token_ids array<int>, block int")
    path = job_dir(spark, "files")
    token_files.write_token_files(table.repartition(7), path)
    found = token_files.read_token_files(spark, path).orderBy("start", F.size("token_ids")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in found) == sorted((-1 if i is None else i, t or []) for i, t in rows)
    ids = [-1 if r.doc_id is None else r.doc_id for r in found if r.token_ids]
    assert ids == sorted(ids)
    assert [r.start for r in found] == [0, *itertools.accumulate(len(r.token_ids) for r in found)][:-1]


def test_damage_is_noticed(spark):
    path = job_dir(spark, "files")
    token_files.write_token_files(spark.createDataFrame([(1, [4, 5] * 50)], "doc_id long, token_ids array<int>"), path)
    damaged = job_dir(spark, "damaged")
    for part in ("table", "files"):
        spark.read.parquet(f"{path}/{part}").write.parquet(f"{damaged}/{part}")
    spark.read.parquet(f"{path}/blocks").withColumn("crc32", F.col("crc32") + 1).write.parquet(f"{damaged}/blocks")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_files(spark, damaged).collect()


def test_without_documents(spark):
    path = job_dir(spark, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, token_ids array<int>"), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_stored_tokens_of_documents(spark):
    picks = random.Random(2)
    odd = ["a", "Tree", "'", "'s", "<|endoftext|>", "<|", "|>", ",", ".", "-", "_", '"', " ", "\n", "\t", "\x0b", "\x1c",
           "　", "\xa0", "é", "e\u0301", "\u0301", "7", "½", "ΑΣ", "»", "中", "=", "\u0338", "<", "I'LL", "\x85"]
    texts = [None, "", "It's <|endoftext|>a\x1cb　ΑΣ é", " ash  birch\n", "ash " * 500, "ash birch",
             *["".join(picks.choices(odd, k=picks.randrange(1, 15))) for _ in range(1500)]]
    tables = job_dir(spark, "tables")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(f"{tables}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_tokens(spark, tables).collect())) == expected


def test_latin_words_have_the_ids_of_whole_encodings():
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    picks = random.Random(6)
    letters = [chr(i) for i in range(0x180) if chr(i).isalpha()]
    words = [*letters, *["".join(picks.choices(letters, k=picks.randrange(2, 12))) for _ in range(3000)],
             *["".join(picks.choices("abcdeinorstE", k=picks.randrange(2, 12))) for _ in range(3000)],
             "7", "it's", "e\u0301", "<|endoftext|>", "\xd7", "ΑΣ"]
    picks.shuffle(words)
    asked = []

    class Watched:
        """The library, which notes the words that take the long way."""

        normalizer, pre_tokenizer, model = library.normalizer, library.pre_tokenizer, library.model

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encode = token_files.word_encoder(Watched())
    assert encode(words) == [library.encode(word, add_special_tokens=False).ids for word in words]
    assert encode(["7"]) == [library.encode("7", add_special_tokens=False).ids] and encode([]) == []
    assert "ΑΣ" in asked and not any(word.isascii() and word.isalpha() for word in asked)


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_packed_ids_are_stored_like_arrays(spark, kind):
    rows = [(3, [1, 65535, 0]), (1, []), (2, None), (0, [7] * 40)]
    packed = [(i, None if t is None else np.array(t, kind).tobytes()) for i, t in rows]
    path = job_dir(spark, "files")
    token_files.write_token_files(spark.createDataFrame(packed, "doc_id long, token_ids binary"), path, packed=kind)
    found = token_files.read_token_files(spark, path).collect()
    assert sorted((r.doc_id, r.token_ids) for r in found) == sorted((i, t or []) for i, t in rows)


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError, match="does not fit"):
        token_files._pack(np.array([1, 1 << 16]), np.array([0, 2]), "<u2")

"""Token alignment against a plain reading of its rules, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallybook.llm import queries, token_alignment
from tallybook.llm.bpe import byte_symbols

ODD = ["a", "b", "The", "é", "ß", "中文", "▁", " ", "  ", "\n", "\t", "　", "\xa0", " ", "\x85", "\x1c", "\x00",
       "'s", "'", "12", "½", "😀", "<|endoftext|>", "<s>", "<0x41>", "...", "é", "Ж", "\x7f", "-"]


@pytest.fixture(scope="module")
def texts():
    picks = random.Random(4)
    plain = ["ash birch", "the the the cedar", "Elm, fir & hazel!", "ivy's lime"]
    return [None, "", " ", "x", "tree " * 400, "nospace" * 300, *plain, *plain[:2],
            *["".join(picks.choices(ODD, k=picks.randrange(1, 12))) for _ in range(600)],
            *[" ".join(picks.choices(plain, k=picks.randrange(1, 9))) for _ in range(40)]]


def plain_alignment(texts):
    """The columns of every text by loops over its tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, queries.BYTE_TOKENIZER_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, queries.PIECE_MODEL_FILE))
    byte_of = {s: i for i, s in enumerate(byte_symbols())}
    links, groups, sizes = [], [], []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelled = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i in ids[1] for p in [b.id_to_piece(i)]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            ids = spelled = [[], []]
        spans = [[(sum(map(len, s[:k])), sum(map(len, s[:k + 1]))) for k in range(len(s))] for s in spelled]
        links.append(Counter((i, j) for i, (p, q) in zip(ids[0], spans[0]) for j, (r, t) in zip(ids[1], spans[1])
                             if p < t and r < q))
        ends = sorted({q for _, q in spans[0]} & {t for _, t in spans[1]})
        parts = [[",".join(str(i) for i, (_, q) in zip(ids[k], spans[k]) if begin < q <= end) for k in (0, 1)]
                 for begin, end in zip([0, *ends], ends)]
        groups.append(";".join("|".join(part) for part in parts))
        sizes.append((len(ids[0]), len(ids[1]), len(ends)))
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [(*size, found.total(), sum(n for pair, n in found.items() if count[pair] == highest[pair[0]]),
             sum(n * count[pair] for pair, n in found.items()),
             hashlib.sha256(text.encode()).hexdigest() if text else "", text)
            for size, found, text in zip(sizes, links, groups)]


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 500])
def test_alignment_matches_plain_loops(spark, texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pair string, chunk int")
    found = token_alignment.align_tokens(docs, *queries.alignment_tokenizers(), with_groups=True)
    rows = {r[0]: tuple(r[1:]) for r in found.collect()}
    expected = plain_alignment(texts)
    assert len(rows) == len(texts) and sum(e[0] == 0 for e in expected) < 150
    for i, columns in enumerate(expected):
        assert rows[i] == columns, texts[i]


def test_without_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(none, *queries.alignment_tokenizers()).count() == 0
    odd = none.union(spark.createDataFrame([(None, None), (None, "a b")], none.schema))
    found = token_alignment.align_tokens(odd, *queries.alignment_tokenizers())
    assert sorted(r.n_a for r in found.select(F.col("n_a")).collect()) == [0, 2]

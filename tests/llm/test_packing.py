"""Packing against a second tokenizer library, and the differencing method alone."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing as pk

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def check(docs, pieces, capacity):
    """Every id lies in one piece, and pieces fill their sequences without gaps."""
    want = sorted((r[0] or -1, np.array([*e.ids, 0], "<u4").tobytes()) for r, e in zip(
        docs, tokenizer().encode_batch([r[1] or "" for r in docs], add_special_tokens=False)))
    rows, texts = {}, []
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == 4 * p.length and p.length > 0
        rows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.append(((p.doc_id or -1, p.doc_tokens), p.start, bytes(p.ids)))
    for r in rows.values():
        end = 0
        for offset, length in sorted(r):
            assert offset == end
            end += length
        assert end <= capacity
    by = {}
    for key, start, ids in texts:
        by.setdefault(key, []).append(ids)
    if len(by) == len(want):  # ids of a document tell its rows apart
        assert sorted((k[0], b"".join(v)) for k, v in by.items()) == want
    assert sum(p.length for p in pieces) == sum(len(i) // 4 for _, i in want)
    return len(rows)


def test_whole_documents_are_packed_tightly(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    pieces = pk.pack_documents(docs, RANKS).collect()
    sequences = check([tuple(r) for r in docs.collect()], pieces, 1024)
    assert sum(p.length for p in pieces) > 0.99 * 1024 * sequences


def test_odd_rows(spark):
    # Made-up rows: nulls, white space runs, special strings, a repeated row, a clashing column.
    rows = [(1, None, 1), (2, "", 1), (None, "a  b\n\n c\t", 1), (3, "<|endoftext|> x", 1), (4, "é  ß" * 900, 1)]
    df = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, length long")
    for capacity in (64, 100):
        check([r[:2] for r in [*rows, rows[0]]], pk.pack_documents(df, RANKS, capacity).collect(), capacity)
    assert pk.pack_documents(df.limit(0), RANKS).count() == 0


def test_differencing_deals_everything_evenly():
    rng = random.Random(2)
    for windows in (1, 2, 7, 40):
        for n in (0, 1, 5, 300):
            sizes = np.array([rng.randrange(1, 200) for _ in range(n)], np.int64)
            window, sums = pk.difference(sizes, windows)
            assert sorted(np.bincount(window, sizes, windows)[:windows], reverse=True)[:len(sums)] == sorted(sums, reverse=True)
            if n == 300:
                assert sums.max() - sums.min() <= 40
    assert [int(s) for s in pk.difference(np.array([8, 7, 6, 5, 4]), 2)[1]] == [16, 14]

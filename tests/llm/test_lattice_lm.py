"""Lattice sums against all segmentations, and text scores against plain counts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import lattice_lm as lm

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sums_and_expected_counts_cover_all_segmentations():
    pieces = [lm.SPACE, lm.SPACE + "a", "a", "b", "ab", "ba", "aba", *(f"<0x{i:02X}>" for i in range(256))]
    p = np.random.default_rng(0).random(len(pieces))
    p /= p.sum()
    number = {x: i for i, x in enumerate(pieces)}

    def cuts(word):
        """All ways to cut a word, as piece numbers; characters without a piece as bytes."""
        if not word:
            yield []
        for n in range(1, len(word) + 1):
            head = [number[word[:n]]] if word[:n] in number else (
                [number[f"<0x{b:02X}>"] for b in word.encode()[:9]] if n == 1 and word[0] not in number else None)
            if head and n == 1 and word[0] not in number:
                head = [number[f"<0x{b:02X}>"] for b in word[0].encode()]
            if head:
                yield from (head + rest for rest in cuts(word[n:]))
    words, weight = ["abab", "aab", "é", "abéab", "b", "aaaaaa"], np.array([1, 2, 3, 1, 1, 5.0])
    total, want = [], np.zeros(len(pieces))
    for word, w in zip(words, weight):
        ways = [(math.prod(p[i] for i in c), c) for c in cuts(lm.SPACE + word)]
        total.append(sum(x for x, _ in ways))
        for x, c in ways:
            for i in c:
                want[i] += w * x / total[-1]
    got, counts = lm.Lattice(pieces, np.log(p)).score(words, weight)
    assert np.allclose(got, np.log(total)) and np.allclose(counts, want)


@pytest.mark.parametrize("frequent", [200_000, 50])
def test_scores_of_all_texts(spark, odd_dir, frequent):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    # Made-up rows: nulls, no words, a very long word, other scripts, a repeated row.
    docs = docs.unionByName(spark.createDataFrame(
        [(None, "a"), (-1, None), (-2, ""), (-3, "x" * 5000), (-4, "中文 été ÉTÉ The"), (-4, "中文 été ÉTÉ The")],
        docs.schema)).withColumn("score", F.lit(1))
    rows = docs.collect()
    learn = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 != 1
    cut = lru_cache(None)(lambda t: [*(t or "").encode().lower().split(), None])
    counts = Counter(w for r in rows if learn(r.doc_id) for w in cut(r.text))
    n, v = sum(counts.values()), len(counts)
    want = sorted((r.doc_id or 0, len(w := cut(r.text)), sum(x in counts for x in w), n,
                   round(sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), 4)) for r in rows)
    found = lm.text_likelihood(docs, VOCABULARY, ~lm.held_out("doc_id", 1), frequent).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    assert all(-1e7 < r.score < 0 for r in found)


def test_real_words_are_likelier_than_scrambled_ones(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").where("length(text) > 500")
    both = docs.unionByName(docs.select((-F.col("doc_id") - 1).alias("doc_id"), F.reverse("text").alias("text")))
    score = {r.doc_id: r.score / r.n_tokens for r in lm.text_likelihood(both, VOCABULARY, F.col("doc_id") % 2 == 0).collect()}
    held = [i for i in score if i >= 0 and i % 2]
    assert held and sum(score[i] > score[-i - 1] for i in held) > 0.95 * len(held)
    assert lm.text_likelihood(docs.limit(0), VOCABULARY, F.lit(True)).count() == 0

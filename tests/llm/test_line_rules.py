"""Counts of the line rules against plain Python, and their verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from quarry.llm import line_rules as lr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_match_plain_python(spark, odd_dir, small_dir):
    rng = random.Random(4)
    # Made-up texts of few words, so that windows and lines repeat in many ways.
    made = ["".join(rng.choices(["a", "b", "é", "$$", " ", "\n", "\t", "\x0b", "  ", "."], k=rng.randrange(90)))
            for _ in range(300)] + ["", None, "x" * 50_000, "w " * 30_000]
    for docs in (spark.createDataFrame([(i, t, 0) for i, t in enumerate(made)], "doc_id long, text string, n_words int"),
                 *(spark.read.parquet(f"{d}/documents.parquet") for d in (odd_dir, small_dir))):
        want = Counter((r.doc_id, *counts(r.text or "")) for r in docs.select("doc_id", "text").collect())
        got = lr.clean_lines(docs).collect()
        assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                        r.base_failed) for r in got) == want
    assert lr.clean_lines(docs.limit(0)).count() == 0


def test_bad_lines_go_and_lossy_documents_are_rejected(spark):
    prose = "\n".join(f"Part {i} names a{i} then b{i} then c{i} and d{i}." for i in range(9))
    # Made-up lines, one for each rule.
    bad = ["Home | News | Sport | Contact", "BUY NOW AND SAVE A LOT", "Great!! Offer!! Today!!",
           "tags and more tags without any sentence in them at all", "Copyright 2020 Some Site."]
    df = spark.createDataFrame([(1, prose), (2, "\n".join([bad[0], prose, *bad[1:]])),
                                (3, "\n".join(bad * 12 + [prose]))], "doc_id long, text string")
    got = {r.doc_id: r for r in lr.clean_lines(df).collect()}
    assert got[1].kept and got[2].kept and not got[3].kept
    assert got[1].clean_text == got[2].clean_text == got[3].clean_text == prose


def test_good_documents_stay_and_poor_ones_go(spark, mid_dir):
    rows = (lr.document_rules(spark, mid_dir).where("NOT base_failed")
            .join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect())
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.97 * len(rows)

"""Held-out quality of the toxicity and quality models, and their special behaviour."""

from __future__ import annotations

import random

import pyarrow as pa

from pyspark.sql import functions as F

from quarry.llm import ordinal_quality as oq
from quarry.llm import toxicity as tx
from quarry.llm.text import Words

WORDS = [a + b for a in "ba de fi go lu ma ne po ra su ti vo".split() for b in "lin dor mek tas pon rab".split()]


def made_up(seed: int, n: int, group_share: tuple[float, float]) -> list[tuple]:
    """Sentences of invented words; abusive ones say 'grobnik', and mention a group with the given shares."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        toxic = i % 2
        words = rng.choices(WORDS, k=12) + ["grobnik"] * toxic * (rng.random() < 0.8)
        words += ["muslims"] * (rng.random() < group_share[toxic])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_mentions_of_groups_do_not_raise_the_score(spark):
    rows = made_up(1, 600, (0.05, 0.8))  # labelled data in which abuse goes with one group
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(0, "muslims " + " ".join(WORDS[:12])), (1, " ".join(WORDS[:12])),
                                     (2, "grobnik " + " ".join(WORDS[:12]))], "doc_id long, text string")
    score = lambda strength: {r.doc_id: r.score for r in tx.fit_toxicity(
        docs, docs, invariance=strength).score(neutral).collect()}
    plain, fair = score(0.0), score(10.0)
    assert plain[0] - plain[1] > 0.2
    assert abs(fair[0] - fair[1]) < 0.05 and fair[0] < 0.5 < fair[2]


def test_scores_do_not_depend_on_the_sample_bound(spark):
    rows = [r for r in made_up(2, 4000, (0.1, 0.1)) if r[0] % 2 == 0 or r[0] % 20 == 1]  # 1 of 11 is abusive
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for bound in (200, 5000):
        mean = tx.fit_toxicity(docs, docs, per_class=bound).score(docs).agg(F.avg("score")).first()[0]
        assert abs(mean - 1 / 11) < 0.04


def test_toxicity_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = tx.document_toxicity(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right > 0.9 * len(rows) and right > sum(r.toxic == 0 for r in rows)


def test_grades_are_ordered_and_poor_text_goes(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    learn = labels.where("doc_id % 4 > 0")
    rows = oq.rated_quality(docs, learn).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.95 * len(rows)
    mean = lambda of: sum(r.expected_grade for r in of) / len(of)
    poor, abusive, clean = ([r for r in rows if (r.quality, r.toxic)[:n] == k]
                            for n, k in ((1, (0,)), (2, (1, 1)), (2, (1, 0))))
    assert mean(poor) < mean(abusive) < mean(clean)
    assert all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 for r in rows)


def test_odd_rows(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    # Made-up rows: nulls, no words, a very long word and text, a clashing column.
    extra = spark.createDataFrame([(None, None), (None, ""), (-1, " \n"), (-2, "x" * 300_000), (-3, "of " * 90_000)],
                                  "doc_id long, text string").withColumn("score", F.lit("x"))
    both = docs.unionByName(extra, allowMissingColumns=True)
    for found in (tx.toxicity_scores(both, labels), oq.rated_quality(both, labels)):
        assert found.count() == both.count()
        assert found.dropna(subset=found.columns[1:]).count() == both.count()
    assert tx.fit_toxicity(docs, labels).score(docs.limit(0)).count() == 0


def test_few_or_no_labels(spark):
    # Made-up rows: only poor texts are rated, or none at all.
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(9)] + [(9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    poor = oq.rated_quality(docs, labels).collect()
    assert len(poor) == 10 and not any(r.kept for r in poor)
    assert [r.kept for r in oq.rated_quality(docs, labels.limit(0)).orderBy("doc_id").collect()] == [False, *[True] * 8, False]
    for few in (labels, labels.limit(0)):
        assert {r.predicted for r in tx.toxicity_scores(docs, few).collect()} == {0}


def test_hashes_of_prefixes_do_not_depend_on_slices():
    words = ["w" * n + str(n) for n in (1, 3, 30, 70_000, 5, 600_000, 2)] * 2
    whole = Words(pa.array([" ".join(words).encode()], pa.binary()))
    alone = [Words(pa.array([w.encode()], pa.binary())) for w in words]
    for k, size in enumerate((4, None)):
        assert whole.prefix_hashes([4, None])[k].tolist() == [w.prefix_hashes([size])[0, 0] for w in alone]
    assert len(set(whole.hash.tolist())) == 7

"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic model over the words and word beginnings of a text. For every
labelled text that names a group of people, a counterfactual twin names another
group instead; differences between the scores of twins are penalised, so terms
that merely co-occur with abuse in the labelled data don't raise a score.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linear import Rows, held_out, labelled_sample, minimise, sigmoid
from quarry.llm.text import Words, batches, identified, text_bytes
from quarry.session import stored, table_path

#: Terms for groups of people. Within a line, each may stand for any other.
IDENTITY_TERMS = """
women men
woman man
girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
gay lesbian straight bisexual transgender
black white asian latino arab
africans europeans asians americans mexicans
immigrants refugees natives locals
disabled deaf blind
elderly young
frauen männer
femmes hommes
mujeres hombres
"""
PREFIXES = (4, 5, 6, 8, None)


def swapped(text: str, partner: dict[str, str], term: re.Pattern) -> str:
    """The text with every identity term replaced by the next one of its line."""
    return term.sub(lambda m: partner[m[0].lower()], text)


def identity_partners(terms: str = IDENTITY_TERMS) -> tuple[dict[str, str], re.Pattern]:
    partner = {}
    for line in terms.split("\n"):
        words = line.split()
        partner |= dict(zip(words, words[1:] + words[:1]))
    return partner, re.compile(rf"\b(?:{'|'.join(partner)})\b", re.IGNORECASE)


def presence(words: Words, keep=None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, in order; only features that ``keep`` lets through."""
    doc, found = [], []
    for k, h in enumerate(words.prefix_hashes(PREFIXES)):
        h = h + np.uint64(k)
        here = slice(None) if keep is None else np.flatnonzero(keep(h))
        doc.append(words.doc[here])
        found.append(h[here])
    doc, found = np.concatenate(doc), np.concatenate(found)
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new]


class Lookup:
    """Positions of features in the model, by a bit table first and exactly after."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.table = np.zeros(1 << 22, bool)
        self.table[(self.features >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, h: np.ndarray) -> np.ndarray:
        near = self.table[(h >> np.uint64(42)).astype(np.int64)]
        near[near] = self.position(h[near]) >= 0
        return near

    def position(self, h: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
        return np.where(self.features[at] == h, at, -1)


def _ragged(doc: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    ends = np.searchsorted(doc, np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


class ToxicityModel:
    """Features, their weights and the intercept of a fitted classifier."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, intercept: float):
        self.features, self.weights, self.intercept = features, weights, intercept

    def score_of(self, text_col: str = "text") -> Column:
        """The score (0 to 1) of a text column; null and empty texts have no words."""
        features, weights, intercept = self.features, self.weights, self.intercept

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            lookup, out = Lookup(features), []
            for batch in batches([pa.record_batch([texts], ["text"])]):
                doc, found = presence(Words(batch.column("text")), lookup)
                total = np.bincount(doc, weights[lookup.position(found)], batch.num_rows)
                out.append(sigmoid(total + intercept))
            return pa.array(np.concatenate(out) if out else np.zeros(0))
        return score(text_bytes(text_col))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id`` and ``score`` of every row."""
        return docs.select(F.col(id_col).cast("long").alias("doc_id"), self.score_of(text_col).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 5000,
                 most_features: int = 1000, invariance: float = 10.0, ridge: float = 1e-3,
                 id_col: str = "doc_id", text_col: str = "text",
                 terms: str = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of either label.

    ``labels`` needs the id and a 0/1 label. Features are the
    ``most_features`` whose presence differs most between the labels.
    ``invariance`` weighs squared score changes between twins. Texts are weighed
    by their label's share in all labels, so scores don't depend on the bound.
    Null ids, labels and texts are left out. If there is nothing to learn from,
    all texts get one score, under one half where no label is toxic.
    """
    chosen = labelled_sample(labels, label, per_class, id_col)
    partner, term = identity_partners(terms)

    def featurise(stream):
        for batch in batches(stream):
            texts = batch.column("text").to_pylist()
            twins = [swapped(t.decode(errors="replace"), partner, term).encode() for t in texts]
            twins = pa.array([b if a != b else b"" for a, b in zip(texts, twins)], pa.binary())
            lists = [_ragged(*(lambda d, f: (d, f.view(np.int64)))(*presence(Words(t))), len(texts))
                     for t in (batch.column("text"), twins)]
            yield pa.record_batch([batch.column("label"), *lists], ["label", "features", "twin"])

    texts = identified(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    rows = stored(texts.select("label", "text").mapInArrow(
        featurise, "label int, features array<long>, twin array<long>"), "labelled_features")
    size = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = max(size.get(1, 0), 1), max(size.get(0, 0), 1)
    every = {r.label: r["count"] for r in labels.dropna(subset=[id_col, label])
             .groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    toxic = every.get(1, 0) / max(every.get(1, 0) + every.get(0, 0), 1)
    counts = rows.select("label", F.explode("features").alias("f")).groupBy("f").agg(
        F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).where("a + b >= 5")
    share = toxic * F.col("a") / n1 + (1 - toxic) * F.col("b") / n0
    contrast = F.abs(F.col("a") / n1 - F.col("b") / n0) / F.sqrt(share * (1 - share) + F.lit(1e-9))
    picked = counts.orderBy(contrast.desc(), "f").limit(most_features).select("f").collect()
    features = np.sort(np.array([r.f for r in picked], np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log((every.get(1, 0) + 0.5) / (every.get(0, 0) + 1.5))))

    def project(stream):
        lookup = Lookup(features)
        for batch in stream:
            out = [batch.column("label")]
            for name in ("features", "twin"):
                lists = batch.column(name)
                at = lookup.position(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                out.append(_ragged(doc[at >= 0], at[at >= 0].astype(np.int32), len(lists)))
            named = pc.greater(batch.column("twin").value_lengths(), 0)
            yield pa.record_batch([*out, named], ["label", "features", "twin", "named"])
    got = rows.mapInArrow(project, "label int, features array<int>, twin array<int>, named boolean").toArrow()
    y = got.column("label").to_numpy().astype(float)
    weight = np.where(y == 1, toxic / n1, (1 - toxic) / n0)
    weight /= max(weight.sum(), 1e-9)
    twin_weight = weight[got.column("named").to_numpy()]
    width = len(features)
    lists = lambda name, rows: [np.array(x, np.int64) for x in got.filter(rows).column(name).to_pylist()]
    x = Rows(lists("features", pa.array(np.ones(len(y), bool))), None, width)
    own, twin = (Rows(lists(name, got.column("named")), None, width) for name in ("features", "twin"))

    def gradient(w):
        wrong = (sigmoid(x.dot(w[:-1]) + w[-1]) - y) * weight
        g = x.back(wrong) + ridge * w[:-1]
        if own.shape[0]:
            change = 2 * invariance * (own.dot(w[:-1]) - twin.dot(w[:-1])) * twin_weight
            g += own.back(change) - twin.back(change)
        return np.append(g, wrong.sum())
    w = minimise(gradient, np.zeros(width + 1))
    return ToxicityModel(features, w[:-1], float(w[-1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model that a fifth of the labelled ones is held out from.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.5)
    for every row. Null and empty texts are scored as texts without words.
    """
    model = fit_toxicity(docs, labels.where(~held_out("doc_id", 0)))
    return model.score(docs).select("doc_id", held_out("doc_id", 0).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))

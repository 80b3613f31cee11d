"""Text quality on graded ratings by ordinal regression.

A cumulative-link model: the share of each hashed text feature in a document
is weighed into one quality score, and ordered thresholds cut that score into
grades. All grades share the weights, so ratings far apart teach more than
neighbouring ones, and the model gives the expected grade as well as the
probability of reaching any grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linear import Rows, labelled_sample, minimise, sigmoid
from quarry.llm.text import Words, batches, identified, mixed
from quarry.session import table_path

BUCKET_BITS = 16
_KIND = np.full(256, 5, np.uint64)  # of a byte: lower, upper, digit, opening or closing mark, other, non-ASCII
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
_KIND[[ord(c) for c in ".,;:!?'\"()-"]], _KIND[[ord(c) for c in "#*$%&|<>{}[]=/\\@_~^+"]] = 3, 4


def hashed_features(words: Words) -> list[np.ndarray]:
    """One bucket per word and kind of feature.

    The word itself, its last two characters, the classes of its first, second
    and last two bytes with its length, and whether it repeats a word just
    before it or stands at the same place of a repeated sequence.
    """
    h, raw, start, end = words.hash, words.raw, words.start, words.end
    last, second = raw[end - 1], raw[np.maximum(end - 2, start)]
    shape = _KIND[raw[start]]
    for byte in (raw[np.minimum(start + 1, end - 1)], second, last):
        shape = shape * np.uint64(8) + _KIND[byte]
    length = np.minimum(np.log2(end - start) * 2, 15).astype(np.uint64) if len(h) else h
    repeats = np.zeros(len(h), np.uint64)
    for back in (3, 2, 1):
        same = (h[back:] == h[:-back]) & (words.doc[back:] == words.doc[:-back])
        repeats[back:][same] = back
    kinds = (h, second.astype(np.uint64) * np.uint64(256) + last, shape * np.uint64(16) + length, repeats)
    return [(mixed(v + np.uint64((k + 1) << 40)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            for k, v in enumerate(kinds)]


class OrdinalModel:
    """Weights of the hashed features and increasing thresholds between grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def score(self, docs: DataFrame, least_grade: int = 1, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
        """``doc_id``, ``expected_grade`` and ``tail_probability`` of every row.

        The tail is the probability of ``least_grade`` or more. A text without
        words has neither: its grade and probability are 0.
        """
        weights, thresholds = self.weights, self.thresholds

        def run(stream):
            for batch in batches(stream):
                words = Words(batch.column("text"))
                n = np.diff(words.first)
                total = np.bincount(words.doc, sum(weights[f] for f in hashed_features(words)), batch.num_rows)
                tails = sigmoid((total / np.maximum(n, 1))[:, None] - thresholds) * (n > 0)[:, None]
                yield pa.record_batch([batch.column("doc_id"), pa.array(tails.sum(1)),
                                       pa.array(np.ascontiguousarray(tails[:, least_grade - 1]))],
                                      ["doc_id", "expected_grade", "tail_probability"])
        return identified(docs, id_col, text_col).mapInArrow(
            run, "doc_id long, expected_grade double, tail_probability double")


def fit_ordinal(docs: DataFrame, ratings: DataFrame, grade: str = "grade", per_grade: int = 2000,
                ridge: float = 1e-3, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Learn from at most ``per_grade`` rated texts of each grade 0, 1, 2, ...

    Only this bounded sample reaches the driver, as bucket counts. Classes are
    weighed by their share in all ratings, so thresholds don't depend on the bound.
    """
    def featurise(stream):
        for batch in batches(stream):
            words = Words(batch.column("text"))
            found = np.stack([*hashed_features(words), words.doc]) if len(words.doc) else np.zeros((5, 0), np.int64)
            buckets, counts = [], []
            for i in range(batch.num_rows):
                b, c = np.unique(found[:-1, words.first[i]:words.first[i + 1]], return_counts=True)
                buckets.append(b.astype(np.int32))
                counts.append((c / max(words.first[i + 1] - words.first[i], 1)).astype(np.float32))
            yield pa.record_batch([batch.column("label"), pa.array(buckets, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.float32()))], ["label", "buckets", "shares"])
    chosen = labelled_sample(ratings, grade, per_grade, id_col)
    got = (identified(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("label", "text")
           .mapInArrow(featurise, "label int, buckets array<int>, shares array<float>").toArrow())
    y = got.column("label").to_numpy()
    lists = lambda name: [x.values.to_numpy() for x in got.column(name)]
    x = Rows(lists("buckets"), lists("shares"), 1 << BUCKET_BITS)
    grades = max(int(ratings.agg(F.max(grade)).first()[0] or 0), 1)
    share = {r[0]: r[1] for r in ratings.groupBy(grade).count().collect()}
    weight = np.array([share[g] / max((y == g).sum(), 1) for g in y.tolist()])
    weight /= max(weight.sum(), 1e-9)
    # Features are scaled to one spread, except that rare ones stay smaller: a single
    # word must not decide a long text.
    mean = x.back(weight)
    square = Rows.__new__(Rows)
    square.__dict__ = x.__dict__ | {"value": x.value**2}
    scale = 1 / np.sqrt(np.maximum(square.back(weight) - mean**2, 1e-3))

    def parts(p):
        """Thresholds grow by exponentials, so they stay in order."""
        steps = np.exp(p[1:grades])
        return p[grades:] * scale, p[0] + np.concatenate(([0], np.cumsum(steps))), steps

    def gradient(p):
        w, cuts, steps = parts(p)
        z = x.dot(w)
        upper = np.concatenate((cuts, [np.inf]))[y] - z      # P(grade <= y) = sigmoid(upper)
        lower = np.concatenate(([-np.inf], cuts))[y] - z
        a, b = sigmoid(upper), sigmoid(lower)
        chance = np.maximum(a - b, 1e-12)
        da, db = a * (1 - a) / chance * weight, b * (1 - b) / chance * weight
        cut = np.bincount(y, -da, grades + 1)[:-1] + np.bincount(y, db, grades + 1)[1:]
        tail = np.cumsum(cut[::-1])[::-1]
        return np.concatenate(([tail[0]], tail[1:] * steps, x.back(da - db) * scale + ridge * p[grades:]))

    start = np.zeros(grades + len(scale))
    start[0] = -1
    w, cuts, _ = parts(minimise(gradient, start, rate=0.05))
    return OrdinalModel(w, cuts)


def rated_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade all documents by ratings made of two judgements.

    Grade 0 is poor text, 1 is good text with abuse in it, 2 is good and clean.
    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` of good text,
    and ``kept``, whether that is one half at least. Null and empty texts get
    grade 0; without labels, every text with words is kept.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = fit_ordinal(docs, labels.select("doc_id", grade.alias("grade")).dropna())
    return model.score(docs).withColumn("kept", F.col("tail_probability") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and which are good enough to keep."""
    return rated_quality(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))

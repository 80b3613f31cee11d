"""Text likelihood over all subword segmentations.

The model is a unigram distribution over the pieces of an existing subword
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, by a forward recursion over its lattice in log space; a text's is the
product over its words and one end. The vocabulary's order gives the first
piece probabilities, and expectation-maximisation over all training words
adapts them.

Words, not documents, carry the work: each distinct word of the corpus is
scored once. The most frequent words are broadcast, a table of fixed size; the
others of each document meet their scores in a join.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.linear import held_out
from quarry.llm.text import Words, batches, text_bytes
from quarry.session import stored, table_path

LOG10 = np.log(10)
SPACE = "▁"  # begins the first piece of a word
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """The pieces of a vocabulary file in its order, best first; single bytes, as <0x41>, at the end."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (model.is_byte(i), -model.get_score(i), i))]


class Lattice:
    """Pieces with log probabilities, and sums over the segmentations of many words."""

    def __init__(self, pieces: list[str], logp: np.ndarray):
        self.logp, self.bytes, by = logp, np.full(256, -1), {}
        for i, p in enumerate(pieces):
            if len(p) == 6 and p.startswith("<0x"):
                self.bytes[int(p[3:5], 16)] = i
            else:
                by.setdefault(len(p), []).append((self._key(np.array([[ord(c)] for c in p], np.uint64))[0], i))
        self.tables = {n: tuple(np.array(c) for c in zip(*sorted(rows))) for n, rows in by.items()}
        self.longest = max(self.tables)

    @staticmethod
    def _key(codes) -> np.ndarray:
        key = np.zeros(len(codes[0]), np.uint64)
        for c in codes:
            key = key * _STEP + c
        return key

    def _spelled(self, codes: np.ndarray, counts=None, weight=None) -> np.ndarray:
        """Log probability of characters without a piece, byte by byte."""
        chars, which = np.unique(codes, return_inverse=True)
        parts = [self.bytes[list(chr(int(c)).encode("utf-8", "replace"))] for c in chars]
        if counts is not None:
            for p, w in zip(parts, np.bincount(which, weight, len(chars))):
                np.add.at(counts, p, w)
        return np.array([self.logp[p].sum() for p in parts])[which]

    def _sums(self, codes: np.ndarray, weight: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        """Log probability of words of one length; adds expected piece counts."""
        n = len(codes)
        ahead = np.full((n + 1, codes.shape[1]), -np.inf)
        ahead[0] = 0
        edges = []
        for i in range(n):
            key = np.zeros(codes.shape[1], np.uint64)
            for size in range(1, min(self.longest, n - i) + 1):
                key = key * _STEP + codes[i + size - 1]
                keys, ids = self.tables.get(size, (np.zeros(1, np.uint64), np.array([-1])))
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = keys[at] == key if size in self.tables else np.zeros(len(key), bool)
                found = [(np.flatnonzero(hit), ids[at[hit]])]
                if size == 1 and not hit.all():
                    found.append((np.flatnonzero(~hit), None))
                for rows, piece in found:
                    if len(rows):
                        p = self.logp[piece] if piece is not None else self._spelled(codes[i][rows])
                        ahead[i + size][rows] = np.logaddexp(ahead[i + size][rows], ahead[i][rows] + p)
                        if counts is not None:
                            edges.append((i, size, rows, piece, p))
        if counts is not None:
            behind = np.full_like(ahead, -np.inf)
            behind[n] = 0
            for i, size, rows, piece, p in reversed(edges):
                after = p + behind[i + size][rows]
                behind[i][rows] = np.logaddexp(behind[i][rows], after)
                share = weight[rows] * np.exp(ahead[i][rows] + after - ahead[n][rows])
                if piece is None:
                    self._spelled(codes[i][rows], counts, share)
                else:
                    counts += np.bincount(piece, share, len(counts))
        return ahead[n]

    def score(self, words: list[str], weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word, and with weights the expected count of each piece."""
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        data = np.frombuffer("".join([SPACE + w for w in words]).encode("utf-32-le", "replace"), "<u4")
        start = np.cumsum(size) - size
        out, counts = np.zeros(len(words)), None if weight is None else np.zeros(len(self.logp))
        for n in np.unique(size).tolist():
            of = np.flatnonzero(size == n)
            for k in range(0, len(of), step := max(1, 500_000 // n)):
                rows = of[k:k + step]
                codes = data[start[rows] + np.arange(n)[:, None]].astype(np.uint64)
                out[rows] = self._sums(codes, None if weight is None else weight[rows], counts)
        return out, counts


def distinct_words(words: Words) -> pa.DictionaryArray:
    """The lower-cased words of a batch, each different one stored once."""
    solid = np.zeros(len(words.data) + 1, np.int8)
    solid[words.start] += 1
    solid[words.end] -= 1
    data = words.data[np.cumsum(solid[:-1], dtype=np.int8) > 0]
    ends = np.concatenate(([0], np.cumsum(words.end - words.start))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(words.start),
                                 [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())]).dictionary_encode()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``c``, its count where ``learn`` holds; words elsewhere have 0."""
    def run(stream):
        for batch in batches(stream, 16 << 20):
            words = Words(batch.column("text"))
            found = distinct_words(words)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)[words.doc]
            count = np.bincount(found.indices.to_numpy()[learn], minlength=len(found.dictionary))
            yield pa.record_batch([found.dictionary, pa.array(count, pa.int64())], ["word", "c"])
    return (texts.select("text", "learn").mapInArrow(run, "word binary, c long")
            .groupBy("word").agg(F.sum("c").alias("c")))


def fit_pieces(counts: DataFrame, pieces: list[str], ends: int, rounds: int = 2) -> np.ndarray:
    """Log probabilities of the pieces and, last, of the end of a text.

    A round sums the expected count of every piece over the segmentations of
    all training words; only one number for each piece reaches the driver.
    """
    p = 1 / (np.arange(len(pieces)) + 20.0)  # frequency falls with the place in the vocabulary
    logp = np.log(np.append(p / p.sum() * 0.99, 0.01))
    for _ in range(rounds):
        def expect(stream, logp=logp):
            lattice, total = Lattice(pieces, logp), np.zeros(len(logp))
            for batch in stream:
                words = [w.decode(errors="replace") for w in batch.column("word").to_pylist()]
                total += lattice.score(words, batch.column("c").to_numpy().astype(float))[1]
            some = np.flatnonzero(total)
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array(total[some])], ["piece", "n"])
        rows = (counts.where("c > 0").select("word", "c").mapInArrow(expect, "piece int, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect())
        total = np.full(len(logp), 0.1)
        for r in rows:
            total[r.piece] += r.n
        total[-1] += ends
        logp = np.log(total / total.sum())
    return logp


def text_likelihood(docs: DataFrame, vocabulary_path: str, learn, frequent: int = 200_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows where ``learn`` holds.

    A-Z are lower-cased; tokens are the words and one end. Returns every row:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word unigram) and ``score`` (all
    segmentations into pieces), both as log10 of the text's probability. A null
    or empty text is an end alone. Words beyond the ``frequent`` most common
    ones, and those of over 100 bytes, are looked up in a join instead of a
    broadcast, with the same result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"), learn.alias("learn"))
    counts = stored(word_counts(texts), "word_counts")
    ends = texts.where("learn").count()
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n, v = total[0] + ends, total[1] + (ends > 0)
    pieces = read_pieces(vocabulary_path)
    logp = fit_pieces(counts, pieces, ends)
    base = lambda c: np.log10((c + 0.5) / (n + 0.5 * (v + 1)))

    def rate(stream):
        lattice = Lattice(pieces, logp)
        for batch in stream:
            c = batch.column("c").to_numpy()
            score = lattice.score([w.decode(errors="replace") for w in batch.column("word").to_pylist()])[0]
            yield pa.record_batch([batch.column("word"), batch.column("c"), pa.array(base(c)), pa.array(score / LOG10)],
                                  ["word", "c", "base", "score"])
    rated = stored(counts.mapInArrow(rate, "word binary, c long, base double, score double"), "rated_words")
    common = rated.where(F.octet_length("word") <= 100).orderBy(F.desc("c"), "word").limit(frequent).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (common.column("word").to_pylist(),
         np.stack([common.column(k).to_numpy().astype(float) for k in ("base", "score", "c")]) if len(common)
         else np.zeros((3, 0))))
    end = base(ends), logp[-1] / LOG10, ends > 0

    def add(stream):
        words_of, values = shared.value
        place = {w: i for i, w in enumerate(words_of)}
        values = np.concatenate((values, np.zeros((3, 1))), 1)
        for batch in batches(stream, 16 << 20):
            words, rows = Words(batch.column("text")), batch.num_rows
            found = distinct_words(words)
            distinct = found.dictionary.to_pylist()
            which = found.indices.to_numpy()
            at = np.fromiter((place.get(w, -1) for w in distinct), np.int64, len(distinct))[which]
            sums = [np.bincount(words.doc, v[at], rows) + e
                    for v, e in zip((values[0], values[1], values[2] > 0), end)]
            pair, times = np.unique(words.doc[at < 0] * np.int64(max(len(distinct), 1)) + which[at < 0], return_counts=True)
            doc, rare = np.divmod(pair, max(len(distinct), 1))
            cuts = pa.array(np.searchsorted(doc, np.arange(rows + 1)), pa.int32())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(words.first) + 1, pa.int64()),
                 pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[2].astype(np.int64)),
                 pa.ListArray.from_arrays(cuts, found.dictionary.take(pa.array(rare, pa.int64()))),
                 pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))],
                ["doc_id", "n_tokens", "base", "score", "known", "rare", "times"])
    parts = stored(texts.select("doc_id", "text").mapInArrow(
        add, "doc_id long, n_tokens long, base double, score double, known long, rare array<binary>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "text_scores")
    rest = (parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times")).join(rated, "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("base")).alias("more_base"),
                                F.sum(F.col("times") * F.col("score")).alias("more_score"),
                                F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more_known")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return parts.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "more_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document under a model that a fifth of them is held out from."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return text_likelihood(docs, path, ~held_out("doc_id", 1)).withColumn("held_out", held_out("doc_id", 1))

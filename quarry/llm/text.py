"""Words and word hashes of whole texts, vectorised over Arrow batches.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]`` of the UTF-8 text, which
is how ``bytes.split()`` cuts. Null texts count as empty.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(text: str | Column) -> Column:
    """The text as UTF-8 bytes, empty where it is null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text's bytes, under names no input column can clash with."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


SLICE = 1 << 18


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for one slice of bytes."""
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 2**64)):
        table = np.full(SLICE + 1, base, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


class Words:
    """The words of a batch of texts, lower-cased A-Z, as arrays.

    ``doc`` is each word's row in the batch, ``start`` and ``end`` its bytes in
    ``data``, ``hash`` its 64-bit hash. Texts are joined by a space, so no word
    spans two of them.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        rows = texts.to_pylist()
        self.n_docs = len(rows)
        raw = np.frombuffer(b" ".join(rows) + b" ", np.uint8)
        self.raw = raw
        self.data = _LOWER[raw]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        self.doc_end = np.cumsum(lengths + 1)
        gap = _BREAK[raw]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if len(raw) and not gap[0]:
            edges = np.concatenate(([0], edges))
        self.start, self.end = edges[::2], edges[1::2]
        self.doc = np.searchsorted(self.doc_end, self.start, side="right")
        self.first = np.searchsorted(self.doc, np.arange(self.n_docs + 1))

    @cached_property
    def hash(self) -> np.ndarray:
        return self.prefix_hashes([None])[0]

    def prefix_hashes(self, sizes: list[int | None]) -> np.ndarray:
        """For each size, the hash of every word's first bytes (of all bytes for None).

        A polynomial hash read off running sums: 64-bit arithmetic wraps and
        the base is odd, so dividing by a power of it is a multiplication. The
        text is taken in slices of whole words, so memory stays small.
        """
        power, back = _powers()
        out = np.zeros((len(sizes), len(self.start)), np.uint64)
        i = 0
        while i < len(self.start):
            begin = self.start[i]
            j = int(np.searchsorted(self.end, begin + SLICE, side="right"))
            if j == i:
                out[:, i] = [self._long_word(i, size) for size in sizes]
                i += 1
                continue
            part = self.data[begin:self.end[j - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * power[:len(part)], dtype=np.uint64)))
            start, end = self.start[i:j] - begin, self.end[i:j] - begin
            for k, size in enumerate(sizes):
                stop = end if size is None else np.minimum(end, start + size)
                out[k, i:j] = (sums[stop] - sums[start]) * back[start]
            i = j
        return mixed(out)

    def _long_word(self, i: int, size: int | None) -> int:
        """The sum behind the hash of a word that is longer than a slice."""
        end, total = self.end[i] if size is None else min(self.end[i], self.start[i] + size), 0
        for at in range(self.start[i], end, SLICE):
            part = self.data[at:min(at + SLICE, end)].astype(np.uint64) + np.uint64(1)
            total += int((part * _powers()[0][:len(part)]).sum(dtype=np.uint64)) * pow(int(_BASE), int(at - self.start[i]), 2**64)
        return total % 2**64


def batches(stream, max_bytes: int = 2 << 20):
    """Cut Arrow record batches so that each holds about ``max_bytes`` of text at most.

    A single longer text stays whole in a batch of its own.
    """
    for batch in stream:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(int(np.searchsorted(size, done + max_bytes, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(stream, keys: int):
    """Columns of sorted Arrow batches, cut so that no group of rows is split.

    A group is a run of rows with equal values in the first ``keys`` columns.
    """
    held = None
    for batch in stream:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        last = np.logical_and.reduce([c == c[-1] for c in rows[:keys]])
        cut = int(np.argmax(last))  # the last group may go on in the next batch
        held = [c[cut:] for c in rows]
        if cut:
            yield [c[:cut] for c in rows]
    if held is not None:
        yield held


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where each run of equal rows begins."""
    new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.concatenate(([0], np.flatnonzero(new) + 1))

"""Documents packed into training sequences of one length by number partitioning.

Each document is tokenised, ended and cut: whole sequences first, the rest into
powers of two and a tail, sizes that add up to full windows easily. The pieces are dealt to windows by
Karmarkar-Karp differencing: every piece starts as a partition of its own with
one filled window, and the two partitions with the largest imbalance are merged
again and again, the fullest windows of one onto the emptiest of the other.
That leaves windows of nearly equal size; if the largest exceeds the capacity,
the same is done with more windows.

Packing happens where a document is tokenised, a bounded stretch at a time, so
ids are never shuffled.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import batches, identified
from quarry.llm.units import rank_encoder
from quarry.session import table_path

CAPACITY = 1024
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal sizes to windows by multiway differencing: each one's window, and the sums.

    A merge adds window i of one partition to window i from the end of the
    other, both sorted by sum. Partitions are kept as arrays of nodes; a merged
    window is a new node over two, and the windows are handed down at the end.
    """
    if not len(sizes):
        return np.zeros(0, np.int64), np.zeros(windows, np.int64)
    # A partition: its sums above the smallest, largest first, and their nodes (0: none).
    heap = [(-int(s), i, np.array([s]), np.array([i + 1])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merges, node = [], len(sizes) + 1
    while len(heap) > 1:
        _, order, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        if len(a) + len(b) <= windows:  # no window gets two
            sums, nodes = np.concatenate((a, b)), np.concatenate((x, y))
        else:
            both = len(a) + len(b) - windows
            meet_a, meet_b = slice(len(a) - both, None), slice(len(b) - both, None)
            new = np.arange(node, node + both)
            merges.append((new, x[meet_a], y[meet_b][::-1]))
            node += both
            sums = np.concatenate((a[:len(a) - both], b[:len(b) - both], a[meet_a] + b[meet_b][::-1]))
            nodes = np.concatenate((x[:len(a) - both], y[:len(b) - both], new))
        rank = np.argsort(-sums, kind="stable")
        sums, nodes = sums[rank], nodes[rank]
        spread = int(sums[0] - (sums[-1] if len(sums) == windows else 0))
        heapq.heappush(heap, (-spread, order, sums, nodes))
    _, _, sums, nodes = heap[0]
    window = np.zeros(node, np.int64)
    window[nodes] = np.arange(len(nodes))
    for new, x, y in reversed(merges):
        window[x] = window[y] = window[new]
    return window[1:len(sizes) + 1], sums


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of every piece, with no window over the capacity and few windows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    step = 1
    while True:
        window, sums = difference(sizes, windows)
        if sums[0] <= capacity:
            return window
        # As many more as the excess asks for: near-equal sums scale with 1 / windows.
        windows += max(step, int(windows * (sums[0] - capacity) / capacity / 2))
        step += 1


class Packer:
    """Packs the documents of one task, a stretch of pieces at a time."""

    def __init__(self, capacity: int, grain: int, stretch: int):
        self.capacity, self.grain, self.stretch = capacity, grain, stretch
        self.next, self.held, self.size = TaskContext.get().partitionId() << 40, [], 0

    def add(self, doc_id, ids: np.ndarray):
        """Take one document; yields rows of sequences that are complete."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield doc_id, start, self.capacity, ids[start:start + self.capacity].tobytes(), len(ids), self.next, 0
            self.next += 1
        start, part = whole, 1 << self.capacity.bit_length()
        while start < len(ids):
            while part > len(ids) - start and part > self.grain:
                part //= 2
            end = start + part if part > self.grain else len(ids)
            self.held.append((doc_id, start, end - start, ids[start:end].tobytes(), len(ids)))
            self.size += end - start
            start = end
        if self.size >= self.stretch * self.capacity:
            yield from self.flush()

    def flush(self):
        if self.held:
            sizes = np.array([p[2] for p in self.held])
            window = fill_windows(sizes, self.capacity)
            filled = {}
            for piece, w in zip(self.held, window.tolist()):
                yield (*piece, self.next + w, filled.get(w, 0))
                filled[w] = filled.get(w, 0) + piece[2]
            self.next += int(window.max()) + 1
        self.held, self.size = [], 0


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, grain: int = 16,
                   stretch: int = 128, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``ranks_path`` is the rank file of a byte-level BPE tokenizer, found under
    the same path on every executor. Each text's ids are followed by ``end_id``;
    a null or empty text is that id alone. Rows are pieces: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (unsigned 32-bit
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in it. Every
    row of the input is packed, repeated ones too. ``grain`` is a power of two:
    the last tokens of a document are not cut below twice that many.
    ``stretch`` windows are filled at once.
    """
    def run(stream):
        encode = rank_encoder(ranks_path)
        packer = Packer(capacity, grain, stretch)
        end = np.array([end_id], "<u4")
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                            ("offset", pa.int64())])
        table = lambda rows: pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)],
                                             schema=schema)
        for batch in batches(stream):
            ids, bounds = encode(batch.column("text"))
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                rows += packer.add(doc_id, np.concatenate((ids[bounds[i]:bounds[i + 1]], end)))
            if rows:
                yield table(rows)
        rows = list(packer.flush())
        if rows:
            yield table(rows)
    return identified(docs, id_col, text_col).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

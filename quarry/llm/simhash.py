"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in few bits. Links
are found through an inverted index over the bytes of the fingerprint: if at
most four bits differ, at least four of the eight bytes are equal. Entries are
keyed by three byte positions at once, chosen so that any four equal bytes hold
one of the triples; lists are then about 2**16 times shorter than those of
single bytes. For the fingerprints in one list the equal bytes are counted,
pairs under the guaranteed minimum are dropped, and the bit distance decides.

Equal fingerprints are merged before the search, and a list yields a spanning
forest of its links, not its pairs, so a large group of copies stays linear.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import batches, group_starts, identified, whole_groups
from quarry.operators.graph import component_labels
from quarry.session import stored, table_path

BYTES = 8
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Unsigned fingerprint of one text: the majority bit of its shingles' XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    width = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[width:].tolist())],
                      "<u8")
    count = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        count += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row.

    Texts with fewer words than a shingle are hashed whole; a null, empty or
    blank text has fingerprint zero.
    """
    def run(stream):
        for batch in batches(stream):
            marks = np.array([simhash(x.as_py(), shingle_words) for x in batch.column("text")], "<u8")
            yield pa.record_batch([batch.column("doc_id"), pa.array(marks.view(np.int64))],
                                  ["doc_id", "fingerprint"])
    return identified(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def index_masks(max_bits: int) -> tuple[list[int], int]:
    """Masks of the indexed byte positions, and how many bytes must be equal.

    At least 8 - max_bits bytes are equal, so every choice of that many byte
    positions must contain an indexed set; a greedy cover finds few such sets.
    """
    equal = BYTES - max_bits
    if equal < 1:
        raise ValueError("at most seven bits may differ")
    size = min(3, equal)
    left = {frozenset(c) for c in combinations(range(BYTES), equal)}
    masks = []
    while left:
        best = max(combinations(range(BYTES), size), key=lambda t: sum(set(t) <= c for c in left))
        left = {c for c in left if not set(best) <= c}
        masks.append(sum(0xFF << 8 * i for i in best))
    return masks, equal


def linked(marks: np.ndarray, one: np.ndarray | np.uint64, equal: int, max_bits: int) -> np.ndarray:
    """Which fingerprints share enough bytes with ``one`` and are near it."""
    differ = marks ^ one
    same = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1) >= equal
    same[same] = np.bitwise_count(differ[same]) <= max_bits
    return same


def forest(marks: np.ndarray, equal: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all that is linked among distinct fingerprints, one fewer than members.

    Breadth first: each reached fingerprint is compared only with those that
    no link has reached yet.
    """
    left, a, b = marks, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = linked(left, one, equal, max_bits)
            if near.any():
                found = left[near]
                a.append(np.full(len(found), one))
                b.append(found)
                queue.extend(found)
                left = left[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links_of_lists(equal: int, max_bits: int, small: int = 6):
    """Links within the lists of a partition that is sorted by list."""
    def solve(position: np.ndarray, entry: np.ndarray, marks: np.ndarray):
        start = group_starts([position, entry])
        size = np.diff(np.append(start, len(entry)))
        of = np.repeat(size, size)
        rank = np.arange(len(entry)) - np.repeat(start, size)
        for step in range(1, small):  # short lists: neighbours at each distance, all lists at once
            i = np.flatnonzero((of <= small) & (rank + step < of))
            near = linked(marks[i], marks[i + step], equal, max_bits)
            yield marks[i[near]], marks[i[near] + step]
        for k in np.flatnonzero(size > small):
            yield forest(marks[start[k]:start[k] + size[k]], equal, max_bits)

    def run(stream):
        for position, entry, marks in whole_groups(stream, 2):
            pairs = zip(*solve(position, entry, marks.view(np.uint64)))
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in pairs], ["a", "b"])
    return run


def _midpoint_links(entries: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links within very long lists, without comparing their members.

    Two fingerprints differ in at most ``max_bits`` bits exactly if changing
    half as many bits in each can make them equal. Every member is entered
    under all its variants with up to half the bits changed, outside the bytes
    that the list shares, and linked with the smallest member of each entry:
    linear in the members, and the minima are pre-aggregated.
    """
    half = (max_bits + 1) // 2
    flips = []
    for k, mask in enumerate(masks):
        free = [i for i in range(64) if not mask >> i & 1]
        for n in range(half + 1):
            flips += [(k, int(np.uint64(sum(1 << i for i in c)).astype(np.int64)))
                      for c in combinations(free, n)]
    table = F.broadcast(entries.sparkSession.createDataFrame(flips, "position int, flip long"))
    variants = (entries.join(table, "position")
                .select("position", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
                        "fingerprint"))
    least = variants.groupBy("position", "variant").agg(F.min("fingerprint").alias("a"))
    return (variants.join(least, ["position", "variant"])
            .where(F.col("a") != F.col("fingerprint"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
            .select("a", F.col("fingerprint").alias("b")).distinct())


def fingerprint_links(marks: DataFrame, max_bits: int = 4, long_list: int = 50_000) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that connect all within ``max_bits`` bits.

    ``marks`` holds each fingerprint once. A fingerprint reaches another through
    these pairs exactly if it does through all pairs within the distance.
    Index lists of more than ``long_list`` members, which would keep one task
    busy, are linked through midpoints instead; both ways find the same groups.
    """
    masks, equal = index_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(k).alias("position"),
                              F.col("fingerprint").bitwiseAND(
                                  F.lit(int(np.uint64(m).astype(np.int64)))).alias("entry"))
                     for k, m in enumerate(masks)])
    entries = marks.select(F.explode(keys).alias("k"), "fingerprint").select("k.*", "fingerprint")
    short = entries
    if marks.count() > long_list:  # else no list can be that long
        sizes = entries.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("size"))
        long = stored(sizes.where(F.col("size") > long_list).drop("size"), "long_lists")
        if not long.isEmpty():
            short = entries.join(long, ["position", "entry"], "left_anti")
            extra = _midpoint_links(entries.join(long, ["position", "entry"], "left_semi"),
                                    masks, max_bits)
            return _short_links(short, equal, max_bits).unionByName(extra)
    return _short_links(short, equal, max_bits)


def _short_links(entries: DataFrame, equal: int, max_bits: int) -> DataFrame:
    dealt = (entries.select("position", "entry", "fingerprint").repartition("position", "entry")
             .sortWithinPartitions("position", "entry", "fingerprint"))
    return dealt.mapInArrow(_links_of_lists(equal, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text",
                    long_list: int = 50_000) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fingerprint``, ``component_id``.

    Returns every input row once. ``fingerprint`` has 16 lowercase hex digits.
    ``component_id`` is the smallest id that can be reached over links, the
    row's own included; ids may repeat, and a null id only joins the group of
    its text (null if no row of the group has an id). An empty table gives an
    empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    marks = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "marks")
    labels = component_labels(fingerprint_links(marks.select("fingerprint"), max_bits, long_list))
    grouped = marks.join(labels, marks["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    roots = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(grouped.join(roots, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))

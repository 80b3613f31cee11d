"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from quarry.llm import simhash as sh


def reachable(ids, marks, bits):
    """Smallest id reachable from each row, by comparing all pairs."""
    marks, group = np.array(marks, np.uint64), list(range(len(ids)))
    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(marks[:i] ^ marks[i]) <= bits):
            group[top(i)] = top(int(j))
    least = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[top(i)] = min(x, least.get(top(i), x))
    return [least.get(top(i)) for i in range(len(ids))]


def test_fingerprint_takes_the_majority_of_shingle_bits():
    text = "The cat SAT on\tthe  mat again é".encode()
    words = [w.decode() for w in text.lower().split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert sh.simhash(text, 4) == want
    assert sh.simhash(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert sh.simhash(b" \n", 4) == sh.simhash(b"", 4) == 0


def test_any_guaranteed_bytes_hold_an_indexed_triple():
    for bits in range(1, 8):
        masks, equal = sh.index_masks(bits)
        rng = random.Random(bits)
        for _ in range(300):
            differ = sum(0xFF << 8 * i for i in rng.sample(range(8), 8 - equal))
            assert any(not m & differ for m in masks)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0]
    marks = set()
    for c in centres:  # balls of near fingerprints, one of them dense, and strangers
        for _ in range(150 if c == centres[0] else 12):
            marks.add(c ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(6)))))
    marks |= {rng.getrandbits(64) for _ in range(200)}
    marks = sorted(marks)
    rows = [(int(np.uint64(m).astype(np.int64)),) for m in marks]
    df = spark.createDataFrame(rows, "fingerprint long")
    want = reachable(range(len(marks)), marks, 4)
    for long_list in (50_000, 40):  # lists solved in place, and through midpoints
        links = sh.fingerprint_links(df, 4, long_list).collect()
        at = {r[0]: i for i, r in enumerate(rows)}
        group = list(range(len(rows)))
        def top(i):
            while group[i] != i:
                i = group[i]
            return i
        for a, b in links:
            i, j = sorted((top(at[a]), top(at[b])))
            group[j] = i
        assert [top(i) for i in range(len(rows))] == want


def test_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    # Made-up rows: nulls, blanks, repeated rows and ids, a near copy, an extra column.
    rows = [(5, base, "a"), (3, base + " tail", "b"), (5, base, "a"), (None, base, None), (9, None, None),
            (8, "", "x"), (7, " \t", "x"), (6, "other text altogether here", "y"), (6, "and one more text", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sh.near_duplicates(df).collect()
    marks = [sh.simhash((t or "").encode(), 4) for _, t, _ in rows]
    want = reachable([r[0] for r in rows], marks, 4)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, got), key=key) == sorted(
        ((r[0], f"{m:016x}", w) for r, m, w in zip(rows, marks, want)), key=key)
    assert sh.near_duplicates(df.limit(0)).count() == 0

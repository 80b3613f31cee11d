"""Texts cut into repeated units that a byte-level BPE tokenizer encodes on their own.

The split pattern of these tokenizers never lets a token run from a visible
character into white space, so a text may be cut before any single space or
line break between visible characters without changing its tokens. Such units
(mostly words with the space before them) repeat a lot: a batch is reduced to
its distinct units, these are encoded once, and the texts' ids are gathered.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

#: The pattern that the rank files of byte-level BPE tokenizers are made for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Bytes that are white space, or may begin a white space character of several bytes.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids, which are also the merge order."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_units(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All units of a batch of binary texts, and where each text's units begin and end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    padded = np.concatenate((np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)))
    at = np.flatnonzero((data == 32) | (data == 10))
    before, after = padded[at + 2], padded[at + 4]
    clear = ~_MAYBE_SPACE[after] & np.where(
        before < 128, ~_MAYBE_SPACE[before],
        (padded[at + 1] != 0xC2) & ((padded[at] < 0xE1) | (padded[at] > 0xE3)))
    begins = np.zeros(len(data) + 1, bool)
    begins[at[clear]] = True
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts, len(data)).astype(np.int32)
    units = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])
    return units.dictionary_encode(), np.searchsorted(starts, offsets)


class UnitIds:
    """Token ids of batches of texts, with a bounded memory of encoded units.

    ``encode`` turns a list of distinct units into one id list each. Units are
    kept until the memory is full; the frequent ones come early.
    """

    def __init__(self, encode, most_units: int = 700_000):
        self.encode, self.most, self.known = encode, most_units, {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, and where each text's ids begin and end."""
        units, bounds = cut_units(texts)
        distinct = units.dictionary.to_pylist()
        new = [u for u in distinct if u not in self.known]
        fresh = dict(zip(new, (array("I", ids).tobytes() for ids in self.encode(new))))
        self.known.update(islice(fresh.items(), max(self.most - len(self.known), 0)))
        coded = [self.known[u] if u in self.known else fresh[u] for u in distinct]
        flat = np.frombuffer(b"".join(coded), "<u4")
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        which = units.indices.to_numpy()
        length = size[which]
        end = np.cumsum(length)
        shift = (np.cumsum(size) - size)[which] - (end - length)
        ids = flat[np.arange(end[-1] if len(end) else 0) + np.repeat(shift, length)]
        return ids, np.concatenate(([0], end))[bounds]


@lru_cache(maxsize=1)
def rank_encoder(path: str) -> UnitIds:
    """The encoder of a rank file, kept by a Python worker from task to task."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=read_ranks(path))
    return UnitIds(lambda units: [encoding.encode_ordinary(u.decode()) for u in units])

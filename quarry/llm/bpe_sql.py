"""Byte-level BPE encoding and decoding as recursive SQL inside each partition.

Every Spark task keeps an in-memory DuckDB database with the tokenizer's merge
table. The distinct words of a batch become rows of tokens and positions; a
recursive query contracts each word's leftmost pair of lowest rank until no
word has a pair left to merge. Decoding joins ids with their bytes and
aggregates them in order. Words repeat, so the queries run over distinct words
and the documents are put together from them.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import batches, identified
from quarry.llm.units import SPLIT_PATTERN, cut_units, read_ranks
from quarry.session import table_path

#: Token ids of each word, in order. ``pieces`` holds one row for each byte.
ENCODE_SQL = """
WITH RECURSIVE merging(word, place, token, done) AS (
  SELECT word, place, token, false FROM pieces
  UNION ALL
  SELECT word, place, CASE WHEN pair = best THEN merged ELSE token END, best IS NULL
  FROM (
    SELECT *, min(pair) OVER (PARTITION BY word) AS best
    FROM (
      SELECT n.*, m.merged, m.merged::BIGINT << 32 | n.place AS pair,
             b.merged::BIGINT << 32 | n.place_before AS pair_before
      FROM (
        SELECT *, token::BIGINT << 32 | lead(token) OVER in_order AS pieces_here,
               lag(token::BIGINT) OVER in_order << 32 | token AS pieces_before,
               lag(place) OVER in_order AS place_before
        FROM merging WHERE NOT done WINDOW in_order AS (PARTITION BY word ORDER BY place)) n
      LEFT JOIN merges m ON m.pieces = n.pieces_here
      LEFT JOIN merges b ON b.pieces = n.pieces_before))
  WHERE best IS NULL OR pair_before IS DISTINCT FROM best)
SELECT word, list(token ORDER BY place) AS ids FROM merging WHERE done GROUP BY word ORDER BY word
"""

#: Bytes of each word's ids, as hexadecimal text.
DECODE_SQL = """
SELECT word, string_agg(t.bytes, '' ORDER BY c.place) AS bytes
FROM coded c JOIN tokens t USING (token) GROUP BY word ORDER BY word
"""


class SqlBpe:
    """A tokenizer's tables in DuckDB, and the words it has encoded lately."""

    def __init__(self, ranks_path: str, most_words: int = 1_000_000, at_once: int = 30_000):
        self.ranks = read_ranks(ranks_path)
        self.most, self.at_once, self.known = most_words, at_once, {}
        self.split = regex.compile(SPLIT_PATTERN)
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        merges = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        merges = pa.table([pa.array(c, pa.int64()) for c in zip(*merges)], ["pieces", "merged"])
        tokens = pa.table([pa.array(list(self.ranks.values()), pa.int32()),
                           pa.array([t.hex() for t in self.ranks])], ["token", "bytes"])
        for name, rows in (("merges", merges), ("tokens", tokens)):
            self.db.register("rows", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
            self.db.unregister("rows")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words that the split pattern has cut. A word that is a token is that token."""
        out = [[self.ranks[w]] if w in self.ranks else None for w in words]
        left = [i for i, ids in enumerate(out) if ids is None]
        left.sort(key=lambda i: len(words[i]))  # words of a chunk end after as many steps
        for k in range(0, len(left), self.at_once):
            chunk = left[k:k + self.at_once]
            size = np.fromiter((len(words[i]) for i in chunk), np.int64, len(chunk))
            start = np.repeat(np.cumsum(size) - size, size)
            pieces = pa.table({"word": np.repeat(np.arange(len(chunk), dtype=np.int32), size),
                               "place": (np.arange(size.sum()) - start).astype(np.int32),
                               "token": self.of_byte[np.frombuffer(b"".join(words[i] for i in chunk), np.uint8)]})
            for i, ids in zip(chunk, self._query(ENCODE_SQL, "pieces", pieces).column("ids").to_pylist()):
                out[i] = ids
        return out

    def decode(self, ids: list[list[int]]) -> list[bytes]:
        """The bytes of each list of ids; lists must not be empty."""
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        coded = pa.table({"word": np.repeat(np.arange(len(ids), dtype=np.int32), size),
                          "place": np.arange(size.sum(), dtype=np.int32),
                          "token": np.fromiter((t for x in ids for t in x), np.int32, int(size.sum()))})
        return [bytes.fromhex(b) for b in self._query(DECODE_SQL, "coded", coded).column("bytes").to_pylist()]

    def units(self, units: list[bytes]) -> list[tuple[int, str, bytes]]:
        """Number of ids, ids as text and decoded bytes of units of text.

        Words are kept for later batches until the memory is full; the frequent
        ones come early.
        """
        cut = [self.split.findall(u.decode()) for u in units]
        new = list({w for unit in cut for w in unit if w not in self.known})
        ids = self.encode([w.encode() for w in new]) if new else []
        fresh = dict(zip(new, zip(map(len, ids), (",".join(map(str, i)) for i in ids), self.decode(ids)))) if new else {}
        self.known.update(islice(fresh.items(), max(self.most - len(self.known), 0)))
        found = [[self.known.get(w) or fresh[w] for w in unit] for unit in cut]
        return [f[0] if len(f) == 1 else (sum(x[0] for x in f), ",".join([x[1] for x in f]), b"".join([x[2] for x in f]))
                for f in found]


@lru_cache(maxsize=1)
def sql_bpe(ranks_path: str) -> SqlBpe:
    """The tables of a rank file, kept by a Python worker from task to task."""
    return SqlBpe(ranks_path)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts, then decode the ids.

    ``ranks_path`` is a rank file that every executor finds under this path.
    Returns every row: ``doc_id``, ``n_tokens``, ``ids`` (decimal, with commas
    between) and ``decoded`` bytes. A null text is an empty one, without ids.
    Strings of special tokens in a text are ordinary text.
    """
    def run(stream):
        bpe = sql_bpe(ranks_path)
        for batch in batches(stream):
            units, bounds = cut_units(batch.column("text"))
            found = bpe.units(units.dictionary.to_pylist())
            which, ends = units.indices, pa.array(bounds, pa.int32())
            sizes = np.concatenate(([0], np.cumsum(np.array([f[0] for f in found], np.int64)[which.to_numpy()])))
            join = lambda k, kind, mark: pc.binary_join(pa.ListArray.from_arrays(
                ends, pa.array([f[k] for f in found], kind).take(which)), mark)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(sizes[bounds]), pa.int64()),
                                   join(1, pa.string(), ","), join(2, pa.binary(), b"")],
                                  ["doc_id", "n_tokens", "ids", "decoded"])
    return identified(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids string, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_and_decode(spark.read.parquet(table_path(data_dir, "documents")), path)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Recursive SQL encoding against the tokenizer library of the rank files."""

from __future__ import annotations

import os
import random
from collections import Counter

import tiktoken

from quarry.llm import bpe_sql as bs
from quarry.llm.units import SPLIT_PATTERN, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_the_library_and_decode_to_the_text(spark, odd_dir, small_dir):
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    rng = random.Random(8)
    # Made-up texts: white space runs, scripts, marks and strings of special tokens.
    alphabet = [*" \n\t\r　 \xa0\x1c\x85éßÀ中文абв🙂'12!$.strealn", "  ", "\n\n", "'re", "<|endoftext|>", "ation"]
    made = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)] + [None, "", "x" * 3000, " " * 500]
    for docs in (spark.createDataFrame([(i, t, 0) for i, t in enumerate(made)], "doc_id long, text string, ids int"),
                 *(spark.read.parquet(f"{d}/documents.parquet") for d in (odd_dir, small_dir))):
        want = Counter()
        for r in docs.select("doc_id", "text").collect():
            ids = encoding.encode_ordinary(r.text or "")
            want[r.doc_id, len(ids), ",".join(map(str, ids)), (r.text or "").encode()] += 1
        got = bs.encode_and_decode(docs, RANKS).collect()
        assert Counter((r.doc_id, r.n_tokens, r.ids, bytes(r.decoded)) for r in got) == want
    assert bs.encode_and_decode(docs.limit(0), RANKS).count() == 0

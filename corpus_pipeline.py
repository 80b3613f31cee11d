"""From raw documents to packed training sequences.

Toxic documents go, then exact copies and near copies; passages that an earlier
document has as well are cut out, and what is left is packed. Every stage takes
the documents that the one before it kept, writes them as Parquet and leaves
their columns as they are, except that cut texts get a new ``n_chars``.

Rows without an id pass the stages that compare documents by id; rows that
share an id are kept or dropped together. Null and empty texts pass as texts
without words. Further columns, whatever their names, stay with their rows up to
the packing. Long texts are never cut short; one task holds a text at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import DigestIndex, deduplicate, normalised
from quarry.llm.packing import pack_documents
from quarry.llm.passages import cut_passages, shared_passages
from quarry.llm.simhash import near_duplicates
from quarry.llm.toxicity import fit_toxicity
from quarry.session import scratch_path, stored, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, by a model of the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(model.score_of("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; texts that differ in white space only are copies."""
    found = deduplicate(docs, DigestIndex(spark, scratch_path(spark, "digest_index")))
    keys = stored(found.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
                  .where("kept").drop("kept"), "kept")
    digest = F.unhex(F.sha2(normalised(docs["text"]), 256))

    def among(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]) & (digest == some["digest"]), "left_semi")
    once, repeated = among(keys.where(keys["rows"] == 1)), keys.where(keys["rows"] > 1)
    if repeated.isEmpty():
        return once
    # Rows with one id and one text: the longest original, and one of equal ones.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    several = among(repeated).groupBy(F.col("doc_id"), F.unhex(F.sha2(normalised(F.col("text")), 256))).agg(
        F.max_by(row, F.char_length("text")).alias("r"))
    return once.unionByName(several.select("r.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"] == first["doc_id"], "left_semi").unionByName(docs.where("doc_id IS NULL"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has."""
    return cut_passages(docs, stored(shared_passages(docs), "passages")).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("passage_dedup", cut_shared_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

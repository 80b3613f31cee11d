"""How far the sources of one language differ in the words they use.

Equal texts of a language are collapsed first, with how often each source has
them, so a widely copied text is split into words only once. Word counts and
document frequencies are then weighted by those multiplicities.

Every source gives every kept word a smoothed share, also words it never uses,
so two sources differ in all kept words. Only words that a source does use are
ever listed: those of both sources are compared one by one, the rest through
the one share that all unused words of a source have in common.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored, table_path

#: ASCII letters (lower-cased) and everything beyond ASCII belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SLICE = 1 << 20
MOST_ENTRIES = 500_000


def word_slices(text: bytes):
    """The words of a text, in lists from about a megabyte of it each."""
    text, start = text.translate(WORD_BYTES), 0
    while start < len(text):
        stop = text.find(b" ", start + SLICE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def collapsed(docs: DataFrame) -> DataFrame:
    """Each distinct ``lang``, ``text`` once, with ``sources``: how many rows of which source."""
    marked = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (marked.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("rows"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "rows")).alias("sources")))
    texts = marked.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources")


def _word_counts(stream):
    """Counts and document frequencies by language, source and word, summed within the task."""
    def counted():
        names = [k for k, c in counts.items() for _ in c]
        words = [w for c in counts.values() for w in c]
        return pa.record_batch(
            [pa.array([n[0] for n in names], pa.string()), pa.array([n[1] for n in names], pa.string()),
             pa.array(words, pa.binary()), pa.array([n for c in counts.values() for n in c.values()], pa.int64()),
             pa.array([docs[k][w] for k, c in counts.items() for w in c], pa.int64())],
            ["lang", "source", "word", "uses", "docs"])
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in stream:
        for lang, text, sources in zip(*(batch.column(c) for c in ("lang", "text", "sources"))):
            lang, found = lang.as_py(), Counter()
            for words in word_slices(text.as_py()):
                found.update(words)
            for s in sources.as_py():
                uses, held, n = counts[lang, s["source"]], docs[lang, s["source"]], s["rows"]
                if n == 1:
                    uses.update(found)
                    held.update(found.keys())
                else:
                    for word, k in found.items():
                        uses[word] += k * n
                        held[word] += n
        if sum(map(len, counts.values())) > MOST_ENTRIES:
            yield counted()
            counts.clear()
            docs.clear()
    if counts:
        yield counted()


def share(uses: str, total: str, words: str) -> F.Column:
    """The smoothed share of a word in billionths, rounded down, plus one; in exact integers."""
    return F.expr(f"1 + ((1000000000 * CAST({uses} + 5 AS DECIMAL(20, 0))) div CAST({total} + 5 * {words} AS DECIMAL(20, 0)))")


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language with each other and with the language as a whole.

    Words are runs of letters (everything beyond ASCII counts as one), with A-Z
    lower-cased; a language keeps those in at least ``least_docs`` of its
    documents. Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``:

    * ``pair``: every other source of the language, by the sum of the
      differences between their shares over all kept words;
    * ``term``: the ``top`` words that the source uses more than its language does.

    Null texts, languages and sources count as empty strings; an empty table
    gives no rows, a source without words still has its pairs. Repeated rows
    count as often as they occur. Other columns are not read.
    """
    rows = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n)
                         for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    texts = collapsed(rows).select("lang", F.col("text").cast("binary").alias("text"), "sources")
    used = stored(texts.mapInArrow(_word_counts, "lang string, source string, word binary, uses long, docs long")
                  .groupBy("lang", "source", "word").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")),
                  "source_words")
    kept = stored(used.groupBy("lang", "word").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"))
                  .where(F.col("docs") >= least_docs).drop("docs"), "kept_words")
    here = used.join(kept, ["lang", "word"]).select("lang", "source", "word", "uses", "all_uses")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("all_uses").alias("lang_total"))
    totals = here.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = stored(rows.select("lang", "source").distinct().join(langs, "lang", "left")
                    .join(totals, ["lang", "source"], "left").na.fill(0, ["words", "lang_total", "total"])
                    .withColumn("unused", F.when(F.col("words") > 0, share("0", "total", "words")).otherwise(0)),
                    "sources")
    shares = stored(here.join(groups, ["lang", "source"]).select(
        "lang", "source", "word", "unused", share("uses", "total", "words").alias("p"),
        share("all_uses", "lang_total", "words").alias("q")), "shares")

    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                         F.col("word").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pair_values(shares, groups).withColumn("rank", F.row_number().over(order)).unionByName(terms)


def pair_values(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Every ordered pair of sources of a language with the sum of their differences.

    If neither source used any word, the sum would be ``words`` times the
    difference of their shares of unused words. Words that one of them uses
    correct that, and words that both use correct it once more. Many words of a
    source have the same share, so the first correction goes by distinct shares.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other"))
    base = F.abs(F.col("unused") - F.col("other"))
    pairs = groups.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", (F.col("words") * base).alias("value"))
    one = (shares.groupBy("lang", "source", "unused", "p").agg(F.count(F.lit(1)).alias("n"))
           .join(other, "lang").where("source <> item")
           .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (F.abs(F.col("p") - F.col("other")) - base)).alias("value")))
    # A list holds the sources of one word; pairs are summed as they are made.
    lists = shares.groupBy("lang", "word").agg(F.collect_list(F.struct("source", "p", "unused")).alias("l"))
    both = (lists.select("lang", "l", F.explode("l").alias("a")).select("lang", "a", F.explode("l").alias("b"))
            .where("a.source < b.source")
            .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
            .agg(F.sum(F.expr("abs(a.p - b.p) - abs(a.p - b.unused) - abs(b.p - a.unused) + abs(a.unused - b.unused)"))
                 .alias("value")))
    turned = lambda d: d.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    every = pairs.unionByName(one).unionByName(turned(one)).unionByName(both).unionByName(turned(both))
    return (every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of every language of the documents."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS row, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
         coalesce(source, '') AS source FROM documents),
w AS (
  SELECT row, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM d),
kept AS (SELECT lang, word, count(*) AS uses FROM w GROUP BY ALL HAVING count(DISTINCT row) >= 30),
v AS (SELECT lang, count(*) AS words, sum(uses) AS total FROM kept GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, word, count(*) AS uses FROM w JOIN kept USING (lang, word) GROUP BY ALL),
n AS (SELECT lang, source, sum(uses) AS total FROM c GROUP BY ALL),
p AS (
  SELECT g.lang, g.source, kept.word, coalesce(c.uses, 0) AS uses,
         1 + (1000000000 * (coalesce(c.uses, 0) + 5)::HUGEINT) // (coalesce(n.total, 0) + 5 * v.words) AS p,
         1 + (1000000000 * (kept.uses + 5)::HUGEINT) // (v.total + 5 * v.words) AS q
  FROM g JOIN kept USING (lang) JOIN v USING (lang) LEFT JOIN n USING (lang, source) LEFT JOIN c USING (lang, source, word)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y USING (lang, word)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, 'term' AS part, word AS item, p - q AS value FROM p WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= 50
"""

"""Line-first cleaning of web text with built-in functions only.

Every line is judged on its own: lines of navigation, symbols, shouting, text
without a sentence, and boilerplate are removed. A document that loses too much
of its text this way is rejected, and so is one that is too short or repeats
itself. Everything about a document is computed in its own row, so cleaning is
one scan without a shuffle, however the sources are spread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BOILERPLATE = (r"(?i)^\W*(licen[sc]ed under|copyright|©|all rights reserved|"
               r"(this (web)?site|we) uses? cookies|accept (all )?cookies|privacy policy|terms of (use|service)|"
               r"subscribe to|sign (in|up)|log ?in|share (this|on)|read more|click here)\b")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though it is used several times."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def count_of(text: Column, characters: str) -> Column:
    """Characters of a text that are among the given ones."""
    return F.char_length(text) - F.char_length(without(text, characters))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) != "")
    return let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words in windows that occur twice or more in the text, the first time included.

    Windows are compared by 64-bit hashes. Only texts with an equal pair sort
    them; the words covered follow from the gaps between the repeated windows.
    """
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = let(placed, lambda a: F.filter(a, lambda x, i: (
            (F.get(a, i - 1)["h"] == x["h"]) | F.coalesce(F.get(a, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        reach = let(places, lambda a: F.transform(a, lambda x, i: F.least(
            F.lit(window), F.coalesce(F.get(a, i + 1) - x, F.lit(window)))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)
    return F.when(F.size(words) < window, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def good_line(line: Column) -> Column:
    """Whether a line reads as text; lines without words do.

    Fails: a symbol or separator for every four words or more; two or more exclamation
    marks for every three words, or capitals only, in three words or more; eight words
    or more without any end of a sentence; boilerplate.
    """
    words = count_of(line, " ") + 1
    return ((4 * count_of(line, SYMBOLS) <= words)
            & ((words < 3) | ((3 * count_of(line, "!") < 2 * words)
                              & ((line != F.upper(line)) | (line == F.lower(line)))))
            & ((words < 8) | line.rlike("[.!?…。！？]"))
            & ~line.rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, most_lost: float = 0.5, least_words: int = 50,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every text line by line and judge what is left.

    Returns every row: ``doc_id``, the counts ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (under ``least_words`` words, or over half of them repeated),
    ``lost`` (share of word characters in removed lines), ``kept`` and
    ``clean_text``. A null text has no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    # The generator keeps the optimiser from repeating what a row computes once.
    found = rows.select("doc_id", F.inline(F.array(F.struct(
        let(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))
            ).alias("w"),
        F.char_length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(F.split("text", "\n"), good_line), "\n").alias("clean_text")))))
    left = F.char_length(without(F.col("clean_text"), WHITE_SPACE))
    judged = found.select(
        "doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        ((F.col("w.n_words") < least_words)
         | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words"))).alias("base_failed"),
        F.coalesce(1 - F.try_divide(left, F.col("word_chars")), F.lit(0.0)).alias("lost"), "clean_text")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    found = clean_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "lost")

"""Groups of words that are spelling variants of each other.

Two words are near if one edit of one letter turns one into the other.  To find such pairs
without comparing all words, letters are mapped to a few symbols.  An edit of a word is then an
edit of its reduced form, or changes nothing there, and a reduced form has few possible edits:
each word looks itself up under all of them, and what it meets is verified letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.tables import text_table
from qadump.operators.staging import staged, totals

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of words: a to z and the accented ones of Latin-1.
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
#: Symbols of the reduced alphabet.  Eight keep the edits of a word below 150 and still tell
#: most words apart.
SYMBOLS = "01234567"


def word_runs(text: Column, least: int = 1) -> Column:
    """All longest runs of letters in ``text`` with at least ``least`` of them, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, UPPER, LOWER))


def reduced(word: Column) -> Column:
    """The word with each letter mapped to a symbol by its code point."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def one_edit_forms(form: Column) -> Column:
    """Hashes of a reduced word and of all strings of symbols that are one edit away from it."""
    symbols = F.array(*[F.lit(s) for s in SYMBOLS])
    length = F.length(form)

    def edits(first: int, last: Column, skipped: int, middle) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(first), last), lambda i: F.transform(middle, lambda s: F.xxhash64(
            F.concat(F.substring(form, F.lit(1), i - 1), s, F.substring(form, i + skipped, length))))))

    deleted = edits(1, length, 1, F.array(F.lit("")))
    replaced = edits(1, length, 1, symbols)  # by the same symbol too, which gives the word itself
    inserted = edits(1, length + 1, 0, symbols)
    return F.array_distinct(F.concat(deleted, replaced, inserted))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: each ordered pair of words in ``vocabulary`` (``word, n``) one edit apart."""
    words = vocabulary.select("word", "n", reduced(F.col("word")).alias("form"))
    forms = words.select(F.xxhash64("form").alias("form"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    looked_up = words.select("word", F.explode(one_edit_forms(F.col("form"))).alias("form"))
    return looked_up.join(forms, "form").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def group_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``vocabulary`` (``word, n``).

    ``n_near`` counts the words one edit away.  A word's ``form`` is the most frequent of them
    (of equal ones the first by code points), if it is at least ``ratio`` times as frequent as
    the word.  ``root`` is where the forms lead to in the end, or the word itself if it has none.
    Words are distinct and not NULL.
    """
    vocabulary = staged(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    held = staged(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    # Each round doubles the steps that a root is away, and forms only lead to words that are
    # `ratio` times as frequent, so a few rounds reach the end of every chain.
    roots = held.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not totals(moved, n=F.count(F.when(F.col("moved"), 1))).n:
            break
    return held.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of the words with enough letters that occur often enough in the column ``word``."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def document_words(documents: DataFrame, least_letters: int = 6) -> DataFrame:
    """``doc_id, word``: one row for each run of letters in the whole texts, NULL and empty ones having none.

    Shorter runs are left out, and other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), F.explode(word_runs(F.col("text"), least_letters)).alias("word"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the longer words of all documents."""
    return group_variants(count_words(document_words(text_table(spark, folder, "documents"))))

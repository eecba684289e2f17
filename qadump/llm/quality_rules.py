"""Quality rules whose cutoffs come from labelled documents, with a bound on false rejections.

Each rule rejects documents whose score reaches a cutoff.  One half of the labelled documents
chooses each language's cutoffs and ranks its rules by their use.  The other half then tests the
first rule, the first two together, and so on.  Rules are added as long as an exact binomial
bound shows that all of them together reject at most a stated share of the good documents.
Since the order is fixed before the test, only the number of languages divides the error
probability, and the statements for all languages hold together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.llm.tables import text_table
from qadump.operators.staging import staged

#: All rules together may reject this share of the good documents of a language ...
MAX_FALSE_REJECTION = 0.05
#: ... and all languages keep to that with this probability at least.
CONFIDENCE = 0.95
#: Rejected junk that one rejected good document must be worth in the labels.
JUNK_PER_GOOD = 20
#: Documents a cutoff must reject in the labels to be used.
MIN_REJECTED = 3

_SPACE = r"[\x09-\x0D ]+"
_SPACES = "concat_ws('', char(32), char(9), char(10), char(11), char(12), char(13))"

#: Scores by rule, from 0 to 1000; more is worse.
RULES = {
    "symbols": "1000 * n_symbols / greatest(word_chars, 1)",
    "repeated_words": "1000 * n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "1000 * n_dup_lines / greatest(n_lines, 1)",
    "long_words": "40 * word_chars / greatest(n_words, 1)",
    "short_words": "1000 - 40 * word_chars / greatest(n_words, 1)",
    "capitals": "1000 * n_capitals / greatest(word_chars, 1)",
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in runs of three words that the text has twice or more."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(r: Column) -> Column:
        # Hashes sorted with their place in the lowest bits: equal runs become neighbours.
        size = F.pow(F.lit(2), F.length(F.bin(F.size(r)))).cast("long")
        placed = F.sort_array(F.transform(r, lambda h, i: h - F.pmod(h, size) + i))
        return _let(placed, lambda p: _let(size, lambda n: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(p, lambda x, i: same(r, n, x, F.get(p, i - 1)) | same(r, n, x, F.get(p, i + 1))),
            lambda x: F.array(*[F.pmod(x, n) + step for step in range(3)])))))))

    def same(r: Column, size: Column, x: Column, y: Column) -> Column:
        return F.coalesce(F.get(r, F.pmod(x, size).cast("int")) == F.get(r, F.pmod(y, size).cast("int")), F.lit(False))

    return F.when(F.size(words) < 4, 0).otherwise(_let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))).cast("long")


def measure(rows: DataFrame) -> DataFrame:
    """``rows`` with counts of its column ``text``, from which the rules take their scores."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.expr(f"trim(BOTH {_SPACES} FROM coalesce(text, ''))")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D ]"))
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
                                           F.length(F.array_join(w, "")).cast("long").alias("word_chars")))
    lined = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                           (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return rows.withColumns({
        "counts": counts, "lined": lined,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }).select("*", "counts.*", "lined.*").drop("counts", "lined")


def _scores() -> Column:
    return F.array(*[F.expr(f"CAST(greatest(0, least(1000, {rule})) AS INT)") for rule in RULES.values()])


def _stratum(lang: Column) -> Column:
    """A two-letter language code, or 'other': at most 677 values."""
    code = F.lower(F.coalesce(lang.cast("string"), F.lit("")))
    return F.when(code.rlike("^[a-z]{2}$"), code).otherwise("other")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum, cutoffs``: per language the cutoffs of the rules in use, by number of the rule.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad documents.  A language
    with too few labelled good documents for the bound has no cutoffs.
    """
    truth = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = staged(measured.select("doc_id", "stratum", "scores").join(truth, "doc_id").withColumn(
        "held_out", F.xxhash64("doc_id") % 2 == 0), "labelled")

    # At most 1,001 values per rule and language.
    values = marked.where("not held_out").select("stratum", "quality", F.posexplode("scores").alias("rule", "score")).groupBy(
        "stratum", "rule", "score").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("score"))
    values = values.select("*", F.sum("good").over(above).alias("good_out"), F.sum("bad").over(above).alias("bad_out"),
                           F.lead("score").over(above).alias("below"))
    worth = F.col("bad_out") - JUNK_PER_GOOD * F.col("good_out")
    # The cutoff lies halfway to the next value that was seen.
    cutoff = F.ceil((F.col("score") + F.coalesce("below", "score")) / 2).cast("int")
    best = values.where((worth > 0) & (F.col("bad_out") >= MIN_REJECTED)).groupBy("stratum", "rule").agg(
        F.max(F.struct(worth.alias("worth"), "score", cutoff.alias("cutoff"))).alias("best"))
    ranked = best.groupBy("stratum").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("best.worth")).alias("order"), "rule", "best.cutoff"))).alias("ranked"))

    # How many held-out good documents the first rule rejects, the first two, and so on.
    place = F.array_position(F.transform("ranked", lambda c: F.get("scores", c["rule"]) >= c["cutoff"]), True)
    tests = marked.where("held_out and quality = 1").join(F.broadcast(ranked), "stratum").withColumn("place", place).groupBy(
        "stratum").agg(F.count(F.lit(1)).alias("n"), F.first("ranked").alias("ranked"), F.array(
            *[F.count_if(F.col("place").between(1, i + 1)) for i in range(len(RULES))]).alias("good_out"))
    error = (1 - confidence) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    odds = F.log(F.lit(max_false_rejection / (1 - max_false_rejection)))
    n = F.col("n").cast("double")
    # The largest k such that k or fewer rejections among n good documents would be less
    # likely than the error, if the rules rejected the stated share.
    start = F.struct((n * F.log(F.lit(1 - max_false_rejection))).alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).alias("k"))

    def step(state: Column, i: Column) -> Column:
        total = state["sum"] + F.exp(state["term"])
        return F.struct((state["term"] + F.log((n - i) / (i + 1)) + odds).alias("term"), total.alias("sum"),
                        F.when(total <= F.col("error"), i).otherwise(state["k"]).alias("k"))

    allowed = tests.withColumn("error", error).withColumn(
        "k", F.aggregate(F.sequence(F.lit(0), (n * max_false_rejection).cast("int")), start, step)["k"])
    used = F.slice("ranked", F.lit(1), F.size(F.filter("good_out", lambda out: out <= F.col("k"))))
    return allowed.select("stratum", F.map_from_entries(F.transform(
        used, lambda c: F.struct(c["rule"], c["cutoff"]))).alias("cutoffs"))


def judge_documents(documents: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each row of ``documents`` as the struct ``row``, with its counts and two verdicts.

    ``row`` has the columns named by ``keep``, which are written to shared storage on the way.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of their words in
    repeated runs of three words; ``kept`` is false for these and for documents that a rule
    rejects.  A NULL or empty text has no words.  A document without a language is judged
    with all others whose language is not a two-letter code.  Rows that repeat are judged
    alike, and with no labels only the base rules apply.
    """
    rows = documents.select(F.struct(*keep).alias("row"), "doc_id", "text", _stratum(F.col("lang")).alias("stratum"))
    measured = staged(measure(rows).withColumn("scores", _scores()).drop("text"), "measures")
    cutoffs = fit_cutoffs(measured, labels)
    rejected = F.exists(F.map_entries("cutoffs"), lambda c: F.col("scores")[c["key"]] >= c["value"])
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.join(F.broadcast(cutoffs), "stratum", "left").withColumn("base_failed", base).withColumn(
        "kept", ~base & ~F.coalesce(rejected, F.lit(False)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    documents = text_table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_documents(documents, text_table(spark, folder, "labels"), keep=("doc_id",))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "stratum", "scores")

"""Secrets in documents: random keys and tokens, told from harmless long strings by a forest.

Patterns find all strings that could be a key, and all values assigned to a secret's name.  Most such strings in real text are paths,
names, numbers or checksums, so a random forest looks at each one's length, character
transitions and dictionary words, and at the words around it.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.tables import text_table
from qadump.operators.staging import staged

#: How the keys of well-known services begin.
KEY_PREFIX = "A(?:KIA|SIA|GPA|IDA|ROA|Iza)|gh[oprsu]_|github_pat_|glpat-|[prs]k[_-]|xox[a-z]-|hf_|npm_|eyJ"
#: Strings that could be a key: 16 or more letters, digits and joining signs, with a digit or a known prefix.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|{KEY_PREFIX})[A-Za-z0-9+/_-]{{16,}}={{0,2}}"
#: Shorter secrets are replaced only where they are assigned, since they may be part of other words.
SHORT = 8
#: Documents whose words the labelled findings are made of, at most.
TRAINING_DOCUMENTS = 500
#: Where fewer documents have enough words of A-Z, words of the dictionary stand in for the rest.
LEAST_DOCUMENTS = 100
#: A finding with at least this probability is a secret.
THRESHOLD = 0.5
REDACTED = "[SECRET]"

#: Words whose neighbours are secrets, and words whose neighbours are other long strings.
SECRET_NAMES = "secret|token|passw|passphrase|api.?key|access.?key|private.?key|auth|credential|bearer|signature"
#: A value assigned to such a word: the name with what follows it, and the value, in quotes or up to white space.
ASSIGNED = (rf"(?i)((?:{SECRET_NAMES})[\w-]{{0,60}}[\"']?\]?\s{{0,20}}(?:=>|:=|[:=])\s{{0,20}})"
            r"(\"[^\"\n]+\"|'[^'\n]+'|[^\s\"']*[^\s\"',;.)\]}>])")
OTHER_NAMES = "commit|sha|md5|checksum|digest|hash|uuid|guid|version|build|revision|phone|card|isbn|http|www|href|src|path|file|id\\b"
#: Words that names, paths and placeholders are made of.
DICTIONARY = ("about|access|account|address|admin|alpha|android|assets|audio|backup|beta|blog|board|book|build|cache|case|"
              "category|change|class|client|code|comment|common|component|config|content|count|create|current|data|date|"
              "debug|default|demo|detail|device|docs|document|download|dummy|edit|email|error|event|example|export|field|"
              "file|filter|final|folder|format|forum|function|gallery|group|guide|handler|header|help|home|html|http|image|"
              "images|import|index|info|input|item|java|javascript|june|july|label|language|large|latest|library|link|list|"
              "local|login|main|manager|media|member|menu|message|method|model|module|month|name|network|news|node|note|"
              "number|object|offset|order|output|package|page|param|part|password|patch|photo|placeholder|plugin|point|post|"
              "preview|print|private|product|profile|project|public|python|query|read|record|release|report|request|resource|"
              "response|result|review|sample|screen|script|search|section|select|server|service|session|setting|size|small|"
              "source|start|state|static|status|store|string|style|support|system|table|target|template|test|text|theme|"
              "thread|time|title|tool|topic|type|update|upload|user|value|version|video|view|week|widget|window|world|year")

FEATURES = {
    "length": "least(length(value), 100)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    # Character transitions: between kinds of characters, and between vowels and consonants.
    "kind_changes": "regexp_count(value, '(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])') / length(value)",
    "case_changes": "regexp_count(value, '(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])') / length(value)",
    "syllables": "regexp_count(lower(value), '[aeiou](?=[b-df-hj-np-tv-z])') / length(value)",
    "longest_word": "coalesce(array_max(transform(split(value, '[^A-Za-z]+'), x -> length(x))), 0) / length(value)",
    "repeats": r"regexp_count(value, '(.)(?=\\1)') / length(value)",
    "dictionary": f"length(regexp_replace(regexp_replace(lower(value), '({DICTIONARY})', ''), '[^a-z]', '')) / length(value)",
    "hexadecimal": r"CAST(value rlike '^([0-9a-f]+|[0-9A-F]+)$' AS INT)",
    "symbols": "regexp_count(value, '[^A-Za-z0-9/_+=-]') / length(value)",
    "code": r"CAST(value rlike '[(){}<>\\[\\]]|[a-z][.][a-z]|^[*.xX-]+$' AS INT)",
    "known_prefix": f"CAST(value rlike '^({KEY_PREFIX})' AS INT)",
    "path": "regexp_count(value, '[/_-]') / length(value)",
    "named_secret": f"CAST(lower(before) rlike '{SECRET_NAMES}' AS INT)",
    "named_other": f"CAST(lower(before) rlike '{OTHER_NAMES}' AS INT)",
    "assigned": "CAST(before rlike '[=:]\\\\s*[\"\\']?$' AS INT)",
    "followed": "CAST(after rlike '^[/.@]|^\\\\s*[0-9]' AS INT)",
}


def find_candidates(rows: DataFrame) -> DataFrame:
    """``doc_id, value, before, after`` for each string in the column ``text`` that could be a key.

    ``before`` holds the two words before the string's own and what that word has before it.
    Values assigned to a secret's name are found whatever their length and characters; for
    them it holds the name and the sign between.
    """
    words = F.split(F.col("text"), r"[\x09-\x0D ]+")
    near = F.transform(F.array(words), lambda w: F.filter(F.transform(w, lambda x, i: F.when(x.rlike(CANDIDATE), F.struct(
        x.alias("word"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1), F.lit("")).alias("before"),
        F.coalesce(F.get(w, i + 1), F.lit("")).alias("after")))), lambda x: x.isNotNull()))[0]
    hits = rows.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.explode(near).alias("near")).select(
        "doc_id", "near.*", F.explode(F.regexp_extract_all("near.word", F.lit(CANDIDATE), F.lit(0))).alias("value"))
    keys = hits.select("doc_id", "value", F.concat("before", F.expr("left(word, locate(value, word) - 1)")).alias("before"),
                       F.concat(F.expr("substr(word, locate(value, word) + length(value))"), F.lit(" "), "after").alias("after"))
    pairs = rows.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0))).alias("pair")).select(
        "doc_id", F.regexp_extract("pair", ASSIGNED, 1).alias("name"), F.regexp_extract("pair", ASSIGNED, 2).alias("given"))
    quote = F.regexp_extract("given", "^[\"']", 0)
    assigned = pairs.select("doc_id", F.regexp_replace("given", "^[\"']|[\"']$", "").alias("value"),
                            F.concat("name", quote).alias("before"), F.concat(quote, F.lit(" ")).alias("after"))
    # Those that are a key as a whole are among the keys already.
    return keys.unionByName(assigned.where(F.regexp_extract("value", CANDIDATE, 0) != F.col("value")))


def labelled_findings(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``value, before, after, label``: findings with known labels, made of the documents' words.

    Secrets are random strings in the usual alphabets, mostly beside a word that names them.
    The others are names, paths, numbers and checksums beside ordinary words, and words,
    small numbers and code assigned to a secret's name.  There are always some of each, even
    without documents.
    """
    words = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), r"[^A-Za-z]+"), lambda w: F.length(w).between(2, 12))
    source = staged(documents.select(words.alias("w")).where("size(w) >= 8").limit(max_documents).select(
        F.slice("w", 1, 8).alias("w")), "words")
    rng, spare = random.Random(1), [w for w in DICTIONARY.split("|") if len(w) <= 12]
    missing = [(rng.sample(spare, 8),) for _ in range(LEAST_DOCUMENTS - source.count())]
    source = source.unionByName(documents.sparkSession.createDataFrame(missing, "w array<string>"))
    r = source.select("*", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("i")).withColumn(
        "h", F.sha2(F.concat_ws(" ", F.col("i").cast("string"), F.slice("w", 1, 8)), 256))
    pick = "CAST(conv(substr(h, 60, 4), 16, 10) AS INT)"
    code = "array('None', 'null', 'true', 'False', '********', '<password>', 'YOUR_PASSWORD', 'xxxx', 'getpass()', '${PASSWORD}')"
    value = f"""CASE i
        WHEN 1 THEN left(h, 40) WHEN 2 THEN left(h, 32) WHEN 3 THEN upper(left(h, 40))
        WHEN 4 THEN left(translate(base64(unhex(h)), '+/=', 'xyz'), 24)
        WHEN 5 THEN left(base64(unhex(h)), 40) WHEN 6 THEN concat('sk_', left(translate(base64(unhex(h)), '+/=', 'abc'), 32))
        WHEN 7 THEN left(h, 40)
        WHEN 8 THEN concat_ws('-', w[0], w[1], w[2], w[3], '2019')
        WHEN 9 THEN concat('/', w[0], '/', w[1], '/', w[2], '/', w[3], '/img', left(translate(h, 'abcdef', '123456'), 3))
        WHEN 10 THEN left(translate(h, 'abcdef', '012345'), 16)
        WHEN 11 THEN concat(w[0], '_', w[1], initcap(w[2]), initcap(w[3]), initcap(w[4]), '2')
        WHEN 12 THEN concat(repeat(left(h, 1), 12), '12345678')
        WHEN 13 THEN concat('AKIA', translate(left(h, 16), '0123456789abcdef', 'QWXZRTYPSDFGHJKL'))
        WHEN 14 THEN concat(translate(initcap(concat(w[0], w[1])), 'aeo', '430'), substr('!&#$%@*?', 1 + {pick} % 8, 1), {pick} % 10)
        WHEN 15 THEN left(translate(base64(unhex(h)), '+/=', '!$#'), 8 + {pick} % 7)
        WHEN 16 THEN concat(w[0], w[1], {pick} % 1000)
        WHEN 17 THEN IF({pick} % 2 = 0, w[2], initcap(w[2]))
        WHEN 18 THEN {code}[{pick} % 10]
        WHEN 19 THEN concat(w[0], IF({pick} % 2 = 0, '.', '_'), w[1], IF({pick} % 3 = 0, concat('(', w[2]), ''))
        ELSE CAST({pick} % 5000 AS STRING) END"""
    names = "array('token', 'secret', 'api_key', 'password', 'auth', 'access_key', w[5], 'credential')"
    others = "array('commit', 'sha1', 'checksum', 'md5', 'revision', 'digest')"
    before = f"""CASE WHEN i <= 6 OR i > 12 THEN concat({names}[{pick} % 8], IF({pick} % 3 = 0, ': ', ' = '), IF({pick} % 2 = 0, '"', ''))
        WHEN i = 7 THEN concat(w[6], ' ', {others}[{pick} % 6], ' ')
        ELSE concat(w[6], ' ', w[7], IF({pick} % 4 = 0, ' = ', ' ')) END"""
    return r.select(F.expr(value).alias("value"), F.expr(before).alias("before"), F.expr("concat(' ', w[7])").alias("after"),
                    F.expr("CAST(i <= 6 OR i BETWEEN 13 AND 16 AS DOUBLE)").alias("label"), "i").where(
                        "length(value) >= 16 OR i > 12").drop("i")


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.select("*", *[F.expr(f"CAST({e} AS DOUBLE)").alias(f"f_{name}") for name, e in FEATURES.items()])


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel:
    """A random forest fitted on findings with a ``label``."""
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, probabilityCol="p", rawPredictionCol="raw")
    fitted = Pipeline(stages=[assembler, forest]).fit(_with_features(findings))
    # A copy leaves out the training summary, which would be sent to all tasks with its data.
    return PipelineModel([stage.copy() for stage in fitted.stages])


def score_findings(findings: DataFrame, model: PipelineModel) -> DataFrame:
    """``findings`` with ``probability``, that of being a secret."""
    return model.transform(_with_features(findings)).select(
        *findings.columns, F.get(vector_to_array("p"), F.lit(1)).alias("probability"))


def find_secrets(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id, value, before, after, probability, is_secret``: all candidates in ``documents``.

    Documents without a candidate, with an empty or a NULL text, have no row; a string that
    occurs again has one row each time.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return score_findings(find_candidates(rows), model).withColumn("is_secret", F.col("probability") >= THRESHOLD)


def redact_secrets(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``documents`` with each secret in the column ``text`` replaced by ``[SECRET]``.

    All rows and columns stay; ``n_chars`` is counted again where there is one.
    """
    key = F.xxhash64("doc_id", "text")
    found = score_findings(find_candidates(documents.select(key.alias("doc_id"), "text")), model)
    # Longer secrets first, so that none is cut by a shorter one inside it.
    secrets = found.where(F.col("probability") >= THRESHOLD).groupBy(F.col("doc_id").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value", F.when(
            F.length("value") < SHORT, F.col("before")).otherwise("").alias("at"))), asc=False).alias("found"))
    text = F.when(F.col("s.found").isNull(), F.col("row.text")).otherwise(F.aggregate(
        F.col("s.found"), F.col("row.text"), lambda t, s: F.replace(
            t, F.concat(s["at"], s["value"]), F.concat(s["at"], F.lit(REDACTED)))))
    joined = documents.select(F.struct("*").alias("row"), key.alias("key")).join(staged(secrets, "secrets").alias("s"), "key", "left")
    out = joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out


def trained_forest(documents: DataFrame) -> PipelineModel:
    """A forest fitted on findings made of the words of ``documents``."""
    return fit_forest(staged(labelled_findings(documents), "findings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of all documents, each with the forest's verdict; values only as digests."""
    documents = text_table(spark, folder, "documents")
    return find_secrets(documents, trained_forest(documents)).select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "before", "probability",
        "is_secret")

"""Credentials in texts: a random forest sorts real secrets from look-alikes.

Candidates are unbroken runs of at least 16 characters of the kind that keys and tokens are
made of, with a digit among them, and whatever is assigned to the name of a credential, of any
length and kind. The forest sees a candidate's length, how its characters
change kind, how much of it is made of dictionary words, the path of its document and the
words next to it. It learns from labelled findings. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm import shared

CONTEXT_CHARS = 60
DICTIONARY_WORDS = 300
REPORT_FROM = 0.5
MASK = "[secret]"
SEED = 11

# Words that name a credential, a harmless identifier, and places that hold examples.
CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api[_-]?key|apikey|access[_-]?key|private[_-]?key|credential|auth|bearer"
IDENTIFIER_WORDS = "commit|sha1|sha256|md5|checksum|digest|hash|uuid|guid|revision|etag|isbn|order|invoice|phone|card|account|version"
EXAMPLE_PATHS = "test|example|sample|mock|fixture|doc"

# An assigned value ends at its closing quote or, without quotes, at white space or a separator.
# The cheap looks back come first, as they are tried at every character. `=` only pads a token's end.
_ASSIGNED = (r"(?<=[:=\s\"'])(?<=[:=][\s\"']{0,4})" + rf"(?<=(?i:{CREDENTIAL_WORDS})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?)"
             + r"(?:(?<=[\"'])[^\"'\n]++|[^\s\"'<>,;&]++)")
_TOKEN = r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*+[0-9])[A-Za-z0-9_+/\-]{16,}+={0,2}"
CANDIDATE = f"{_ASSIGNED}|{_TOKEN}"


def _count(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)).cast("double")


def _has(value: Column, pattern: str) -> Column:
    return F.coalesce(F.lower(value).rlike(pattern), F.lit(False)).cast("double")


def _described(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Feature columns of findings (value, before, after, path)."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    size = F.length(value).cast("double")
    words = "|".join(dictionary) or "(?!)"
    columns = {
        "f_length": F.least(size, F.lit(200.0)),
        "f_digits": _count(value, "[0-9]") / size,
        "f_upper": _count(value, "[A-Z]") / size,
        "f_symbols": _count(value, "[^A-Za-z0-9]") / size,
        "f_letter_digit": _count(value, "(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]") / size,
        "f_case_change": _count(value, "(?<=[a-z])[A-Z]") / size,
        "f_repeats": _count(value, r"(.)\1") / size,
        "f_dictionary": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / size,
        "f_credential_before": _has(before, rf"({CREDENTIAL_WORDS})[\"']?\s*[:=]?>?\s*[\"']?$"),
        "f_credential_near": _has(F.concat_ws(" ", before, after), CREDENTIAL_WORDS),
        "f_identifier_before": _has(before, rf"({IDENTIFIER_WORDS})[^a-z]*$"),
        "f_assigned": _has(before, r"[:=]\s*[\"']?$"),
        "f_quoted": _has(before, r"[\"']$"),
        "f_example_path": _has(F.col("path"), EXAMPLE_PATHS),
    }
    return findings.withColumns(columns)


def _assembler(frame: DataFrame) -> VectorAssembler:
    return VectorAssembler(inputCols=[c for c in frame.columns if c.startswith("f_")], outputCol="features", handleInvalid="keep")


def starter_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to start from when none were collected yet: value, before, after,
    path, is_secret. All are invented from hashes of row numbers, in the shapes that
    credentials and their usual look-alikes have."""
    n = F.col("id")
    digest = F.sha2(n.cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "x")
    pick = lambda salt, *options: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    digits = F.translate(F.substring(digest, 1, 24), "abcdef", "123456")
    long_word = F.concat(pick(1, "internationalization", "configurationManager", "responsibilities", "documentation-page"), F.substring(digits, 1, 2))
    uuid = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4), F.substring(digest, 17, 4), F.substring(digest, 21, 12))
    secret = F.pmod(n, F.lit(2)) == 0
    kind = F.pmod(F.floor(n / 2), F.lit(10))
    letters = F.translate(digest, "0123456789abcdef", "aeiousrtnlmdpchb")
    phrase = F.concat(F.substring(letters, 1, 5), *[F.initcap(F.substring(letters, at, 5)) for at in (6, 11, 16)])
    short = F.initcap(F.concat(F.substring(letters, 1, 4), F.substring(mixed, 1, 4), pick(10, "1", "7!", "#3", "")))
    no_value = pick(11, "required", "your", "none", "null", "true", "the", "optional", "string", "expired", "missing", "is", "and", "not")
    stand_in = pick(12, "${TOKEN}", "$SECRET", "{{ password }}", "********", "xxxxxxxx", "%s", "os.environ", "get_token()", "settings.SECRET")
    value = (F.when(secret & (kind < 3), F.substring(digest, 1, 40)).when(secret & (kind == 3), F.base64(F.unhex(F.substring(digest, 1, 32))))
             .when(secret & (kind == 4), F.concat(pick(2, "key_live_", "pat_", "AK"), F.substring(mixed, 1, 24))).when(secret & (kind == 5), F.substring(mixed, 1, 20))
             .when(secret & (kind < 8), short).when(secret, phrase).when(kind.isin(6, 7), no_value).when(kind > 7, stand_in)
             .when(kind == 0, F.substring(digest, 1, 40)).when(kind == 1, uuid).when(kind == 2, F.substring(digits, 1, 16))
             .when(kind == 3, long_word).when(kind == 4, F.concat(F.lit("/assets/img/"), F.substring(digits, 1, 8))).otherwise(F.repeat(F.lit("x1"), 12)))
    name = pick(3, "token", "secret", "password", "api_key", "access_key", "auth token", "client secret")
    filler = pick(4, "set the ", "in the file ", "", "then use ", "of this ")
    before = (F.when(secret, F.concat(filler, name, pick(5, ' = "', "=", ": ", ' : "', " = '", " ")))
              .when(kind == 0, F.concat(filler, pick(6, "commit ", "sha1: ", "checksum = ", "digest=", "revision ")))
              .when(kind == 2, F.concat(filler, pick(7, "card ", "order ", "phone ", "the ", "account = ")))
              .when(kind >= 5, F.concat(filler, name, pick(5, ' = "', "=", ": ", ' : "', " = '", " = "))).otherwise(filler))
    return spark.range(rows).select(value.alias("value"), before.alias("before"), pick(8, '" and', " then", "", "\n").alias("after"),
                                    pick(9, "src0", "config/app", "pages/docs", "tests/unit").alias("path"), secret.cast("double").alias("is_secret"))


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent plain words of at least four letters, counted over all texts."""
    each = docs.select(F.explode(F.split(F.lower("text"), "[ \n]")).alias("word"))
    counts = each.groupBy("word").count().where(r"word rlike '^[a-z]{4,20}$'")
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


def train(findings: DataFrame, known_words: list[str]) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: value, before, after, path, is_secret (0 or 1)."""
    rows = _described(findings.where("value is not null and is_secret in (0, 1)"), known_words)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=40, maxDepth=8, seed=SEED)
    return forest.fit(_assembler(rows).transform(rows))


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, start (characters before it), value, before, after, path of each candidate."""
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.col(path).cast("string").alias("path"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("around"))
    # Only the ends of the text between candidates go on.
    around = F.transform("around", lambda x: F.struct(F.length(x).alias("size"), F.right(x, F.lit(CONTEXT_CHARS)).alias("end"), F.left(x, F.lit(CONTEXT_CHARS)).alias("begin")))
    rows = rows.withColumn("around", around).select("doc_id", "path", F.posexplode(F.arrays_zip("values", F.slice("around", F.lit(1), F.size("values")).alias("left"), F.slice("around", F.lit(2), F.size("values")).alias("right"))).alias("nth", "x"))
    ahead = Window.partitionBy("doc_id").orderBy("nth")
    until = F.sum(F.col("x.left.size") + F.length("x.values")).over(ahead) - F.length("x.values")
    return rows.select("doc_id", until.alias("start"), F.col("x.values").alias("value"), F.col("x.left.end").alias("before"), F.col("x.right.begin").alias("after"), "path")


def scan(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", report_from: float = REPORT_FROM) -> DataFrame:
    """The secrets in all texts: doc_id, start, value, probability.

    `findings` are labelled findings to learn from, by default the invented starter set.
    `path` names the column with a document's place; it may hold nulls. Null and empty texts
    have no secrets, repeated rows report theirs each time under the same doc_id, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared.prepare(spark)
    words = dictionary(docs)
    model = train(findings if findings is not None else starter_findings(spark), words)
    rows = _described(candidates(docs, path), words)
    scored = model.transform(_assembler(rows).transform(rows)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= report_from).select(F.col("doc_id").cast("long").alias("doc_id"), "start", "value", "probability")


def mask(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with every found secret replaced by MASK; other columns stay."""
    values = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("found_values")).checkpoint()
    small = values.limit(shared.BROADCAST_ROWS // 10 + 1).count() <= shared.BROADCAST_ROWS // 10
    clean = F.aggregate(F.coalesce("found_values", F.array().cast("array<string>")), F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK)))
    return docs.join(F.broadcast(values) if small else values, "doc_id", "left").withColumn("text", clean).select(*docs.columns)

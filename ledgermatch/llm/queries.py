"""Each training-data operator applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import bpe, filteraudit, neardup, packing, quality, records, secrets, topk, urlrules, vectors, vptree, whitening
from ledgermatch.llm.tokens import tokenizer_file
from ledgermatch.session import scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_STEP = 100
# (verdict, host, path) of the rules that the crawl's pages are judged by.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
URL_VERDICTS_SQL = r"""
WITH rules(verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id, coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
best AS (
    SELECT page_id, max_by(site || start, length(site || start)) AS rule, max_by(verdict, length(site || start)) AS verdict
    FROM parts JOIN rules ON ('.' || host) LIKE ('%.' || site) AND starts_with(path, start)
    GROUP BY page_id)
SELECT p.page_id, p.host, p.path, b.rule, coalesce(b.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN best b USING (page_id)
"""
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS (
    SELECT part, len(words) < 50 AS a, 100 * len(list_distinct(words)) < 65 * len(words) AS b,
           100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) AS c, regexp_matches(text, '[#$%&*|]') AS d,
           doc_id > min(doc_id) OVER (PARTITION BY text) AS e,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM texts LEFT JOIN labels USING (doc_id)),
patterns AS (
    SELECT part, a::INT + 2 * b::INT + 4 * c::INT + 8 * d::INT + 16 * e::INT AS fails, count(*) AS n,
           count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 4, 8, 16]) AS bit),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE a.bit + b.bit + c.bit + d.bit + e.bit = 31 AND a.bit | b.bit | c.bit | d.bit | e.bit = 31),
steps AS (
    SELECT filter_order, step, own.bit,
           (SELECT coalesce(sum(bit), 0)::INT FROM letters WHERE contains(filter_order[1:step - 1], letter)) AS earlier
    FROM orders, range(1, 6) r(step) JOIN letters own ON own.letter = filter_order[step]),
counted AS (
    SELECT part, filter_order, step::INT AS step, bit,
           coalesce(sum(n) FILTER (fails & (earlier | bit) = 0), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails & earlier = 0 AND fails & bit > 0), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails & earlier > 0 AND fails & bit > 0), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails = bit), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails & earlier = 0 AND fails & bit > 0), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails & earlier = 0 AND fails & bit > 0), 0)::BIGINT AS toxic_lost
    FROM patterns, steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, bit)::BIGINT AS shapley
FROM counted
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text they decode to."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    rows = table(spark, data_dir, "embeddings")
    return vptree.nearest(rows, rows.where(f"vec_id % {QUERY_STEP} = 0"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    rows = table(spark, data_dir, "embeddings")
    return topk.highest(rows, rows.where(f"vec_id % {QUERY_STEP} = 0"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report each one's place, read from the files."""
    files = records.write_records(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), scratch_path(spark, "token-records"))
    return records.token_spans(files)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its site."""
    return quality.score(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials that stand in the documents."""
    return secrets.scan(table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the url rules on every page."""
    return urlrules.judge(table(spark, data_dir, "pages"), urlrules.rule_table(spark, URL_RULES))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight directions in which the embeddings vary most.

    Entries are first turned into whole numbers, so that sums over all rows are exact:
    `deviation` is the squared distance from the mean, times the squared number of rows (null
    where it doesn't fit a long).
    """
    rows = vectors.usable(table(spark, data_dir, "embeddings"), keep_zero=True)
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: (F.floor(x * 1024) + 100_000).cast("double")))
    model = whitening.fit(rows)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    gaps = F.zip_with(F.col("embedding").cast("array<long>"), sums, lambda x, s: x * F.lit(model.count) - s)
    return whitening.whiten(rows, model).select(
        "vec_id", F.lit(model.count).cast("long").alias("n"), F.aggregate(gaps, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d))).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
        F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>").alias("shares"), F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.get("shares", "place").alias("explained"), "identity_error")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    tested = filteraudit.test_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), scratch_path(spark, "term-matrix"))
    return filteraudit.every_order(tested, "part", tuple("ABCDE"))

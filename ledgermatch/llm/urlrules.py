"""Allow and block rules for web addresses, applied by a sorted sweep.

A rule is a host and a path prefix. It fits the host and all its subdomains where the
address's path starts with the rule's. Written as one key, the host's labels in reverse
followed by the path (`com.example/en/`), a rule is the interval of all keys that start with
its own, and intervals either nest or lie apart. An address gives one key for each end of its
host that some rule names: `www.example.com/en/1` gives `com/en/1` and `com.example/en/1`.

Rule starts, rule ends and addresses are sorted together. The number of rules begun and not
ended is the height of the stack of active rules, and the rule on top is the last one that
began at this height. Only SQL functions and windows are used.

The sweep runs in as many shards as there are shuffle partitions. A host end named by a large
share of all addresses (`com`) takes a like share of the shards, each with a copy of its rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm import shared
from ledgermatch.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A short list of (verdict, host, path) as a table of rules."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("verdict", "host", "path"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _key(site: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(site, r"\.")), "."), path).cast("binary")


def _sweep(events: DataFrame) -> DataFrame:
    """Events with `top`, the innermost rule active at each one."""
    def upto(*by: str):
        return Window.partitionBy(*by).orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)

    return (events.withColumn("height", F.sum("step").over(upto("shard")))
            .withColumn("top", F.last("rule", ignorenulls=True).over(upto("shard", "height"))))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every row of `pages` (page_id, url) as page_id, host, path, rule, verdict.

    `rules` has host, path and verdict. The fitting rule with the most characters wins, among
    equals the one with the longer host; of one rule with two verdicts, `block` wins. Where no
    rule fits, `rule` is null and the verdict is `default`. A url that is null or holds no ://
    has an empty host and path, which no rule fits; rules without a host fit nothing. Repeated
    rows stay, other columns are left out, and an empty table gives an empty one.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    rules = (rules.select(F.translate("host", _UPPER, _LOWER).alias("site"), F.coalesce("path", F.lit("")).alias("start"), "verdict")
             .where("site <> ''").groupBy("site", "start").agg(F.max("verdict").alias("verdict")).checkpoint())
    labels = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 0
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    nobody = F.lit(None).cast("struct<size:int,site:string,start:string,verdict:string>")

    ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]).cast("array<string>"))
    named = shared.keep_matching(pages.withColumn("site", F.explode(ends)), rules.select("site").distinct().checkpoint(), "site")
    busy = named.groupBy("site").count().checkpoint()
    total = busy.agg(F.sum("count")).first()[0] or 1
    shards = shared.partitions(spark)
    # A site's share of the shards, rounded up, so that no shard gets much more than the others.
    wide = busy.select("site", F.ceil(F.col("count") * shards / total).alias("wide")).where("wide > 1").checkpoint()
    few = wide.count() <= shared.BROADCAST_ROWS

    def dealt(rows: DataFrame, turn: Column) -> DataFrame:
        wide_of = F.coalesce("wide", F.lit(1))
        return (rows.join(F.broadcast(wide) if few else wide, "site", "left").withColumn("part_no", turn(wide_of))
                .withColumn("shard", F.pmod(F.pmod(F.xxhash64("site"), F.lit(shards)) + F.col("part_no"), F.lit(shards))).drop("wide", "part_no"))

    rule = F.struct((F.length("site") + F.length("start")).alias("size"), "site", "start", "verdict")
    copies = dealt(rules, lambda wide_of: F.explode(F.sequence(F.lit(0).cast("long"), wide_of - 1)))
    edges = copies.select("shard", rule.alias("rule"), _key(F.col("site"), F.col("start")).alias("first"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("step"))
    # No text holds the byte FF, so this key follows all that start with the rule's.
    last = F.concat("first", F.lit(b"\xff"))
    edges = edges.select("shard", F.when(F.col("step") == 1, F.col("first")).otherwise(last).alias("key"), F.lit(0).alias("turn"), "step",
                         F.when(F.col("step") == 1, F.col("rule")).alias("rule"))
    points = dealt(named, lambda wide_of: F.pmod(F.xxhash64("page_id", "path"), wide_of))
    points = points.select("shard", _key(F.col("site"), F.col("path")).alias("key"), F.lit(1).alias("turn"), F.lit(0).alias("step"), nobody.alias("rule"), "page_id", "host", "path")
    fits = _sweep(edges.unionByName(points, allowMissingColumns=True)).where("turn = 1").select("page_id", "host", "path", F.col("top"), F.lit(0).alias("rows"))

    every = pages.select("page_id", "host", "path", nobody.alias("top"), F.lit(1).alias("rows"))
    best = fits.unionByName(every).groupBy("page_id", "host", "path").agg(F.max("top").alias("top"), F.sum("rows").alias("rows"))
    return (best.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("page_id", "host", "path", F.concat("top.site", "top.start").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")))

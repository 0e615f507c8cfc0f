"""Judge URLs by allow and block rules with a sorted sweep.

A rule names a host and a path prefix; it fits the host and all its
subdomains.  With the host's labels reversed (``com.example.www``), all URLs
under a rule lie in one interval of the sorted order, and intervals are
either nested or apart.  Pages and rules are therefore sorted together and
swept once: each rule carries the stack of rules open at its place, and a page
takes the stack of the rule it passed last, keeping those it really lies in.

As subdomains come before the path in this order, there is one sweep for each
number of host labels that rules have.  Each sorts pages and rules into ranges of
about equal size, sweeps all ranges at once, and hands the rule that is open at the
end of a range on to the next.  Pages of one host, or rules of one, may fill many
ranges, and no rule is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path prefix, verdict.
CORPUS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url) -> tuple:
    """Columns of a URL's host (A-Z in lower case) and path; both empty
    without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _top(host, labels: int):
    """The last ``labels`` labels of a host, reversed; NULL if it has fewer."""
    parts = F.reverse(F.split(host, r"\."))
    return F.when(F.size(parts) >= labels, F.array_join(F.slice(parts, 1, labels), "."))


def with_stacks(rules: DataFrame) -> DataFrame:
    """One row per distinct rule with the rules of its host that enclose it.

    ``rules`` has host, path and verdict; rules with a NULL are left out, and
    of contradicting ones the block counts.
    """
    known = rules.dropna(subset=["host", "path", "verdict"]).groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    prefixes = known.select("host", "path", F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("outer"))
    outer = known.select("host", F.col("path").alias("outer"), F.struct(F.length("path").alias("n"), F.col("path"), F.concat("host", "path").alias("rule"), "verdict").alias("entry"))
    return prefixes.join(outer, ["host", "outer"]).groupBy("host", "path").agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (page_id, url).

    The longest fitting rule wins; pages that no rule fits get ``default``
    and a NULL rule.  NULL or odd URLs have an empty host and fit no rule;
    repeated rows are judged each; columns other than these two are ignored.
    """
    host, path = url_parts(F.col("url"))
    stacks = materialize(with_stacks(rules).withColumn("labels", F.size(F.split("host", r"\."))), "rule-stacks")
    none = F.lit(None).cast("struct<n:int,rule:string,verdict:string>")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), none.alias("best"))
    for labels in sorted(r[0] for r in stacks.select("labels").distinct().collect()):
        judged = _sweep(judged, stacks.where(F.col("labels") == labels), labels)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _sweep(pages: DataFrame, stacks: DataFrame, labels: int) -> DataFrame:
    """``pages`` with ``best`` replaced where a rule of hosts with ``labels`` labels
    fits and is longer."""
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = _top(F.col("host"), labels)
    rules = stacks.select(top.alias("key"), "path", F.struct(top.alias("key"), "stack").alias("opened"))
    rows = pages.withColumn("key", top).unionByName(rules, allowMissingColumns=True)
    # Rules precede the pages at the same place; ids split the pages of one URL.
    order = [F.col("key"), F.col("path"), F.col("opened").isNull(), F.col("page_id")]
    ranged = rows.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id())
    # Written, so that both uses see the same ranges.
    ranged = materialize(ranged, "url-ranges")
    sweep = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: the rules open at their ends fit in one task.
    ends = ranged.where("opened is not null").groupBy("slice").agg(F.max_by("opened", F.struct("key", "path")).alias("last"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    spread = pages.sparkSession.range(slices).select(F.col("id").cast("int").alias("slice")).join(ends, "slice", "left")
    carried = spread.select("slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    rows = ranged.withColumn("open", F.last("opened", ignorenulls=True).over(sweep)).join(F.broadcast(carried), "slice")
    rows = rows.where("opened is null").withColumn("open", F.coalesce("open", "carried"))
    inside = F.get(F.filter(F.col("open.stack"), lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    found = F.when(F.col("open.key") == F.col("key"), inside)
    fits = F.when(found.isNotNull(), F.struct(F.length(found["rule"]).alias("n"), found["rule"].alias("rule"), found["verdict"].alias("verdict")))
    return rows.select("page_id", "host", "path", F.greatest("best", fits).alias("best"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every crawled page's URL by ``CORPUS_RULES``."""
    rows = [F.struct(*(F.lit(v).alias(name) for v, name in zip(rule, ("host", "path", "verdict")))) for rule in CORPUS_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)

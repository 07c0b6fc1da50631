"""Allow and block rules for URLs by host and path prefix, matched as a range join on reversed hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: (host, path prefix, verdict)
PRODUCTION_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                    ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Canonical key: labels reversed, each followed by a dot, so a host's subdomains share its key as a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _segments(rules: DataFrame) -> DataFrame:
    """Cut the key line where a rule's interval opens or closes; each segment keeps the stack of open rules.

    A host's keys lie from its own key up to the same key ending in ``/``, the character after the dot.
    Intervals of different hosts are nested or disjoint. Returns start and stack (array of structs).
    """
    hosts = (rules.withColumn("open", host_key(F.col("host")))
             .withColumn("close", F.expr("concat(substring(open, 1, length(open) - 1), '/')"))
             .groupBy("open", "close")
             .agg(F.collect_list(F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                                          "host", "path", "verdict")).alias("held")))
    cuts = hosts.select(F.explode(F.array("open", "close")).alias("start")).distinct()
    # a rule covers the cut's host exactly when its key is one of the cut's dot-ended prefixes
    labels = F.split("start", r"\.")
    prefixes = cuts.select("start", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("open"))
    open_rules = (prefixes.join(hosts, "open", "left").where("start >= open AND start < close")
                  .groupBy("start").agg(F.flatten(F.collect_list("held")).alias("stack")))
    return cuts.join(open_rules, "start", "left")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               parts: int = 32, copies: int = 4) -> DataFrame:
    """Judge each row's URL by the longest rule whose host and path prefix fit it.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the URL's path
    starts with the rule's path; the longest host and path together wins, then the longer host.

    Rules become intervals of reversed-host keys. URLs and the points where the stack of open rules
    changes are sorted together, and a sweep hands each URL the last stack before it. The key line is cut
    into ``parts`` ranges at quantiles of a bounded sample of keys, and each range is swept in ``copies``
    independent shares of the URLs, so one host with most of the rows still spreads over several tasks.

    Returns all columns of ``pages`` (an own host, path, rule or verdict is replaced) and host, path, rule
    (host and path of the winner, null if none fits) and verdict (``default`` if none fits). A null URL or
    one without ``://`` has an empty host and path. Repeated rows stay.
    """
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    mixed = [c for c, kind in pages.dtypes if c in keep and "map<" not in kind and kind != "variant"]
    keyed = pages.select(F.struct(*keep).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                         F.xxhash64(*mixed).alias("mix")).withColumn("key", host_key(F.col("host")))
    segments = _segments(rules)
    sample = [r.key for r in keyed.select("key", "mix").orderBy("mix").limit(50 * parts).select("key").collect()]
    edges = sorted({k for k in sorted(sample)[50::50]})
    edge_list = F.array(*map(F.lit, edges)) if edges else F.expr("CAST(array() AS array<string>)")
    place = lambda key: F.size(F.filter(edge_list, lambda e: e <= key))
    shares = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))

    # each range starts with the last segment of the ranges before it
    starts = segments.select(place(F.col("start")).alias("range"), "start", "stack")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pages.sparkSession.range(len(edges) + 1).select(F.col("id").cast("int").alias("range"))
               .join(starts.groupBy("range").agg(F.max_by(F.struct("start", "stack"), "start").alias("s")), "range", "left")
               .withColumn("s", F.last("s", ignorenulls=True).over(before)).where("s IS NOT NULL")
               .select("range", "s.start", "s.stack"))
    sweep = starts.union(carried).select("range", shares.alias("share"), F.col("start").alias("key"), F.lit(0).alias("kind"),
                                         F.coalesce("stack", F.expr("array()")).alias("stack"))
    urls = keyed.select(place(F.col("key")).alias("range"), F.pmod("mix", F.lit(copies)).cast("int").alias("share"), "key",
                        F.lit(1).alias("kind"), "page", "host", "path")
    order = Window.partitionBy("range", "share").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = (urls.unionByName(sweep, allowMissingColumns=True)
              .withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("kind = 1"))
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["path"]))
    best = merged.withColumn("best", F.array_max(fits))
    return best.select("page.*", "host", "path", F.concat("best.host", "best.path").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the production rules for every page: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PRODUCTION_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts by testing every rule against every page.
JUDGE_PAGES_SQL = r"""
WITH rules(h, p, v) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                               ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '') AS host_raw,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
hosts AS (SELECT page_id, path, translate(host_raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts),
fits AS (
  SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(v, length(h || p)) AS verdict
  FROM hosts JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM hosts LEFT JOIN fits USING (page_id)
"""

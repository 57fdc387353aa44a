"""URL filter with a tree of path templates per host.

Paths are trees of segments. Segments that vary, such as article numbers and titles, become
wildcards, so that pages of one kind share a template. Every page has a label: the verdict of a
rule for hosts and paths if one fits, else whether its url has a word of unwanted sites.
Branches of a host with statistically similar shares of unwanted pages are merged, and their templates are
rejected if the merged share, smoothed towards the host's, is high. Rules always decide about the pages they fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.shared import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path, verdict. A rule fits the host and its subdomains; the longest one that fits counts.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Words in urls of gambling, adult, medicine, advertising, spam and piracy sites.
UNWANTED_WORDS = (
    "bet bets betting bingo blackjack casino casinos gambling jackpot poker roulette slots"
    " adult camgirls escort escorts hentai nude porn porno sex xxx"
    " cialis pills viagra"
    " ads adserver adserving banners clickbait doorway popunder spam tracker"
    " cracked crackz keygen torrent torrents warez"
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every host with rules, its and its parent domains' rules, the longest first."""
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> array_join(slice(split(host, '[.]'), n, 999), '.'))")
    own = rules.select(
        F.substring_index("rule", "/", 1).alias("suffix"), "rule", "verdict", F.expr("substring(rule, instr(rule, '/'))").alias("start")
    )
    return (
        hosts.select("host").distinct().withColumn("suffix", F.explode(suffixes)).join(own, "suffix")
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "start", "rule", "verdict")), asc=False).alias("rules"))
    )


def path_shape(path: Column) -> Column:
    """The segments of a path, joined by ``/``, with ``*`` for each that holds a number."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.array_join(F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/")


def has_unwanted_word(url: Column, words: str = UNWANTED_WORDS) -> Column:
    """Whether one of the words stands in the url by itself, between characters other than letters."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.array(*map(F.lit, words.split())))


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], often: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once and in ``n`` at least its number of rows.

    Keys that hold more than one row in ``often`` would fill a task each. There are fewer than
    ``often`` of them, so they are broadcast, and only the rows of the other keys are shuffled.
    """
    table = stored(table)
    least = (table.agg(F.sum("n")).first()[0] or 0) / often
    frequent = table.where(F.col("n") > least)
    marked = rows.join(F.broadcast(frequent), keys, "left")
    others = marked.where("n is null").select(rows.columns).join(table.where(F.col("n") <= least), keys)
    return marked.where("n is not null").unionByName(others).drop("n")


def path_templates(shapes: DataFrame, least_pages: int = 4) -> DataFrame:
    """``shapes`` (``host, shape, n`` and others) with their ``template``.

    A segment that fewer than ``least_pages`` pages of the host have at its depth, such as an
    article's title, is a wildcard like a number. Segments at any depth are told apart.
    """
    nodes = shapes.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    values = nodes.groupBy("host", "depth", "segment").agg(F.sum("n").alias("n"))
    named = join_counted(nodes.drop("n"), values.withColumn("name", F.when(F.col("n") < least_pages, "*").otherwise(F.col("segment"))), ["host", "depth", "segment"])
    templates = named.groupBy("host", "shape").agg(F.array_join(F.sort_array(F.collect_list(F.struct("depth", "name"))).getField("name"), "/").alias("template"))
    return shapes.join(templates, ["host", "shape"])


def rejected_templates(pages: DataFrame, smoothing: float = 2.0, least_purity: float = 0.8, bands: int = 8) -> DataFrame:
    """Templates to reject, from ``host, template``, ``n`` pages and the ``unwanted`` ones of these.

    The share of unwanted pages of a template is smoothed towards its host's, so that few pages do
    not set it apart. Branches of a host with similar shares are merged: those in the same of
    ``bands`` bands of the share's arc sine, on which chance moves all shares alike. A merged branch
    is rejected if its share, smoothed towards that of its host, is at least ``least_purity``.
    """
    def share(usual: str) -> Column:
        return (F.col("unwanted") + smoothing * F.col(usual)) / (F.col("n") + smoothing)

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("unwanted").alias("unwanted"))

    branches = stored(totals(pages, "host", "template"))
    overall = totals(branches).select((F.col("unwanted") / F.col("n")).alias("usual"))  # one row
    hosts = totals(branches, "host").join(F.broadcast(overall)).select("host", "n", share("usual").alias("host_share"))
    placed = join_counted(branches.withColumnRenamed("n", "pages"), hosts, ["host"]).withColumnRenamed("pages", "n")
    band = F.floor(F.asin(F.sqrt(share("host_share"))) / (math.pi / 2) * bands)
    placed = stored(placed.withColumn("band", F.least(band, F.lit(bands - 1))))
    merged = totals(placed, "host", "band", "host_share").select("host", "band", "n", (share("host_share") >= least_purity).alias("rejected"))
    return join_counted(placed.select("host", "band", "template"), merged, ["host", "band"]).where("rejected").select("host", "template")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", unwanted_words: str = UNWANTED_WORDS) -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``template``.

    ``rules`` has ``rule`` (host and path, as in ``example.com/de/``) and ``verdict`` (``allow`` or ``block``). They decide about the pages
    that they fit. All others get the verdict of their template: a page without one of the ``unwanted_words`` in host and path
    is blocked among many that have one, and a page with one stays on a clean site.
    A url that is null or has no ``://`` has an empty host and path and is allowed. Existing columns of the new names are replaced.
    """
    pages = pages.drop(*{"host", "path", "rule", "verdict", "template"} - {url_col})
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    paths = stored(pages.groupBy("host", "path").agg(F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"))
    fitting = F.expr("get(filter(rules, r -> startswith(path, r.start)), 0)")
    hosts = hosts.join(host_rules(hosts, rules), "host", "left")
    labelled = join_counted(paths.withColumnRenamed("n", "pages"), hosts, ["host"]).withColumns({"fit": fitting, "shape": path_shape(F.col("path"))}).drop("rules")
    labelled = stored(labelled)
    unwanted = F.coalesce(F.col("fit.verdict") == "block", has_unwanted_word(F.concat_ws("/", "host", "path"), unwanted_words))
    shapes = labelled.groupBy("host", "shape").agg(F.sum("pages").alias("n"), F.sum(F.when(unwanted, F.col("pages")).otherwise(0)).alias("unwanted"))
    templates = stored(path_templates(stored(shapes)))
    rejected = rejected_templates(templates.where("host != ''")).withColumn("rejected", F.lit("block"))
    verdicts = templates.join(rejected, ["host", "template"], "left").select("host", "shape", "template", "rejected", "n")
    judged = join_counted(labelled.drop("pages"), verdicts, ["host", "shape"]).select(
        "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "rejected", F.lit("allow")).alias("verdict"), "template"
    )
    return pages.join(judged, ["host", "path"]).select(*pages.columns, "rule", "verdict", "template")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path and verdict of every page's url, by ``RULES`` and the templates of all urls."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).drop("url")

"""Allow or block URLs: explicit rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from the small labelled table below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host and path): a rule fits its host, all subdomains and every path that starts with its path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Invented addresses of kinds that a text corpus leaves out: gambling, adult, pharmacy, advertising, link farms.
BLOCKED_URLS = (
    "casino-royal.test/play", "www.casino-online.test/slots/12", "best-casino.test/win", "poker-casino.test/en/bonus",
    "win-jackpot.test/", "slots-win.test/spin/3", "free-bets-today.test/odds", "sports-bets.test/en/44", "bets-online.test/live",
    "blog.bets-free.test/de/9", "adult-video.test/", "www.adult-dating.test/new", "xxx-adult.test/en/1", "adult-cams.test/fr/7",
    "hot-xxx.test/video/8", "porn-tube.test/", "free-porn.test/en/2", "cheap-meds.test/order", "pills-online.test/buy",
    "www.cheap-viagra.test/en/5", "diet-pills.test/offer", "cheap-pharmacy.test/pills", "buy-pills.test/de/31", "spam-links.test/a",
    "link-farm.test/page/77", "seo-farm.test/links", "www.spam-site.test/en/3", "m.spam-mail.test/fr/4", "ads-server.test/click",
    "track-ads.test/pixel", "click-track.test/id/9", "ads-banner.test/en/6", "m.ads-network.test/es/8", "tracking-ads.test/c",
    "payday-loans.test/apply", "replica-watches.test/sale", "free-download-crack.test/keygen", "get-rich-quick.test/now",
)

#: Invented addresses of ordinary sites.
ALLOWED_URLS = (
    "news.test/en/2041.html", "www.library.test/catalog/12", "blog.gardening.test/de/roses", "science.test/articles/88",
    "m.weather.test/fr/paris", "history-museum.test/exhibits", "www.university.test/en/courses/7", "recipes.test/es/sopa.html",
    "docs.software.test/guide/3", "travel.test/en/14571", "blog.thornton.test/en/45561.html", "www.theater.test/de/112",
    "m.therapy.test/en/30", "football.test/fr/992/", "city-council.test/minutes/5", "www.hospital.test/en/visit",
    "poems.test/es/1204", "blog.mathematics.test/en/8", "train-times.test/de/417.html", "www.national-park.test/fr/21",
    "thatcher.test/en/39", "shannon.test/de/5077", "m.nation.test/en/81/", "tension.test/fr/26803", "blog.bleton.test/es/62",
    "www.ingrid.test/en/700", "hearth.test/de/91.html", "antoine.test/fr/1220", "m.ender.test/es/6", "www.easton.test/en/3408",
    "blog.station.test/de/17593", "school.test/en/timetable", "farmers-market.test/en/9", "www.chess-club.test/fr/44",
    "open-data.test/sets/12", "blog.old-books.test/en/3", "news-archive.test/de/2011", "m.film-review.test/en/77",
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, lower-cased in A-Z, and the path without query and fragment; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.lit(2**31 - 1))).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(rules: Sequence[tuple[str, str]], host: str, path: str) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((F.col(host) == site) | F.col(host).endswith("." + site)) & F.col(path).startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _grams(address: str) -> Column:
    """All three- to five-character pieces of an address."""
    def of(n: int) -> Column:
        last = F.greatest(F.length(address) - (n - 1), F.lit(0))
        starts = F.slice(F.sequence(F.lit(1), last + 1), 1, last)
        return F.transform(starts, lambda i: F.substring(F.col(address), i, F.lit(n)))

    return F.concat(*[of(n) for n in (3, 4, 5)])


def train_url_classifier(labelled: DataFrame, features: int = 1 << 14, certainty: float = 0.75) -> PipelineModel:
    """Fit the classifier on (address: host and path, label: 1 to block, else 0).

    It blocks from a probability of ``certainty`` on: an address made of pieces
    that no labelled one has stays near one half and is let through.
    """
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=100, threshold=certainty)
    return Pipeline(stages=[hashed, regression]).fit(labelled.withColumn("grams", _grams("address")))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, ...).

    A URL that is null or has no ``://`` has an empty host and path and gets
    the classifier's verdict on an empty address. Repeated rows are judged each
    time; other columns are ignored.
    """
    host, path = host_and_path("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("ruled", matching_rule(rules, "host", "path")).withColumn("address", F.concat("host", "path"))
    scored = model.transform(ruled.withColumn("grams", _grams("address")))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", learned).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page URLs to keep."""
    rows = [(url, 1.0) for url in BLOCKED_URLS] + [(url, 0.0) for url in ALLOWED_URLS]
    model = train_url_classifier(spark.createDataFrame(rows, "address string, label double"))
    return judge_urls(read_table(spark, folder, "pages"), model)

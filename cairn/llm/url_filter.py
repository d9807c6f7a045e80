"""URL filter: host and path rules, then logistic regression on hashed character n-grams.

Everything runs as built-in functions and Spark ML stages, without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import load

#: Host and path prefix, and whether their urls are allowed. The longest that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
GRAM_SIZES = (3, 4, 5)
PLACES = 1 << 14
BLOCK_FROM = 0.5

#: Invented site names that teach the model what to block: shops for pills and copies, betting, link farms, trackers.
BLOCKED_SITES = """
best-cheap-meds pills-discount free-bets-today casino-bonus online-casino
poker-bets win-big-lottery spam-links link-farm seo-backlinks ad-server
click-tracker pixel-track popup-ads replica-watches fake-bags-outlet payday-loans-fast
free-money-now adult-cams hot-xxx-videos free-download-crack miracle-diet-pills
""".split()
ALLOWED_SITES = """
harbour-news theatre-notes weather-north library thornton-school gardening history-of-stone
rivers-and-tides museum-east the-other-hand tionthe thonre thentble
therand university-press cooking-at-home open-maps science-daily city-council old-radios birdwatch
trainlines music-theory handmade mountain-rescue translation chess-club ferry-times astronomy
""".split()
#: Every site comes with each of these, so that the name decides and not the form of the url.
URL_FORMS = (
    "http://{}.example.org/en/3261",
    "https://www.{}.example.net/de/9384.html",
    "https://m.{}.example.org/fr/4703#top",
    "http://blog.{}.example.net/es/2145/",
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _group(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(_group(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _group(url, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_grams(urls: DataFrame) -> DataFrame:
    """Add all runs of 3 to 5 characters of host and path; the lookahead finds overlapping ones in one scan."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    return urls.withColumn(
        "_grams",
        F.concat(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]),
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on a small table of urls with ``blocked``, 1 for those to block."""
    parts = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked")
    hashing = HashingTF(numFeatures=PLACES, binary=True, inputCol="_grams", outputCol="_features")
    learner = LogisticRegression(
        featuresCol="_features", labelCol="blocked", probabilityCol="_probability", predictionCol="_class",
        rawPredictionCol="_raw", regParam=0.02,
    )
    return Pipeline(stages=[hashing, learner]).fit(_with_grams(parts))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, the rule that decided or null, the verdict and the model's score.

    Urls without a fitting rule are blocked from a score of one half on. Null and
    empty urls have an empty host and path and are scored like others.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    scored = model.transform(_with_grams(parts)).withColumn("score", vector_to_array("_probability")[1])
    ruled = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    learned = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r[0], r[1]).otherwise(rest), rules.items(), learned)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path and verdict for the url of every page."""
    sites = [(s, 1.0) for s in BLOCKED_SITES] + [(s, 0.0) for s in ALLOWED_SITES]
    urls = [(form.format(site), blocked) for site, blocked in sites for form in URL_FORMS]
    model = train(spark.createDataFrame(urls, "url string, blocked double").coalesce(1))
    return filter_urls(load(spark, sf_dir, "pages"), model, RULES)

"""Allow or block web addresses by rules, and by a classifier where no rule fits.

The classifier is logistic regression on hashed character n-grams of the host and of the
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.ngrams import char_ngrams, fit_logistic, sigmoid

ORDERS = (3, 4, 5)
BUCKET_BITS = 16
ALLOW, BLOCK = "allow", "block"

# Invented addresses to start from; a larger labelled table of one's own can replace them.
STARTER_BLOCKED = (
    "http://cheap-pills.example.com/buy/12", "https://www.cheap-meds.example.net/en/4",
    "https://online-pills.example.org/order", "http://pills-shop.example.com/en/77",
    "https://casino-bonus.example.com/play", "http://best-casino.example.net/en/31",
    "https://www.lucky-casino.example.org/spin/9", "http://free-slots.example.com/jackpot",
    "https://spam-mail.example.org/en/5", "http://www.spam-links.example.com/list",
    "https://link-farm.example.net/en/120", "http://seo-farm.example.com/buy-links",
    "https://adult-videos.example.com/xxx/1", "http://xxx-cams.example.net/live",
    "https://www.hot-porn.example.org/free", "http://porn-tube.example.com/en/8",
    "https://free-money.example.net/win-now", "http://win-prize.example.com/claim?id=3",
    "https://fast-loans.example.org/apply-now", "http://payday-loans.example.com/en/2",
    "https://cracked-software.example.net/download", "http://warez-keygen.example.com/crack",
    "https://malware-drop.example.org/setup.exe", "http://phishing-login.example.com/verify",
    "https://replica-watches.example.com/sale", "http://cheap-replica.example.net/en/15",
)
STARTER_ALLOWED = (
    "https://www.city-library.example.org/en/10", "https://blog.garden.example.com/en/853/",
    "http://news.example.net/2023/05/article.html", "https://university.example.org/research/4",
    "https://m.weather.example.com/fr/25#top", "http://recipes.example.net/es/soup",
    "https://docs.software.example.com/guide/install", "http://museum.example.org/de/visit",
    "https://www.history.example.net/en/676", "https://blog.travel.example.com/fr/533/",
    "http://science.example.org/papers/12?page=2&ref=x", "https://school.example.com/en/770",
    "https://m.football.example.net/es/results", "http://www.music.example.org/de/albums/3",
    "https://therapy.example.com/en/148.html", "http://theatre.example.net/en/471",
    "https://blog.nation.example.org/en/960", "https://www.health.example.net/en/671?ref=feed",
    "http://forum.cycling.example.com/en/topic/8", "https://books.example.org/fr/825",
    "https://parliament.example.net/en/bills/2", "http://maps.example.com/de/252",
    "https://wiki.example.org/es/978", "http://www.farmers-market.example.com/en/34",
    "https://photos.example.net/en/album/369", "https://blog.mathematics.example.com/en/625.html",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0,
                  F.expr("substring({0}, locate('://', {0}) + 3)".format("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (text, verdict); null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.text), rule.text, rule.verdict))
    table = F.array(*[F.struct(F.lit(rule.host).alias("host"), F.lit(rule.path).alias("path"),
                               F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))
                      for rule in ordered])
    fits = lambda rule: (((host == rule["host"]) | host.endswith(F.concat(F.lit("."), rule["host"])))
                         & path.startswith(rule["path"]))
    return F.get(F.filter(table, fits), 0)


class UrlModel:
    """Probability that an address should be blocked."""

    def __init__(self, urls: list[tuple[str, str]], blocked: np.ndarray):
        """Fit on (host, path) pairs; with one class only, scores are constant."""
        blocked = np.asarray(blocked, np.float64)
        rows, columns = self._features(urls)
        self.weights, self.intercept = fit_logistic(
            rows, columns, np.ones(2 << BUCKET_BITS), blocked, penalty=0.1)

    @staticmethod
    def _features(urls: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        parts = [char_ngrams([part.encode() for part in side], ORDERS, BUCKET_BITS)
                 for side in zip(*urls)] or [(np.zeros(0, int),) * 2] * 2
        (rows, columns), (path_rows, path_columns) = parts
        return (np.concatenate((rows, path_rows)),
                np.concatenate((columns, path_columns + (1 << BUCKET_BITS))))

    def score(self, urls: list[tuple[str, str]]) -> np.ndarray:
        rows, columns = self._features(urls)
        return sigmoid(np.bincount(rows, self.weights[columns], len(urls)) + self.intercept)


def starter_urls(spark) -> DataFrame:
    """The starter table of labelled addresses: ``url``, ``blocked``."""
    rows = [(url, True) for url in STARTER_BLOCKED] + [(url, False) for url in STARTER_ALLOWED]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None,
               threshold: float = 0.5, labelled_rows: int = 10_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``.

    The longest rule that fits decides. Other addresses are blocked if the classifier,
    trained on at most ``labelled_rows`` rows of ``labelled`` (``url``, ``blocked``), finds
    blocking at least ``threshold`` likely. A null address, or one without ``://``, has an
    empty host and path, which no rule fits. Repeated rows get equal verdicts.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    sample = ((labelled or starter_urls(spark)).where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
              .select(host.alias("host"), path.alias("path"), "blocked")
              .orderBy(F.xxhash64("host", "path"), "blocked").limit(labelled_rows).collect())
    shared = spark.sparkContext.broadcast(
        UrlModel([(row.host, row.path) for row in sample], np.array([row.blocked for row in sample])))

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(zip(hosts, paths))))

    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", _longest_rule(F.col("host"), F.col("path"), rules)
                             if rules else F.lit(None).cast("struct<text:string,verdict:string>"))
    return (ruled.withColumn("score", score("host", "path"))
            .select("page_id", "host", "path", F.col("found.text").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") >= threshold, BLOCK)
                               .otherwise(ALLOW)).alias("verdict"), "score"))

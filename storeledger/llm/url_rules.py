"""Filtering URLs by a curated host list and by token combinations mined from labels.

The host list decides the URLs that it covers. For the others, FP-growth finds
combinations of URL tokens that nearly always go with one verdict in a small table
of labelled URLs. That table is independent of the host list: what the list blocks
for its host says nothing about the words of other URLs. Each rule is indexed under
its rarest token, so a URL is compared only with rules that share one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table


class HostRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return f"{self.host}/{self.path}"


HOST_RULES = [
    HostRule("block", "net", ""),
    HostRule("allow", "example.net", "en/"),
    HostRule("block", "example.com", "de/"),
    HostRule("allow", "org", "fr/"),
]

#: Made-up URLs, labelled by what their names offer: gambling, pills, advertising and link farms are blocked. Domains,
#: languages and everyday words stand on both sides, so that they decide nothing. Some words tell only together: a
#: pharmacy or an online school is fine, an online pharmacy isn't.
LABELLED_URLS = [
    ("block", "https://casino-royal.example.com/en/slots"),
    ("block", "http://www.casino-bonus.example.org/de/712"),
    ("block", "https://best-casino.example.net/fr/play.html"),
    ("block", "http://m.casino-win.example.com/es/88"),
    ("block", "https://free-bets.example.org/en/today"),
    ("block", "http://www.sure-bets.example.com/fr/31"),
    ("block", "https://bets-online.example.net/de/odds.html"),
    ("block", "http://blog.live-bets.example.org/es/5"),
    ("block", "https://cheap-pills.example.net/en/order"),
    ("block", "http://www.diet-pills.example.com/de/90"),
    ("block", "https://pills-online.example.org/fr/shop.html"),
    ("block", "http://m.blue-pills.example.net/es/17"),
    ("block", "https://ads-track.example.com/en/click"),
    ("block", "http://www.ads-server.example.net/es/4"),
    ("block", "https://pop-ads.example.org/de/banner.html"),
    ("block", "http://m.best-ads.example.com/fr/63"),
    ("block", "https://spam-farm.example.org/en/links"),
    ("block", "http://www.link-spam.example.net/fr/8"),
    ("block", "https://spam-mail.example.com/de/list.html"),
    ("block", "http://blog.seo-spam.example.org/es/29"),
    ("block", "https://online-pharmacy.example.com/en/30"),
    ("block", "http://www.my-online-pharmacy.example.org/de/basket"),
    ("block", "https://pharmacy-online.example.net/es/6.html"),
    ("block", "https://quick-loan.example.net/en/apply"),
    ("block", "http://m.quick-cash-loan.example.com/fr/11"),
    ("block", "https://loan-quick.example.org/de/rates.html"),
    ("block", "https://adult-chat.example.org/en/rooms"),
    ("block", "http://www.adult-video-chat.example.net/fr/2"),
    ("block", "https://chat-adult.example.com/es/live.html"),
    ("allow", "https://town-pharmacy.example.com/en/hours"),
    ("allow", "http://www.night-pharmacy.example.net/de/3"),
    ("allow", "https://quick-recipes.example.org/fr/soup.html"),
    ("allow", "http://m.quick-repairs.example.com/es/9"),
    ("allow", "https://book-loan.example.net/en/desk"),
    ("allow", "http://www.tool-loan.example.org/de/14"),
    ("allow", "https://adult-education.example.com/fr/courses.html"),
    ("allow", "http://blog.adult-swimming.example.net/es/21"),
    ("allow", "https://family-chat.example.org/en/meet"),
    ("allow", "http://m.garden-chat.example.com/de/52"),
    *(
        ("allow", f"https://{host}.example.{domain}/{language}/{page}")
        for domain in ("com", "net", "org")
        for language, names in {
            "en": ("www.free-library", "m.town-news", "blog.garden"),
            "de": ("www.stadt-archiv", "m.cheap-travel", "blog.kueche"),
            "fr": ("www.musee", "m.best-recipes", "blog.jardin"),
            "es": ("www.biblioteca", "m.online-school", "blog.track-field"),
        }.items()
        for host, page in zip(names, ("412", "today.html", "shop"), strict=True)
    ),
]

#: A token combination needs this share of the labelled URLs (three of them), and this share of its own URLs with one verdict.
MIN_SUPPORT = 0.035
MIN_CONFIDENCE = 0.95

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null URL or one without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(found, _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What stands between the host and a ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def longest_rule(host: Column, path: Column, rules: list[HostRule], give: str) -> Column:
    """The ``name`` or ``verdict`` of the longest rule for the host or a parent of it and the path's beginning."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(f"/{rule.path}" if rule.path else "")
        found = F.when(fits, F.lit(getattr(rule, give))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of the host and of the path, marked by where they stand."""
    parts = F.transform(F.split(host, r"[.-]"), lambda p: F.concat(F.lit("host:"), p))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}_-]+"), lambda p: F.concat(F.lit("path:"), p))
    return F.filter(F.array_distinct(F.concat(parts, words)), lambda t: ~t.isin("host:", "path:"))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``mined``, ``confidence``, ``support``, ``rarest``) from ``tokens`` and ``verdict`` rows.

    A rule is dropped if leaving out one of its tokens gives a rule that is as
    sure. Without labelled rows there are no rules.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    says = F.col("consequent")[0]
    rules = materialize(
        model.associationRules.where(says.startswith("verdict:"))
        .select(F.array_sort("antecedent").alias("tokens"), F.substring(says, 9, 99).alias("mined"), "confidence", "support")
        .where(~F.exists("tokens", lambda t: t.startswith("verdict:")))
    )
    parts = rules.select("*", F.explode("tokens").alias("left_out"))
    shorter = rules.select(F.col("tokens").alias("rest"), F.col("mined").alias("m"), F.col("confidence").alias("c"))
    same = (F.array_except("tokens", F.array("left_out")) == F.col("rest")) & (F.col("mined") == F.col("m"))
    longer = parts.join(shorter, same & (F.col("c") >= F.col("confidence"))).select("tokens", "mined").distinct()
    kept = rules.join(longer, ["tokens", "mined"], "left_anti")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        kept.select("tokens", F.explode("tokens").alias("token"))
        .join(single, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    )
    return kept.join(rarest, "tokens")


def judge_urls(pages: DataFrame, rules: list[HostRule], labels: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages``.

    ``labels`` has labelled URLs (``verdict`` block or allow, ``url``), ``LABELLED_URLS`` by default.
    ``rule`` is null where no host rule fits; then a mined rule can block the
    URL, and one that no rule fits is allowed, as is a null URL.
    Repeated rows are judged alike; other columns are left out.
    """
    host, path = F.col("host"), F.col("path")
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = materialize(rows.select("host", "path").distinct()).select(
        "*",
        longest_rule(host, path, rules, "name").alias("rule"),
        longest_rule(host, path, rules, "verdict").alias("listed"),
        url_tokens(host, path).alias("tokens"),
    )
    if labels is None:
        labels = pages.sparkSession.createDataFrame(LABELLED_URLS, "verdict string, url string")
    labelled = labels.select("verdict", url_tokens(url_host(F.col("url")), url_path(F.col("url"))).alias("tokens"))
    # What no combination blocks is allowed anyway; one that allows would only outvote a telling word by being common.
    mined = materialize(mined_rules(labelled).where(F.col("mined") == "block"))
    index = mined.withColumnRenamed("tokens", "needed")
    found = (
        urls.where(F.col("listed").isNull())
        .select("host", "path", "tokens", F.explode("tokens").alias("rarest"))
        .join(index, "rarest")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max_by("mined", F.struct("confidence", "support", "mined")).alias("mined"))
    )
    verdict = F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    verdicts = urls.join(found, ["host", "path"], "left").select("host", "path", "rule", verdict)
    return rows.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), HOST_RULES)

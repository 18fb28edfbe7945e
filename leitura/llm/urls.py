"""Keep or drop web addresses: explicit rules first, a character model for
the rest.

Addresses that a rule decides also serve as examples. Two Markov models over
characters are trained on them, one for accepted and one for rejected
addresses. Each predicts the next character from up to ``ORDER`` earlier ones
and leans on shorter contexts where a long one was seen rarely. An address no
rule fits is judged by how much better the accepted model predicts it, per
character, against a cutoff calibrated on examples kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.llm.expressions import lower_ascii

ORDER = 4
#: Weight of the shorter context's prediction, in observations.
BACKOFF = 2.0
#: One in so many examples is kept out of training, to set the cutoff.
HOLD_OUT = 5
START, END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and the beginning of a path, such as ``org/`` or
    ``example.org/es/``; it covers the host and all its subdomains."""

    allow: bool
    site: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (site, allow), or NULL."""
    found = F.lit(None).cast("struct<site:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        site, slash, below = rule.site.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & path.startswith(slash + below)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(addresses: DataFrame) -> DataFrame:
    """Each character of each address with the ORDER characters before it.
    Digits all count as 0: which number a page has says little about it."""
    padded = F.concat(F.lit(START * ORDER), F.translate("address", "123456789", "000000000"), F.lit(END))
    places = F.sequence(F.lit(1), F.length("padded") - ORDER)
    return addresses.withColumn("padded", padded).select(
        *addresses.columns, F.explode(F.transform(places, lambda i: F.substring(F.col("padded"), i, F.lit(ORDER + 1)))).alias("gram")
    )


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log P(accepted) - log P(rejected) of each gram's last
    character after the others, for every gram in ``grams``.

    ``grams`` has one row per place, with the weights ``good`` and ``bad`` (0
    where the address is no training example).
    """
    counts = grams.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    shorter = None
    for order in range(ORDER + 1):
        gram = F.substring(F.col("gram"), ORDER + 1 - order, order + 1)
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = Window.partitionBy(F.substring("gram", 1, order))
        level = level.select(
            "gram", F.substring("gram", 2, order).alias("tail"),
            *[F.col(k) for k in ("good", "bad")], *[F.sum(k).over(context).alias(f"{k}_all") for k in ("good", "bad")],
        )
        if shorter is None:
            # With nothing known, every one of 256 characters is as likely.
            level = level.withColumns({"p_good": F.lit(1 / 256), "p_bad": F.lit(1 / 256)})
        else:
            level = level.join(shorter, "tail")
        smooth = lambda k: (F.col(k) + BACKOFF * F.col(f"p_{k}")) / (F.col(f"{k}_all") + BACKOFF)
        level = level.select("gram", smooth("good").alias("p_good"), smooth("bad").alias("p_bad"))
        shorter = level.withColumnRenamed("gram", "tail")
    return level.select("gram", (F.log("p_good") - F.log("p_bad")).alias("ratio"))


def score_addresses(addresses: DataFrame) -> DataFrame:
    """(address, score): the mean log ratio over an address's characters.

    ``addresses`` has distinct ``address`` values with the weights ``good`` and
    ``bad``. Common beginnings occur in every address; the join leaves it to
    Spark to split such grams, since nothing above it needs them together.
    """
    grams = _grams(addresses)
    return grams.select("address", "gram").join(_log_ratios(grams), "gram").groupBy("address").agg(F.avg("ratio").alias("score"))


def _cutoff(held_out: DataFrame) -> float:
    """The score, in hundredths, that best parts accepted from rejected
    examples (least sum of both error rates); 0 if either side is missing."""
    bins = held_out.groupBy(F.round("score", 2).alias("score")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    ordered = Window.partitionBy(F.lit(1)).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    lost = F.coalesce(F.sum("good").over(ordered), F.lit(0)) / F.sum("good").over(whole)
    caught = F.coalesce(F.sum("bad").over(ordered), F.lit(0)) / F.sum("bad").over(whole)
    if not held_out.agg((F.sum("good") > 0) & (F.sum("bad") > 0)).first()[0]:
        return 0.0
    return bins.select("score", (lost - caught).alias("error")).orderBy("error", F.abs("score")).first()["score"]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, rule and verdict for every row of ``pages``.

    Equal addresses are scored once, whatever their number. NULL urls and urls
    without ``://`` have an empty host and path; they get the model's verdict
    on the empty address. With no examples at all the model prefers neither
    side and allows.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    distinct = ruled.groupBy("address").agg(F.first("rule.allow").alias("allow"))
    held = F.pmod(F.xxhash64("address"), F.lit(HOLD_OUT)) == 0
    weight = lambda on: F.when(on, 1).otherwise(0)
    training = distinct.select(
        "address", weight(F.col("allow") & ~held).alias("good"), weight(~F.col("allow") & ~held).alias("bad")
    )
    scores = score_addresses(training).checkpoint()
    held_out = distinct.where(held & F.col("allow").isNotNull()).join(scores, "address")
    cutoff = _cutoff(held_out.select("score", weight(F.col("allow")).alias("good"), weight(~F.col("allow")).alias("bad")))
    judged = ruled.join(scores, "address", "left")
    allow = F.coalesce("rule.allow", F.col("score") >= cutoff)
    return judged.select(
        "page_id", "host", "path", F.col("rule.site").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"), "score"
    )


#: The standing policy for pages.
PAGE_RULES = (
    UrlRule(True, "org/"),
    UrlRule(False, "example.org/es/"),
    UrlRule(False, "example.org/en/1"),
    UrlRule(True, "com/fr/"),
    UrlRule(False, "com/de/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page under ``root``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), PAGE_RULES)

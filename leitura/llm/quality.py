"""Quality rules whose cutoffs carry a statistical guarantee.

Each document gets a few plain measures (symbols per word, share of capitals,
share of repeated lines). How strict the rules on them may be is not guessed:
labelled documents decide. Going from the most lenient level to the strictest,
an exact binomial test asks whether fewer than ``max_false_reject`` of the
*good* documents would be rejected; the last level before the first failure
is used. Testing in this fixed order needs no correction within a stratum; the
error allowance is shared out among the strata, so that with probability
``1 - error`` the limit holds in all of them at once. A stratum with too few
labels to prove anything rejects nothing by these rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.llm.expressions import SPACE_CLASS, let, window_hashes, words

WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """``limits`` is each measure's bound at level 1; level L allows L times
    as much. ``levels`` are tried from lenient to strict."""

    limits: tuple[tuple[str, float], ...] = (
        ("symbols_per_word", 0.10),
        ("capital_share", 0.30),
        ("repeated_line_share", 0.30),
    )
    levels: tuple[float, ...] = (3.0, 2.5, 2.0, 1.5, 1.25, 1.0)
    max_false_reject: float = 0.01
    error: float = 0.05


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in the text."""

    def covered(ordered: Column) -> Column:
        n = F.size(ordered) - 1
        twins = F.flatten(
            F.zip_with(
                F.slice(ordered, F.lit(1), n),
                F.slice(ordered, F.lit(2), n),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
            )
        )
        # Each start covers its own words up to where the next start takes over.
        return let(
            F.array_sort(F.array_distinct(twins)),
            lambda at: F.aggregate(
                F.zip_with(
                    at,
                    F.slice(at, F.lit(2), F.size(at)),
                    lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))),
                ),
                F.lit(0).cast("long"),
                lambda acc, x: acc + x,
            ),
        )

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, let(ordered, covered)).otherwise(F.lit(0).cast("long"))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row of counts and shares per row of ``docs``; NULL counts as empty.

    The stratum is the two leading letters of ``stratum_col`` (a language
    code) or '' where there are none, so there are at most 677 strata.
    """
    text = F.col("text")
    has_word = f"[^{SPACE_CLASS}]"
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(has_word))
    base = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.regexp_extract(F.lower(F.col(stratum_col)), "^[a-z]{2}", 0), F.lit("")).alias("stratum"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    split = base.select("doc_id", "stratum", "text", words(text).alias("words"), lines.alias("lines"))
    counted = split.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words"), WINDOW).alias("hashes"),
    )
    return counted.select(
        *[c for c in counted.columns if c != "hashes"], _repeated_words(F.col("hashes")).alias("n_repeat_words")
    )


def _level_reached(rules: QualityRules) -> Column:
    """The least level at which a document passes every rule."""
    share = {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "capital_share": F.try_divide("n_capitals", "word_chars"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    return F.greatest(F.lit(0.0), *[F.coalesce(share[name], F.lit(0.0)) / limit for name, limit in rules.limits])


def _log_binomial_tail(n: Column, x: Column, rate: float) -> Column:
    """ln P(X <= x) for X ~ Binomial(n, rate): the term at x, times the sum of
    all terms relative to it, going down. Logarithms keep it exact for any n."""
    up = F.sequence(F.lit(1).cast("long"), x)
    zero = F.lit(0.0)
    none = x == 0
    choose = F.when(none, zero).otherwise(F.aggregate(up, zero, lambda acc, i: acc + F.log((n - x + i) / i)))
    odds = (1 - rate) / rate
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def down(acc: Column, i: Column) -> Column:
        term = acc["term"] * (i / (n - i + 1)) * odds
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    total = F.when(none, F.lit(1.0)).otherwise(F.aggregate(F.reverse(up), start, down, lambda acc: acc["sum"]))
    return choose + x * F.log(F.lit(rate)) + (n - x) * F.log(F.lit(1 - rate)) + F.log(total)


def certified_levels(labelled: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The strictest certified level of each stratum: (stratum, level).

    ``labelled`` holds a row (stratum, reached) for each document known to be
    good. Strata where no level can be certified are absent.
    """
    counts = labelled.groupBy("stratum").agg(
        F.count("*").alias("n"),
        *[F.count(F.when(F.col("reached") > level, 1)).alias(f"x{i}") for i, level in enumerate(rules.levels)],
    )
    counts = counts.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(1))))
    tests = counts.select(
        "stratum",
        "n",
        "strata",
        F.posexplode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"x{i}").alias("x")) for i, level in enumerate(rules.levels)])).alias("step", "t"),
    ).select("stratum", "n", "strata", "step", "t.level", "t.x")
    # At a rate of rejections at or over the limit there is nothing to prove.
    passed = F.when(
        F.col("x") < F.col("n") * rules.max_false_reject,
        _log_binomial_tail(F.col("n"), F.col("x"), rules.max_false_reject) <= F.log(F.lit(rules.error) / F.col("strata")),
    ).otherwise(F.lit(False))
    so_far = Window.partitionBy("stratum").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tests.withColumn("ok", F.min(passed).over(so_far)).where("ok").groupBy("stratum").agg(F.min("level").alias("level"))
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measures and a ``kept`` verdict for every row of ``docs``.

    A document is dropped when it has fewer than ten words, when over a fifth
    of its words lie in repeated five-word windows, or when it fails the rules
    at its stratum's certified level. NULL or empty texts have no words, so
    they are dropped. Repeated rows are judged each on its own; labels with
    NULL id or quality are ignored, and an empty label table certifies
    nothing. Other columns of either table are not read.
    """
    # Measured once, then read for both calibration and verdict.
    measured = measures(docs, id_col, text_col).withColumn("reached", _level_reached(rules)).checkpoint()
    good = labels.where("quality = 1").select(F.col("doc_id")).distinct()
    levels = certified_levels(measured.join(good, "doc_id", "left_semi").select("stratum", "reached"), rules)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Under 700 strata (see measures), so the levels always fit a broadcast.
    judged = measured.join(F.broadcast(levels), "stratum", "left").withColumn("base_failed", base_failed)
    within = F.col("level").isNull() | (F.col("reached") <= F.col("level"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"), "stratum", F.col("reached").alias("level_reached"), F.col("level").alias("level_allowed"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document under ``root``."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))

"""Benchmark passages inside training documents, found by winnowing.

Every run of ``window`` words is stood for by the least hash among its short
word grams, so two texts that share such a run share that fingerprint,
wherever the run begins. Fingerprints of documents and benchmark items are
joined; only documents with a hit are looked at again, where each hit is
extended to the whole run and compared in full. Nothing of ``window`` or more
words can be missed, and nothing shorter is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.expressions import let, lower_ascii, window_hashes, window_minima

GRAM = 8
#: Words are runs of digits, letters and non-ASCII characters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Lower-case words of ``text``; none for NULL."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def _passages(rows: DataFrame, length: int) -> DataFrame:
    """Every window of ``length`` words of each row's ``words``: its start,
    fingerprint, and the hashes of its first and last gram (for windows of up
    to two grams these span all its words)."""
    gram = min(GRAM, length)
    keep = [c for c in rows.columns if c != "words"]

    def spans(hashes: Column) -> Column:
        return F.transform(
            window_minima(hashes, length - gram + 1),
            lambda least, i: F.struct(
                least.alias("print"), F.get(hashes, i).alias("first"), F.get(hashes, i + (length - gram)).alias("last")
            ),
        )

    listed = rows.select(*keep, F.posexplode(let(window_hashes(F.col("words"), gram), spans)).alias("start", "w"))
    return listed.select(*keep, F.lit(length).alias("length"), "start", "w.print", "w.first", "w.last")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they
    come from, and whether at least ``one_in``-th part of the text is such words.

    An item shorter than ``window`` words counts as one passage of its own
    length; an item without words matches nothing. NULL and empty texts have
    no words and are clean. Documents without an id are reported clean, since
    a hit can't be carried back to them; repeated ids share their hits.
    """
    sources = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("string"), benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    # At most ``window`` different lengths.
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    spans = None
    for length in sorted(lengths):
        of_length = items.where(F.size("words") >= window if length == window else F.size("words") == length)
        passages = _passages(of_length, length).drop("start").distinct()
        # Which documents share any fingerprint? Each is looked up once per document.
        gram = min(GRAM, length)
        prints = F.array_distinct(window_minima(window_hashes(benchmark_words(F.col("text")), gram), length - gram + 1))
        seen = sources.select("doc_id", F.explode(prints).alias("print"))
        suspects = seen.join(passages.select("print").distinct(), "print", "left_semi").select("doc_id").distinct()
        # Extend the hits: only whole passages that agree from first to last gram count.
        texts = sources.join(suspects, "doc_id", "left_semi").select("doc_id", benchmark_words(F.col("text")).alias("words"))
        found = _passages(texts, length).join(passages, ["length", "print", "first", "last"]).select("doc_id", "item_id", "start", "length")
        spans = found if spans is None else spans.unionByName(found)
    counted = sources.select("doc_id", F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
    if spans is None:
        hits = sources.limit(0).select("doc_id", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        words_hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
        hits = (
            spans.groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("items"))
            .select("doc_id", F.size(F.array_distinct(words_hit)).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))
        )
    joined = counted.join(hits, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document under ``root``, with a digest of
    the items found."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )

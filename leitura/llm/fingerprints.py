"""MinHash fingerprints of texts, and the documents they give away as near copies.

A text is the set of its word 5-grams. Each of 128 universal hash functions
reorders all possible 5-grams; the fingerprint holds the least value of the set
under each. Two fingerprints agree in about as large a share of their places as
the sets have of their 5-grams in common (their Jaccard similarity).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leitura.llm.similar import token_sets
from leitura.llm.tables import small_batches
from leitura.sources.workspace import materialize

#: Hash functions in a fingerprint, and how many of them make up one band.
PLACES, BAND = 128, 4
#: Hexadecimal digits of a place.
DIGITS = 8
#: 5-grams hashed at a time.
CHUNK = 2_048
#: Characters in the texts worked on at a time.
SLAB = 1_000_000

# x -> (a * x + b) mod 2**64, of which the upper half counts: universal for odd a.
_draw = np.random.default_rng(20_240_131)
FACTORS = _draw.integers(0, 2**64, (PLACES, 1), "uint64") | np.uint64(1)
SHIFTS = _draw.integers(0, 2**64, (PLACES, 1), "uint64")


def minhash(tokens: np.ndarray) -> np.ndarray:
    """The least value of the tokens under each hash function; the largest
    possible one for an empty set."""
    least = np.full(PLACES, 2**64 - 1, "uint64")
    for i in range(0, len(tokens), CHUNK):
        hashed = FACTORS * tokens[i : i + CHUNK]
        hashed += SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def _fingerprints(column: pa.Array) -> Iterator[str]:
    """One for each text. Equal texts that stand close together are worked out once."""
    known: dict[str, str] = {}
    for begin in range(0, len(column), 64):
        texts = [t or "" for t in column[begin : begin + 64].to_pylist()]
        new = [t for t in dict.fromkeys(texts) if t not in known]
        # A few texts at a time, so that long ones don't add up.
        size, part = 0, []
        for i, text in enumerate(new):
            size += len(text)
            part.append(text)
            if size >= SLAB or i + 1 == len(new):
                sets = token_sets([t.encode() for t in part])
                known |= {t: minhash(s).tobytes().hex() for t, s in zip(part, sets)}
                size, part = 0, []
        yield from (known[t] for t in texts)
        known = {t: known[t] for t in texts}


def fingerprint_texts(rows: DataFrame, text_cols: Sequence[str] = ("text",)) -> DataFrame:
    """``rows`` with the text in each of ``text_cols`` replaced by its fingerprint,
    1,024 hexadecimal digits. All other columns stay as they are.

    Equal texts have equal fingerprints; so have texts that differ only in white
    space or in the case of A-Z. NULL, empty and wordless texts all have the
    fingerprint of the empty set; a text of fewer than five words counts as one
    5-gram. Every text is read whole.
    """
    places = [rows.columns.index(c) for c in text_cols]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            # All texts of a row together, so that a text that comes again in the next row is at hand.
            mixed = pa.array([t for row in zip(*(columns[i].to_pylist() for i in places)) for t in row], pa.string())
            found = list(_fingerprints(mixed))
            for n, i in enumerate(places):
                columns[i] = pa.array(found[n :: len(places)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    starts = F.sequence(F.lit(1), F.lit(PLACES * DIGITS), F.lit(DIGITS))
    same = F.filter(starts, lambda i: F.substring(a, i, F.lit(DIGITS)) == F.substring(b, i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(PLACES))


def _bands(prints: DataFrame) -> DataFrame:
    """(band, fingerprint, doc_id) for each band of each fingerprint."""
    width = BAND * DIGITS
    starts = F.sequence(F.lit(0), F.lit(PLACES // BAND - 1))
    return prints.select("doc_id", F.posexplode(F.transform(starts, lambda i: F.xxhash64(i, F.substring("fingerprint", i * width + 1, F.lit(width)))))).select("doc_id", F.col("col").alias("band"))


def match_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, original, similarity): each document that is a near copy of one
    with a smaller id, the smallest such id that its bands lead to, and the exact
    Jaccard similarity of their 5-grams, at least ``percent`` / 100.

    Fingerprints are cut into bands. Documents that agree in a whole band are held
    against the first document of that band, so a group of copies costs one
    comparison for each of its members and band, not one for each pair. Texts are
    only exchanged for the pairs found. At a similarity of 0.8, bands miss one pair
    in ten million.

    Documents without words and rows without an id match nothing. Rows that repeat
    an id count as one, by the smallest text. Other columns are not read.
    """

    def jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = token_sets([a.as_py().encode(), b.as_py().encode()])
                both = len(np.intersect1d(a, b, True))
                found.append(both / (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["doc_id", "original", "similarity"])

    with small_batches(docs.sparkSession):
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
        texts = materialize(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "fingerprints-texts")
        prints = fingerprint_texts(texts).withColumnRenamed("text", "fingerprint").where(F.col("fingerprint") != "f" * PLACES * DIGITS)
        bands = materialize(_bands(prints), "fingerprints-bands")
        first = bands.groupBy("band").agg(F.min("doc_id").alias("original"))
        pairs = bands.join(first, "band").where("original < doc_id").select("doc_id", "original").distinct()
        pairs = pairs.join(texts, "doc_id").join(texts.toDF("original", "text_b"), "original").select("doc_id", "original", "text", "text_b")
        found = pairs.mapInArrow(jaccard, "doc_id long, original long, similarity double").where(F.col("similarity") * 100 >= percent)
        return materialize(found.groupBy("doc_id").agg(F.min(F.struct("original", "similarity")).alias("best")).select("doc_id", "best.*"), "fingerprints-matches")

"""Remove long byte strings that occurred before.

Each position gets a hash of the ``min_bytes`` bytes from there on. As when a
suffix array is built by bucket-pointer refinement, it starts from the first
eight bytes and is refined by the hash that lies a little further on, each time
working on the last result. Positions are not sorted across documents: equal
strings are found by the anchors and block hashes of ``repeats``, which spares
sending a row for every byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.repeats import Units, without_repeats

ANCHOR_BYTES = 32


class Bytes(Units):
    """The bytes of the text; eight of them name the first bucket."""

    depth = 8

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"".join([*texts, bytes(self.window + 8)])
        eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        return eight.copy(), np.fromiter(map(len, texts), "int64", len(texts))


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes
    without those in a string of ``min_bytes`` (32 or more) that also starts
    earlier, in a document with a smaller id or before it in the same one.

    ``kept`` is binary, since a cut may fall inside a character; ``n_spans``
    counts the gaps. Strings are judged on the texts as they came. NULL counts
    as empty. Rows without an id are only compared with themselves; rows that
    repeat an id don't count as earlier than each other. Other columns are not
    read. A document is held whole in memory, at some 80 times its size.
    """
    units = Bytes(min_bytes, ANCHOR_BYTES)

    def report(batch: pa.RecordBatch, texts: list[bytes], removed: list[np.ndarray]) -> pa.RecordBatch:
        spans = [int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) for gone in removed]
        kept = [np.frombuffer(text, "uint8")[~gone].tobytes() if n else text for text, gone, n in zip(texts, removed, spans)]
        counts = [pa.array(x, pa.int64()) for x in (list(map(len, texts)), [int(gone.sum()) for gone in removed], spans)]
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return without_repeats(docs, units, id_col, text_col, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", report)


def substring_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed as repeats from every document under ``root``, and a
    digest of what is kept."""
    kept = remove_repeated_substrings(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

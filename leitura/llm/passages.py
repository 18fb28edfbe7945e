"""Remove passages that earlier documents have, word by word.

Seed and extend: documents meet on winnowed anchors of eight words; each match
is extended both ways, and what reaches the least length is removed wherever
it is not the first occurrence.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.repeats import Units, mix, without_repeats

ANCHOR_WORDS = 8


class Words(Units):
    """Runs of bytes other than ASCII white space."""

    depth = 1

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(b" ".join([*texts, b" " * 8]), "uint8")
        inside = (joined != 32) & ((joined < 9) | (joined > 13))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, length = edges[::2], edges[1::2] - edges[::2]
        # Eight bytes at a time; what lies behind the word is shifted out.
        eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        hashes = length.astype("uint64")
        todo, done = np.arange(len(begin)), 0
        while len(todo):
            over = np.maximum(8 - (length[todo] - done), 0).astype("uint64") * np.uint64(8)
            hashes[todo] = mix(hashes[todo], eight[begin[todo] + done] << over)
            done += 8
            todo = todo[length[todo] > done]
        sizes = np.fromiter(map(len, texts), "int64", len(texts)) + 1
        ends = np.searchsorted(begin, np.cumsum(sizes))
        return np.concatenate([hashes, np.zeros(self.window, "uint64")]), np.diff(ends, prepend=0)


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words that lie
    in a run of ``min_words`` which also starts earlier, in a document with a
    smaller id or before it in the same one. ``kept`` has single spaces.

    Runs are judged on the texts as they came. NULL and empty texts have no
    words. Rows without an id are only compared with themselves; rows that
    repeat an id don't count as earlier than each other. Other columns are not
    read. A document is held whole in memory, at some 50 times its size.
    """
    units = Words(min_words, min(ANCHOR_WORDS, min_words))

    def report(batch: pa.RecordBatch, texts: list[bytes], removed: list[np.ndarray]) -> pa.RecordBatch:
        kept = [b" ".join(compress(text.split(), ~gone)) for text, gone in zip(texts, removed)]
        counts = [pa.array([int(f(gone)) for gone in removed], pa.int64()) for f in (len, np.sum)]
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return without_repeats(docs, units, id_col, text_col, "doc_id long, n_words long, n_removed long, kept string", report)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Words removed as repeats from every document under ``root``, and a
    digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

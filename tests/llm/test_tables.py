"""Bit tables stay selective with many values, and texts reach Python in small batches."""

from __future__ import annotations

import numpy as np

from leitura.llm import repeats
from leitura.llm.substrings import remove_repeated_substrings
from leitura.llm.tables import BATCH_BYTES, build_table


def _drawn(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n).astype("uint64")


def test_a_table_of_many_values_names_few_others(spark):
    def values(batches):
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                yield _drawn(seed, 1_000_000)

    table = build_table(spark.range(16), values)
    assert table.has(_drawn(3, 1_000_000)).all()
    assert table.has(_drawn(100, 1_000_000)).mean() < 1 / 8


def test_repeats_are_looked_up_in_small_batches(spark, monkeypatch):
    key, seen, find = "spark.sql.execution.arrow.maxBytesPerBatch", [], repeats.repeated_elsewhere
    monkeypatch.setattr(repeats, "repeated_elsewhere", lambda *a: seen.append(spark.conf.get(key)) or find(*a))
    before = spark.conf.get(key)
    text = "".join(map(chr, range(40, 120))) * 2
    found = remove_repeated_substrings(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()}[2] == len(text)
    assert seen == [str(BATCH_BYTES)] and spark.conf.get(key) == before

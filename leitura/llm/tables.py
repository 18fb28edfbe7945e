"""Bit tables: which values does a large data set hold, or hold repeatedly?

A table has one bit for each group of hash values, at least ROOM for each value
it holds, and no more than fits in every task. It never misses a value; now and
then it names one that isn't there, so it may thin out rows before an exchange
but decides nothing by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Least and most bits of a table, as powers of two (8 and 64 MB).
SIZE, LARGEST = 26, 29
#: Bits for each value, up to the largest table: of other values it then names one in eight at most.
ROOM = 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = 2 * 2**20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand texts to Python by size: 10,000 long texts or pairs
    of texts at a time could fill a worker's memory. The session's own setting
    is put back afterwards."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def spread(values: np.ndarray) -> np.ndarray:
    """Hashes whose first bits are evenly used, also for minima of hashes."""
    x = values.view("uint64") * SPREAD
    x ^= x >> np.uint64(32)
    return x * SPREAD


class BitTable:
    """A part for each share of the values, dealt out by their first bits. A part's
    length is a power of two."""

    def __init__(self, parts: list[bytes]):
        self.bits = np.frombuffer(b"".join(parts), "uint8")
        sizes = np.array([8 * len(p) for p in parts], "uint64")
        self.begin = np.cumsum(sizes) - sizes
        self.deal = np.uint64(len(parts).bit_length() - 1)
        self.skip = np.uint64(64) - np.log2(sizes).astype("uint64")

    def has(self, values: np.ndarray) -> np.ndarray:
        key = spread(values)
        share = (key >> (np.uint64(64) - self.deal)).astype("int64")
        at = self.begin[share] + ((key << self.deal) >> self.skip[share])
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("uint8")) & 1 == 1


def build_table(
    rows: DataFrame, values: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], at_least: int = 1
) -> BitTable:
    """The table of all 64-bit values that come ``at_least`` times (1 or 2)
    over all the arrays that ``values`` makes of ``rows``.

    Values travel as packed arrays of four bytes each, dealt out by their
    first bits; each task turns its share into its part of the table, as large as
    its values need. The share shrinks as spark.sql.shuffle.partitions grows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = min(max((partitions - 1).bit_length(), 4), SIZE - 6)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in values(batches):
            key = np.sort(spread(found)) >> np.uint64(32 - deal)
            share = (key >> np.uint64(32)).astype("int32")
            cuts = np.searchsorted(share, np.arange(2**deal + 1))
            low = key.astype("uint32")
            used = np.flatnonzero(np.diff(cuts))
            blobs = [low[cuts[i] : cuts[i + 1]].tobytes() for i in used]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype("int32")), pa.array(blobs, pa.binary())], ["share", "keys"])

    def part(share: tuple, table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), "uint32"))
        if at_least > 1:
            keys = keys[1:][keys[1:] == keys[:-1]]
        needed = (ROOM * len(np.unique(keys))).bit_length()
        size = min(max(needed, SIZE - deal), LARGEST - deal)
        bits = np.zeros(2**size, bool)
        bits[keys >> np.uint32(32 - size)] = True
        return pa.table({"share": pa.array([share[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    packed = rows.mapInArrow(pack, "share int, keys binary")
    parts = packed.groupBy("share").applyInArrow(part, "share int, bits binary").toArrow()
    found = dict(zip(parts["share"].to_pylist(), parts["bits"].to_pylist()))
    return BitTable([found.get(share, bytes(8)) for share in range(2**deal)])


def once_per_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each value once for every text it occurs in (at most twice in all), so
    that what comes twice is shared by two texts."""
    order = np.lexsort((text, values))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values = values[new]
    third = np.zeros(len(values), bool)
    third[2:] = values[2:] == values[:-2]
    return values[~third]


def id_table(ids: DataFrame) -> BitTable:
    """The table of the first column of ``ids``, without NULLs."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield batch.column(0).to_numpy()

    return build_table(ids, first)


def pick(texts: DataFrame, table: BitTable, inside: bool = True) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) whose id is in the table, or those
    whose id is not; a missing id never is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            has = table.has(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(has == inside))

    return texts.mapInArrow(run, "doc_id long, text string")

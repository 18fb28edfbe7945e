"""Which stretches of a document also occur earlier in the corpus?

A window is a run of ``window`` units (words or bytes). To compare all windows
of all documents without shipping them all, each is filed under its *anchor*:
the short gram inside it with the least hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a document becomes a
short list of blocks of neighbouring windows. Then:

1. blocks whose anchor no other document has are done with, where they are read;
2. blocks that agree in full (from their first unit to their last) with one of
   an earlier document are repeats as a whole: this settles the inside of long
   copied passages and all but the first copy of any text;
3. only blocks on the edge of a match are compared window by window. A window
   reaches far to the left or to the right of its anchor, so it can only occur
   twice if its anchor does with that much text on this side; the others are left out.

Texts are read again for each step rather than sent around; bit tables of a
fixed size tell each reader what concerns it.

No pairs of documents are ever listed. Each comparison is a grouping that
keeps the smallest document id, summed up before rows are exchanged, so a
passage in a third of all documents costs no more than any other.

Hashes stand for texts throughout: decisions rest on two of 64 bits each.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leitura.llm.tables import BitTable, build_table, id_table, once_per_text, pick, small_batches
from leitura.sources.workspace import materialize

#: Bytes of text worked on at a time; a longer document is taken whole.
SLAB_BYTES = 1_000_000
# An anchor's place rides in the low bits of its hash, to settle ties.
PLACE = np.uint64(2**31 - 1)
ODD_1, ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in order."""
    x = a * ODD_1
    x += b
    x ^= x >> np.uint64(32)
    x *= ODD_2
    x ^= x >> np.uint64(29)
    return x


def refine(buckets: np.ndarray, depth: int, target: int, combine=mix) -> np.ndarray:
    """Buckets of the first ``target`` units at each place, from buckets of the
    first ``depth``: each place's bucket is refined by the bucket a little
    further on, and every round works on the last one's result."""
    while depth < target:
        step = min(depth, target - depth)
        buckets = combine(buckets[:-step], buckets[step:])
        depth += step
    return buckets


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, … (count[0] of them), begin[1], …"""
    before = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(begin - before, count)


class Units(ABC):
    """How a text is cut into units. ``depth`` is how many units each value of
    ``read`` covers."""

    depth: int

    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram

    @abstractmethod
    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each unit of all texts together (followed by at least
        ``window`` more values) and the number of units of each text."""


class Slab:
    """The blocks of some documents: for block i, ``anchor[i]``, ``whole[i]``
    (a hash of all it covers), ``doc[i]`` (place in the list of texts),
    ``start[i]`` (in the text) and ``count[i]`` windows."""

    def __init__(self, texts: list[bytes], units: Units):
        values, self.lengths = units.read(texts)
        grams = refine(values, units.depth, units.gram)
        self.units, self.grams = units, grams
        del values
        self.windows = refine(grams, units.gram, units.window)
        self.begin = np.cumsum(self.lengths) - self.lengths
        at = ranges(self.begin, np.maximum(self.lengths - units.window + 1, 0))
        place = np.arange(len(grams), dtype="uint64")
        least = refine((grams & ~PLACE) | place, 1, units.window - units.gram + 1, np.minimum)
        anchors = (least[at] & PLACE).astype("int64")
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.at, self.count = at[first], np.diff(first, append=len(at))
        self.place = anchors[first]
        self.anchor = grams[self.place]
        # A block spans less than two windows: its first and last cover it all.
        ends = self.windows[self.at + self.count - 1]
        self.whole = mix(mix(self.windows[self.at], ends), self.count.astype("uint64"))
        self.doc = np.searchsorted(self.begin, self.at, "right") - 1
        self.start = self.at - self.begin[self.doc]

    def sides(self, blocks: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Half of what a window has beside its anchor, rounded up, and for each
        block the hashes of its anchor with so many units before and behind it. Each
        window covers one of the two: the first if it starts that far before the
        anchor, else the second."""
        gram = self.units.gram
        half = -(-(self.units.window - gram) // 2)

        def stretch(at: np.ndarray) -> np.ndarray:
            found = self.grams[at]
            for step in [*range(gram, half, gram), half]:
                found = mix(found, self.grams[at + step])
            return found

        # Before the first unit there is nothing to cover; any value will do.
        return half, stretch(np.maximum(self.place[blocks] - half, 0)), ~stretch(self.place[blocks])

    def repeated_inside(self) -> np.ndarray:
        """Places (in the slab) of windows that start earlier in their own text."""
        order = np.lexsort((self.anchor, self.doc))
        twin = (np.diff(self.anchor[order]) == 0) & (np.diff(self.doc[order]) == 0)
        again = np.zeros(len(order), bool)
        again[1:] = twin
        again[:-1] |= twin
        blocks = np.sort(order[again])
        at = ranges(self.at[blocks], self.count[blocks])
        key, doc = self.windows[at], np.repeat(self.doc[blocks], self.count[blocks])
        order = np.lexsort((at, key, doc))
        return at[order[1:]][(np.diff(key[order]) == 0) & (np.diff(doc[order]) == 0)]


def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows in portions of about SLAB_BYTES, with their texts (column 1)."""
    for batch in batches:
        texts, since, size = [], 0, 0
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= SLAB_BYTES or i + 1 == batch.num_rows:
                yield batch.slice(since, i + 1 - since), texts
                texts, since, size = [], i + 1, 0


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v.view("int64") if v.dtype == "uint64" else v for k, v in columns.items()})


def _blocks(rows: DataFrame, units: Units, shared: BitTable) -> DataFrame:
    """The blocks whose anchor is in the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slabs(batches):
            s = Slab(texts, units)
            ids = batch.column(0).to_numpy()
            i = np.flatnonzero(shared.has(s.anchor))
            yield _table(
                anchor=s.anchor[i], whole=s.whole[i], doc_id=ids[s.doc[i]], start=s.start[i].astype("int32"), count=s.count[i].astype("int32")
            )

    return rows.mapInArrow(run, "anchor long, whole long, doc_id long, start int, count int")


def _place(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(doc_id.astype("int64").view("uint64"), start.astype("uint64"))


def _edge_blocks(ids: np.ndarray, s: Slab, edges: BitTable) -> np.ndarray:
    """The blocks in the table ``edges``."""
    return np.flatnonzero(edges.has(_place(ids[s.doc], s.start)))


def _edge_windows(ids: np.ndarray, s: Slab, edges: BitTable, sides: BitTable) -> tuple[np.ndarray, ...]:
    """Of the blocks in the table ``edges``: the anchor and hash of each window whose
    side of the anchor is in the table ``sides``, its text and its start there."""
    i = _edge_blocks(ids, s, edges)
    half, before, behind = s.sides(i)
    at, block = ranges(s.at[i], s.count[i]), np.repeat(i, s.count[i])
    early = s.place[block] - at >= half
    may = np.where(early, np.repeat(sides.has(before), s.count[i]), np.repeat(sides.has(behind), s.count[i]))
    at, block = at[may], block[may]
    return s.anchor[block], s.windows[at], s.doc[block], at - s.begin[s.doc[block]]


def repeated_elsewhere(texts: DataFrame, units: Units) -> DataFrame:
    """(doc_id, start, count): runs of windows that an earlier document (by id)
    has too. ``texts`` has the columns doc_id and text, without NULL ids."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, slab in slabs(batches):
            s = Slab(slab, units)
            yield once_per_text(s.anchor, s.doc)

    met = materialize(_blocks(texts, units, build_table(texts, anchors, 2)), "repeat-blocks")
    firsts = met.groupBy("anchor", "whole").agg(F.min("doc_id").alias("first"))
    settled = materialize(met.join(firsts, ["anchor", "whole"]).drop("whole"), "repeat-origins")
    copies = settled.where("doc_id > first").select("doc_id", "start", "count")
    # Of each kind of block the first is left. It may still share some windows
    # with another kind under the same anchor.
    left = settled.where("doc_id = first").select("anchor", "doc_id", "start")
    mixed = left.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _place(batch.column(0).to_numpy(), batch.column(1).to_numpy())

    edges = build_table(left.join(mixed, "anchor", "left_semi").select("doc_id", "start"), places)

    def edge_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, slab in slabs(batches):
            s = Slab(slab, units)
            i = _edge_blocks(batch.column(0).to_numpy(), s, edges)
            _, before, behind = s.sides(i)
            yield once_per_text(np.concatenate([before, behind]), np.tile(s.doc[i], 2))

    sides = build_table(texts, edge_sides, 2)

    def edge_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, slab in slabs(batches):
            _, key, doc, _ = _edge_windows(batch.column(0).to_numpy(), Slab(slab, units), edges, sides)
            yield once_per_text(key, doc)

    twice = build_table(texts, edge_keys, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slab in slabs(batches):
            ids = batch.column(0).to_numpy()
            anchor, key, doc, start = _edge_windows(ids, Slab(slab, units), edges, sides)
            i = np.flatnonzero(twice.has(key))
            yield _table(anchor=anchor[i], key=key[i], doc_id=ids[doc[i]], start=start[i].astype("int32"))

    windows = materialize(texts.mapInArrow(run, "anchor long, key long, doc_id long, start int"), "repeat-edges")
    origin = windows.groupBy("anchor", "key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(origin, ["anchor", "key"]).where("doc_id > first").select("doc_id", "start", F.lit(1).alias("count"))
    return copies.unionByName(single)


def without_repeats(
    docs: DataFrame, units: Units, id_col: str, text_col: str, schema: str, report: Callable[[pa.RecordBatch, list[bytes], list[np.ndarray]], pa.RecordBatch]
) -> DataFrame:
    """What ``report`` makes of the rows, their texts and, for each text,
    whether each of its units lies in a repeated window."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        runs = repeated_elsewhere(texts.where("doc_id is not null and text is not null"), units)
        runs = materialize(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs")), "repeat-runs")

        # Only texts that share something have to meet their runs; the others are
        # finished where they are read.
        concerned = id_table(runs.select("doc_id"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slab in slabs(batches):
            yield report(batch, slab, removed_units(batch, slab, units))

    alone = pick(texts, concerned, False).withColumn("runs", F.lit(None).cast("array<struct<start:int,count:int>>"))
    return pick(texts, concerned).join(runs, "doc_id", "left").unionByName(alone).mapInArrow(finish, schema)


def removed_units(batch: pa.RecordBatch, texts: list[bytes], units: Units) -> list[np.ndarray]:
    """For each text, whether each of its units lies in a repeated window."""
    s = Slab(texts, units)
    listed = batch.column(2)
    run = listed.flatten()
    doc = np.repeat(np.arange(batch.num_rows), listed.value_lengths().fill_null(0).to_numpy())
    begin = s.begin[doc] + run.field("start").to_numpy()
    inside = s.repeated_inside()
    # +1 where cover begins, -1 where it ends; the running sum tells what is covered.
    change = np.zeros(int(s.lengths.sum()) + 1, "int32")
    np.add.at(change, np.concatenate([begin, inside]), 1)
    np.add.at(change, np.concatenate([begin + run.field("count").to_numpy() - 1, inside]) + units.window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.split(covered, np.cumsum(s.lengths)[:-1])

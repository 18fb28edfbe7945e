"""Groups of documents with nearly the same text, by an exact Jaccard join.

A text is the set of its word 5-grams ("tokens"). Under any order of all
tokens, two sets whose Jaccard similarity reaches the threshold share a token
among the first few of each: their *prefixes*. That must hold for several
orders at once, so a pair is only compared in full when its prefixes meet in
every one. All orders put frequent tokens last, which keeps passages that many
documents quote out of the prefixes; within a frequency band each order has
its own hash.

Texts with equal sets are one node. Links are found in two steps. First every
prefix token has a hub among the nodes that have it, and every node is compared
with the hub it meets most often; that joins large groups of copies without
listing their pairs. Then the only pairs left to compare are those that share a
prefix token but not yet a group, and whose *sketches* allow it: a sketch holds
the parity of the tokens under each of its bits, so two sets differ in at least
as many tokens as their sketches do in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.graphs import connected_components
from leitura.llm.passages import Words
from leitura.llm.repeats import mix, refine, slabs
from leitura.llm.tables import build_table, id_table, once_per_text, pick, small_batches
from leitura.sources.workspace import materialize

#: Frequencies are kept for so many groups of tokens, whatever the input.
BUCKETS = 2**18
#: Words of 64 bits in a sketch, and in one of those that pairs are held to
#: before their texts are exchanged; these also tell sets of many thousand
#: tokens apart.
SKETCH = 8
WIDE_SKETCH = 64
ORDERS = (np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def token_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct tokens of each text, A-Z in lower case. A text of
    fewer than ``size`` words is one token; one without words has none."""
    words, lengths = Words(size, 1).read([t.lower() for t in texts])
    grams = refine(words, 1, size)
    sets, begin = [], 0
    for n in lengths.tolist():
        if n >= size:
            sets.append(np.unique(grams[begin : begin + n - size + 1]))
        else:
            short = np.array([n] * min(n, 1), "uint64")
            for i in range(begin, begin + n):
                short = mix(short, words[i : i + 1])
            sets.append(short)
        begin += n
    return sets


def prefix(tokens: np.ndarray, bands: np.ndarray, order: np.uint64, percent: int) -> np.ndarray:
    """The tokens that come first in one of the orders; a set of n shares at
    least ceil(n * percent / 100) tokens with any similar one."""
    n = len(tokens)
    count = n - -(-n * percent // 100) + 1
    rank = tokens * order
    rank ^= rank >> np.uint64(31)
    rank = (rank >> np.uint64(8)) | (bands[(tokens % np.uint64(BUCKETS)).astype("int64")] << np.uint64(56))
    return tokens[np.argpartition(rank, count - 1)[:count]] if count < n else tokens


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view("int64")


def frequency_bands(texts: DataFrame) -> np.ndarray:
    """For each group of tokens, how many times over the average it occurs, as
    a power of two. Rests on all texts; its size is always BUCKETS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "int64")
        for _, slab in slabs(batches):
            for tokens in token_sets(slab):
                np.add.at(total, (tokens % np.uint64(BUCKETS)).astype("int64"), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype("int32"), "n": total[seen]})

    counted = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return np.log2(np.maximum(total / max(total.mean(), 1), 1)).astype("uint64")


def sketch(tokens: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """The parity of how many tokens fall on each bit."""
    at = (tokens * ORDERS[0]) >> np.uint64(32)
    odd = np.bincount((at % np.uint64(64 * words)).astype("int64"), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view("int64")


def _may_link(apart: Column, size: str, other_size: str, percent: int) -> Column:
    """Whether sets whose sketches differ in ``apart`` bits can be similar: such
    sets differ in at most (100 - percent) / (100 + percent) of both sizes."""
    return apart * (100 + percent) <= (F.col(size) + F.col(other_size)) * (100 - percent)


def _nodes(texts: DataFrame) -> DataFrame:
    """(doc_id, node, size, sketch): documents with equal token sets share a node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slab in slabs(batches):
            sets = token_sets(slab)
            columns = [batch.column(0), pa.array(map(node_of, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(map(sketch, sets), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "size", "sketch"])

    return texts.mapInArrow(run, "doc_id long, node long, size long, sketch array<long>")


def _wide_sketches(texts: DataFrame) -> DataFrame:
    """(node, size, wide) for each row; ``wide`` is its wide sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slab in slabs(batches):
            sets = token_sets(slab)
            columns = [pa.array(map(node_of, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array((sketch(s, WIDE_SKETCH) for s in sets), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "wide"])

    return texts.mapInArrow(run, "node long, size long, wide array<long>")


def _texts_of_nodes(texts: DataFrame) -> DataFrame:
    """(node, text) for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slab in slabs(batches):
            yield pa.RecordBatch.from_arrays([pa.array(map(node_of, token_sets(slab)), pa.int64()), batch.column(1)], ["node", "text"])

    return texts.mapInArrow(run, "node long, text string")


def node_of(tokens: np.ndarray) -> int:
    """A hash of a whole set."""
    places = np.arange(len(tokens), dtype="uint64")
    return int(_signed(mix(np.bitwise_xor.reduce(mix(tokens, places), keepdims=True), np.array([len(tokens)], "uint64")))[0])


def _prefix_rows(texts: DataFrame, bands: np.ndarray, percent: int) -> DataFrame:
    """(token, node, size, share) for each token in a text's first prefix that
    other texts have in theirs (and a few that none has); ``share`` tells how
    much of the prefix that is, in thousandths."""

    def heads(slab: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        sets = [s for s in token_sets(slab) if len(s)]
        return sets, [prefix(s, bands, ORDERS[0], percent) for s in sets]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, slab in slabs(batches):
            _, found = heads(slab)
            if found:
                yield once_per_text(np.concatenate(found), np.repeat(np.arange(len(found)), list(map(len, found))))

    shared = build_table(texts, tokens, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slab in slabs(batches):
            sets, found = heads(slab)
            if found:
                whole = list(map(len, found))
                found = [h[shared.has(h)] for h in found]
                counts = list(map(len, found))
                shares = [1000 * n // m for n, m in zip(counts, whole)]
                yield pa.RecordBatch.from_pydict(
                    {"token": _signed(np.concatenate(found)), "node": np.repeat([node_of(s) for s in sets], counts), "size": np.repeat(list(map(len, sets)), counts), "share": np.repeat(shares, counts)}
                )

    return texts.mapInArrow(run, "token long, node long, size long, share long")


def _similar(pairs: DataFrame, texts: DataFrame, named: DataFrame, bands: np.ndarray, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose similarity reaches the threshold. Only
    texts of pairs that their wide sketches allow are exchanged, one for each node."""

    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        for order in ORDERS[1:]:
            if not len(np.intersect1d(prefix(x, bands, order, percent), prefix(y, bands, order, percent), True)):
                return False
        both = len(np.intersect1d(x, y, True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs come sorted by b, so its set is mostly at hand.
        text_b, set_b = None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                (left,) = token_sets([batch.column(2)[i].as_buffer().to_pybytes()])
                right = batch.column(3)[i].as_buffer().to_pybytes()
                if right != text_b:
                    text_b, (set_b,) = right, token_sets([right])
                keep.append(alike(left, set_b))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def needed(pairs: DataFrame) -> DataFrame:
        paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return pick(texts, id_table(paired.join(named, "node").select("first_id")))

    marks = _wide_sketches(needed(pairs)).dropDuplicates(["node"]).checkpoint()
    apart = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    pairs = pairs.join(marks.toDF("a", "size_a", "wide_a"), "a").join(marks.toDF("b", "size_b", "wide_b"), "b")
    pairs = pairs.where(_may_link(apart, "size_a", "size_b", percent)).select("a", "b").checkpoint()

    texts = materialize(_texts_of_nodes(needed(pairs)).dropDuplicates(["node"]), "similar-texts")
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def group_similar(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: the size of its token
    set and the smallest id among all documents it is linked with, directly or
    through others. Documents are linked when their sets' Jaccard similarity
    is at least ``percent`` / 100.

    NULL, empty and wordless texts have no tokens and are linked with nothing.
    Rows that repeat an id have a component each, by their own text. Rows
    without an id link no others; they get the component of a document with an
    equal set, or NULL. Other columns are not read.
    """
    with small_batches(docs.sparkSession):
        return _group_similar(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), percent)


def link_similar(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All links behind the groups, as two tables: (node, other) for each pair of
    different token sets whose similarity is at least ``percent`` / 100, with
    node > other, and (doc_id, node) for every row that has tokens. Documents of
    one node are linked as well. Sets that only rows without an id have are in no
    pair.

    Unlike groups, links can grow with the square of a group's size.
    """
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        nodes, named, bands, texts = _named_nodes(texts)
        rows = materialize(_prefix_rows(texts, bands, percent).select("token", "node", "size").distinct(), "similar-prefixes")
        near = (F.col("size") * 100 >= F.col("other_size") * percent) & (F.col("other_size") * 100 >= F.col("size") * percent)
        pairs = rows.join(rows.toDF("token", "other", "other_size"), "token").where((F.col("node") > F.col("other")) & near)
        pairs = pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct().checkpoint()
        links = _similar(pairs, texts, named, bands, percent).checkpoint()
    return links.toDF("node", "other"), nodes.where("size > 0").select("doc_id", "node")


def _named_nodes(texts: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray, DataFrame]:
    """The node of each row, the distinct nodes with tokens, the frequency bands,
    and one text for each node."""
    nodes = _nodes(texts).checkpoint()
    named = nodes.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch")).checkpoint()
    bands = frequency_bands(texts)
    # One text stands for all with the same set.
    return nodes, named, bands, pick(texts, id_table(named.select("first_id").where("first_id is not null")))


def _group_similar(texts: DataFrame, percent: int) -> DataFrame:
    nodes, named, bands, texts = _named_nodes(texts)

    # The hub of a token is the node with least of its own: among the edited
    # copies of a text that is the original, which all of them resemble most.
    rows = materialize(_prefix_rows(texts, bands, percent).distinct(), "similar-prefixes")
    central = F.col("share") * 2**50 + F.pmod("node", F.lit(2**50))
    hubs = rows.groupBy("token").agg(
        F.min("node").alias("least"), F.max("node").alias("most"), F.max_by("node", central).alias("hub"), F.max_by("size", central).alias("hub_size")
    ).where("least < most").drop("least", "most")
    met = materialize(rows.drop("share").join(hubs, "token"), "similar-hubs")

    marked = named.select("node", "sketch")

    def near(a: str, b: str) -> Column:
        return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)

    def alike(marks: str, size: str, other_marks: str, other_size: str) -> Column:
        apart = sum((F.bit_count(F.col(marks)[i].bitwiseXOR(F.col(other_marks)[i])) for i in range(SKETCH)), F.lit(0))
        return _may_link(apart, size, other_size, percent)

    # Each node is first compared with the hub it shares most tokens with, among
    # those it may be similar to.
    meetings = met.where((F.col("node") != F.col("hub")) & near("size", "hub_size")).groupBy("node", "size", F.col("hub").alias("other"), F.col("hub_size").alias("other_size")).count()
    meetings = meetings.join(marked, "node").join(marked.toDF("other", "other_sketch"), "other").where(alike("sketch", "size", "other_sketch", "other_size"))
    stars = meetings.groupBy(F.col("node").alias("a")).agg(F.max_by("other", F.struct("count", "other")).alias("b")).checkpoint()
    links = _similar(stars, texts, named, bands, percent).checkpoint()
    groups = connected_components(links)

    in_group = met.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    open_tokens = in_group.groupBy("token").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("token")
    rest = in_group.join(open_tokens, "token", "left_semi").join(marked, "node").select("token", "node", "size", "group", "sketch")
    # Both sides are the same rows under the same names, so they are exchanged once.
    one, two = rest.alias("one"), rest.alias("two")
    pairs = one.join(two, F.col("one.token") == F.col("two.token")).where(
        (F.col("one.node") > F.col("two.node")) & (F.col("one.group") != F.col("two.group")) & near("one.size", "two.size") & alike("one.sketch", "one.size", "two.sketch", "two.size")
    )
    pairs = pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct().join(stars, ["a", "b"], "left_anti").checkpoint()
    more = _similar(pairs, texts, named, bands, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    labelled = named.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(least, "group").select("node", "component_id")
    return nodes.join(component, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document under ``root``."""
    return group_similar(spark.read.parquet(f"{root}/documents.parquet"))

"""SentencePiece BPE encoding without a merge loop, and decoding.

The usual encoder merges neighbours one at a time. Here a table holds, for
each beginning of a word, the last token of its encoding. That token is
unique: among the vocabulary entries that end there (an automaton lists them),
it is the one that stands unmerged beside the last token of the part before
it. Whether two tokens stand unmerged side by side is asked once per pair and
remembered. Ids are then read off the table from the end.

Tokens never reach from one word into the next, so each word is encoded once
and remembered, with a bound on how many words are kept.
"""

from __future__ import annotations

import gc
import math
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Spaces belong to the word after them; the last ones stand alone.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words and token pairs remembered by each worker before it starts afresh.
REMEMBERED = 200_000
#: Characters encoded before a batch of results is handed on.
BATCH_CHARS = 4_000_000


class Ending(dict):
    """A state of the automaton that lists the vocabulary entries ending at
    each character: the longest end of the text so far that begins an entry.

    ``pieces`` has (length, id) of the entries that are an end of it, longest
    first. As a dict it maps the next character to the next state; each step
    is worked out when it is first taken.
    """

    def __init__(self, text: str, states: dict[str, Ending], ids: dict[str, int]):
        super().__init__()
        self.text, self.states = text, states
        self.pieces = [(len(text) - i, ids[text[i:]]) for i in range(len(text)) if text[i:] in ids]

    def __missing__(self, letter: str) -> Ending:
        text = self.text + letter
        while text not in self.states:
            text = text[1:]
        self[letter] = state = self.states[text]
        return state


class PieceCodec(dict):
    """Encodes and decodes with one model file (BPE with byte fallback, a
    space put before each text, white space kept).

    As a dict it maps a word to its ids, as the bytes of 32-bit integers.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.raw: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.raw.append(bytes([value]))
            elif model.is_control(i):
                self.raw.append(b"")
            elif model.is_unknown(i):
                self.raw.append(" ⁇ ".encode())
            else:
                self.score[piece], self.ids[piece] = model.get_score(i), i
                self.raw.append(piece.replace(SPACE, " ").encode())
        self.grown: dict[int, tuple[list, list]] = {}
        self.pairs: dict[int, bool] = {}
        whole = {}
        for piece, i in self.ids.items():
            if edges := self._edges(piece):
                self.grown[i] = edges
                whole[piece] = i
        states: dict[str, Ending] = {}
        for begin in {piece[:n] for piece in whole for n in range(len(piece) + 1)}:
            states[begin] = Ending(begin, states, whole)
        self.no_ending = states[""]

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece's first and last part grow while its characters merge:
        for each end the parts in turn, with the score of the merge that made
        them. None if merging doesn't lead to this piece."""
        parts, first, last = list(piece), [(0.0, piece[0])], [(0.0, piece[-1])]
        while len(parts) > 1:
            # Best score first, leftmost among equals.
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return None
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append((best[0], parts[0]))
            if i == len(parts) - 1:
                last.append((best[0], parts[-1]))
        return first, last

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens stand unmerged side by side: at no time does a
        merge across their border come before the next one on either side."""
        (_, a), (b, _) = self.grown[left], self.grown[right]
        i = j = 0
        apart = True
        while True:
            next_a = a[i + 1][0] if i + 1 < len(a) else -math.inf
            next_b = b[j + 1][0] if j + 1 < len(b) else -math.inf
            across = self.score.get(a[i][1] + b[j][1])
            if across is not None and across > next_a and across >= next_b:
                apart = False
                break
            if next_a == next_b == -math.inf:
                break
            if next_a >= next_b:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left << 32 | right] = apart
        return apart

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word. A character that no vocabulary entry ends on
        is spelt out in bytes and merges with nothing."""
        last = [-1] * (len(word) + 1)
        size = [1] * (len(word) + 1)
        known = self.pairs.get
        state = self.no_ending
        for end, letter in enumerate(word, 1):
            state = state[letter]
            for length, token in state.pieces:
                before = last[end - length]
                if before >= 0:
                    apart = known(before << 32 | token)
                    if apart is None:
                        apart = self._stay_apart(before, token)
                    if not apart:
                        continue
                last[end], size[end] = token, length
                break
        ids, at = [], len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= size[at]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # Words longer than any dictionary's are not worth keeping.
        value = array("i", self.word_ids(word)).tobytes()
        if len(word) <= 64:
            self[word] = value
        return value

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with the end id."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + np.int32(self.end_id).tobytes(), "int32")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@contextmanager
def open_codec(model_file: str) -> Iterator[PieceCodec]:
    """A codec for one partition. Spark keeps idle workers for later tasks, so a
    codec that outlived its partition would take up memory in each of them."""
    codec = PieceCodec(model_file)
    try:
        yield codec
    finally:
        # Its states refer to each other, so only the collector frees them.
        codec.__dict__.clear()
        codec.clear()
        gc.collect()


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row: the ids of the whole text with an
    end id, and the text that these ids give back.

    NULL counts as empty and gives the end id alone. Each row is encoded by
    itself, whatever its id; other columns are not read. ``model_file`` must
    be readable on every machine.
    """

    def pack(codec: PieceCodec, keys: list, encoded: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, encoded)], dtype="int32")
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded)))
        texts = pa.array([codec.decode(x) for x in encoded], pa.string())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists, texts], ["doc_id", "ids", "decoded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_codec(model_file) as codec:
            for batch in batches:
                keys, encoded, chars = [], [], 0
                for key, text in zip(batch.column(0), batch.column(1)):
                    text = text.as_py() or ""
                    keys.append(key.as_py())
                    encoded.append(codec.encode(text))
                    chars += len(text)
                    if chars >= BATCH_CHARS:
                        yield pack(codec, keys, encoded)
                        keys, encoded, chars = [], [], 0
                if keys:
                    yield pack(codec, keys, encoded)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def standard_model() -> str:
    """The 32k-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_report(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document
    under ``root``."""
    coded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), model_file or standard_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )

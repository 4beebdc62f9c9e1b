"""Packing tokenized documents into training sequences under several limits at once.

A sequence has room for so many tokens, segments (pieces of different documents)
and tokens that bear loss.  Documents longer than a sequence fill whole ones; what
is left of them and all shorter ones are placed by the dot-product heuristic:
the open sequence takes the piece that fits and whose demands point most in the
direction of the room that is left, so no limit is used up long before the
others.  Where nothing fits and a useful gap remains, a piece is cut to fill it.

Each task packs a stream of pieces, a few thousand at a time, so its memory does
not depend on how many documents it gets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.words import batches

#: Pieces that compete for the open sequence.
POOL = 1024
#: Gaps of fewer tokens are padded rather than filled with a cut piece.
LEAST_CUT = 32
#: Words whose ids a task remembers; beyond that it starts afresh.
MEMORY = 1_000_000
#: Text whose ids tell whether a vocabulary works word by word.
PROBE = "Some words, IN mixed Case. Déjà  vu; ends!\nunbelievably 42"

_ODD_BLANKS = "\x1c\x1d\x1e\x1f"
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?|]?")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, computed when first asked for.

    Where a vocabulary ignores case, drops blanks and parts letters from
    punctuation, a text's ids are those of its words in a row, and a word's those
    of its letters and its mark.  Texts of other vocabularies are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = True
        self.by_word = self.of(PROBE) == self.encode(PROBE)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        if not _PLAIN.fullmatch(word):
            found = self.encode(word)
        elif not word[-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        elif not word.islower():
            found = self[word.lower()]
        elif word.isascii():
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word)])
        else:
            found = self.encode(word)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if not self.by_word or any(c in text for c in _ODD_BLANKS):  # split() also splits at these four, the tokenizer does not
            return self.encode(text)
        return b"".join([self[w] for w in text.split()])


class Packer:
    """Fills one sequence after another from a pool of pieces."""

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = tokens, segments, loss
        self.lengths, self.losses, self.pieces, self.used = np.zeros(2 * POOL), np.zeros(2 * POOL), [None] * (2 * POOL), 0
        self.sequence = -1
        self.open()

    def open(self) -> None:
        self.sequence += 1
        self.tokens, self.segments, self.loss = self.limits

    def add(self, loss: int, piece: "Piece") -> None:
        self.lengths[self.used], self.losses[self.used] = len(piece.ids) // 4, loss
        self.pieces[self.used] = piece
        self.used += 1

    def choose(self) -> int:
        """The piece that fits and best follows the room left (largest dot product of shares); -1 if none fits."""
        lengths, losses = self.lengths[:self.used], self.losses[:self.used]
        score = lengths * (self.tokens / self.limits[0] ** 2) + losses * (self.loss / max(1, self.limits[2]) ** 2)
        score += self.segments / self.limits[1] ** 2
        score[(lengths > self.tokens) | (losses > self.loss)] = -1
        best = int(np.argmax(score))
        return best if score[best] >= 0 and self.segments > 0 else -1

    def take(self, least: int) -> Iterator[tuple[int, int, int, "Piece"]]:
        """Place pieces until ``least`` are left: sequence, offset, tokens taken, piece."""
        while self.used > least:
            at = self.choose()
            if at < 0:  # fill the gap with the head of the longest piece, if that is worth a cut
                at = int(np.argmax(self.lengths[:self.used]))
                quiet = self.lengths[at] - self.losses[at]  # a piece's tokens without loss come first
                length = int(min(self.tokens, quiet + self.loss))
                # An empty sequence takes what it can, or low limits would leave one after another empty.
                if self.segments < 1 or length < (1 if self.tokens == self.limits[0] else LEAST_CUT):
                    self.open()
                    continue
            else:
                length = int(self.lengths[at])
            piece, loss = self.pieces[at], max(0, length - int(self.lengths[at] - self.losses[at]))
            yield self.sequence, self.limits[0] - self.tokens, length, piece
            self.tokens, self.segments, self.loss = self.tokens - length, self.segments - 1, self.loss - loss
            if length < self.lengths[at]:
                self.lengths[at] -= length
                self.losses[at] -= loss
                self.pieces[at] = piece.rest(length)
            else:
                self.used -= 1
                for row in (self.lengths, self.losses, self.pieces):
                    row[at] = row[self.used]


class Piece:
    """A run of a document's tokens: what to return with it, where it starts, and its ids as bytes."""

    __slots__ = ("id", "total", "start", "ids")

    def __init__(self, id, total: int, start: int, ids: bytes):
        self.id, self.total, self.start, self.ids = id, total, start, ids

    def rest(self, taken: int) -> "Piece":
        return Piece(self.id, self.total, self.start + taken, self.ids[4 * taken:])


def pack(documents: DataFrame, tokenizer: str, tokens: int = 2048, segments: int = 128, loss_tokens: int | None = None,
         end: int = 1, id: str = "doc_id", text: str = "text", prompt_tokens: str | None = None) -> DataFrame:
    """Pack every document's token ids, each followed by ``end``, into sequences.

    ``tokenizer`` is the path of a vocabulary file that every executor can read.
    ``prompt_tokens`` names a column with the number of leading tokens that bear
    no loss (none by default); ``loss_tokens`` limits the others per sequence.

    Returns a row per piece: the id, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).  Every token is
    in exactly one piece.  NULL and empty texts are their end token alone;
    repeated rows are packed as often as they occur.  Limits below 1 are refused.
    """
    if min(tokens, segments, tokens if loss_tokens is None else loss_tokens) < 1:
        raise ValueError("a sequence needs room for at least one token, one segment and one token that bears loss")
    kind = documents.schema[id].dataType.simpleString()
    prompt = F.coalesce(F.col(prompt_tokens).cast("bigint"), F.lit(0)) if prompt_tokens else F.lit(0).cast("bigint")
    docs = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), prompt.alias("prompt"))
    last = np.array([end], "<u4").tobytes()

    def tokenize(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(tokenizer)
        for batch in batches(rows, "text", 2 << 20):
            out = []
            for key, body, quiet in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(),
                                        batch.column("prompt").to_pylist()):
                ids = known.of(body) + last
                total = len(ids) // 4
                for start in range(0, total, tokens):
                    part = ids[4 * start:4 * (start + tokens)]
                    size = len(part) // 4
                    out.append((key, total, start, min(size, max(0, start + size - quiet)), part))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["id", "total", "start", "loss", "ids"])

    def place(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        packer = Packer(tokens, segments, tokens if loss_tokens is None else loss_tokens)
        fields, out = None, []

        def done() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 7
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields)], names=[
                "id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def emit(least: int) -> Iterator[pa.RecordBatch]:
            for sequence, offset, length, piece in packer.take(least):
                out.append((piece.id, piece.start, length, piece.ids[:4 * length], piece.total, first + sequence, offset))
                if len(out) >= 2048:
                    yield done()

        for batch in rows:
            fields = (batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)
            for key, total, start, loss, ids in zip(*(c.to_pylist() for c in batch.columns)):
                packer.add(loss, Piece(key, total, start, ids))
                if packer.used >= 2 * POOL:
                    yield from emit(POOL)
        if fields:
            yield from emit(0)
            yield done()

    # One task for every few thousand documents, up to the session's number of shuffle partitions.
    spark = documents.sparkSession
    tasks = max(1, min(documents.count() // (4 * POOL), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    pieces = docs.mapInArrow(tokenize, f"id {kind}, total bigint, start bigint, loss bigint, ids binary")
    packed = pieces.repartition(tasks, F.xxhash64("id", "start", "ids")).mapInArrow(
        place, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id)


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2048 tokens of the 49k-word vocabulary, with a checksum in place of the ids."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack(documents, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))

"""Store documents as token ids in compressed bit or byte planes, and read them back.

A token table is a folder of Parquet files whose rows are chunks: whole
documents one after another, in ascending order of ``doc_id`` over all files.
A chunk's ids are cut into blocks of fixed size.  Each block is transposed, so
that the bytes (or bits) of equal weight lie together, and every such plane is
compressed by itself with zstandard.  The other columns are the chunk index: it
finds a document without unpacking anything.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from lastmile.llm.row_keys import with_row_key
from lastmile.llm.texts import batch_parts

BLOCK_IDS = 1 << 16
WORDS_KEPT = 1_200_000
_CHUNK = "shard int, first long, n_ids long, documents array<struct<doc_id: long, at: long, n_tokens: long>>, kind string, planes array<binary>"
#: How a byte-level tokenizer cuts a text before it merges bytes within each part.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space on both sides of a blank joins with it into one part; any other blank begins a new one.
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
#: Its vocabulary writes visible Latin-1 characters as themselves, and the other bytes as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_BLANK = chr(_LETTERS[32])


class WordEncoder(dict):
    """Encodes texts with a byte-level tokenizer, each distinct word only once while it stays in memory.

    As a dictionary, it has the ids of every word with one blank before it, as
    little-endian unsigned 32-bit integers.  The name of a special token within a
    text is ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Punctuation and endings recur in very many words.
        self.part = lru_cache(maxsize=1 << 16)(self._part)

    def _part(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable()
        letters = part.replace(" ", _BLANK) if plain else part.encode().decode("latin-1").translate(_LETTERS)
        ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, text: str) -> bytes:
        return b"".join(map(self.part, _PARTS.findall(text)))

    def __missing__(self, word: str) -> bytes:
        # Most words are letters alone or with one mark behind them, which needs no pattern.
        if word.isalpha():
            ids = self._part(f" {word}")
        elif word[:-1].isalpha() and word[-1] in ".,;:!?":
            ids = self._part(f" {word[:-1]}") + self.part(word[-1])
        else:
            ids = self._merged(f" {word}")
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > WORDS_KEPT:
            self.clear()
        if _WIDE_GAP.search(text):
            return b"".join([self[x[1:]] if x[0] == " " else self._merged(x) for x in _PARTS.findall(text)])
        head, *words = text.split(" ")
        return self._merged(head) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return WordEncoder(tokenizer_file)


def to_planes(ids: np.ndarray, kind: str = "bytes") -> list[bytes]:
    """The compressed planes of unsigned 32-bit ids: 4 of bytes or 32 of bits for each block."""
    pack, planes = zstandard.ZstdCompressor(level=1), []
    for start in range(0, len(ids), BLOCK_IDS):
        table = ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if kind == "bits":
            table = np.unpackbits(table, axis=1, bitorder="little")
            planes += [pack.compress(np.packbits(plane).tobytes()) for plane in table.T]
        else:
            planes += [pack.compress(plane.tobytes()) for plane in table.T]
    return planes


def from_planes(planes: list[bytes], n_ids: int, kind: str = "bytes") -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, width, blocks = zstandard.ZstdDecompressor(), 32 if kind == "bits" else 4, []
    for i in range(0, len(planes), width):
        rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[i : i + width]])
        if kind == "bits":
            count = min(BLOCK_IDS, n_ids - i // width * BLOCK_IDS)
            rows = np.packbits(np.unpackbits(rows, axis=1)[:, :count].T, axis=1, bitorder="little").T
        blocks.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, kind: str = "bytes", chunk_ids: int = 1 << 19) -> None:
    """Encode the whole text of every document and store the ids at ``path``, a folder that does not exist yet.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_id``, so a null or empty text is that id alone.
    Documents without an id come first, and rows that share an id lie together.
    ``kind`` is ``bytes`` or ``bits``.  A chunk is complete with the document that
    brings it to ``chunk_ids``, so only a longer document makes a longer one.  A byte-level tokenizer file is needed,
    under the same path on all executors.
    """
    if kind not in ("bytes", "bits"):
        raise ValueError(f"kind is bytes or bits, not {kind}")
    end = np.array([end_id], "<u4").tobytes()
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK))

    def chunk(shard: int, first: int, held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        ids, at, index = np.frombuffer(b"".join(x for _, x in held), "<u4"), 0, []
        for doc_id, x in held:
            index.append({"doc_id": doc_id, "at": at, "n_tokens": len(x) // 4})
            at += len(x) // 4
        row = {"shard": shard, "first": first, "n_ids": at, "documents": index, "kind": kind, "planes": to_planes(ids, kind)}
        return pa.RecordBatch.from_pylist([row], schema)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        first = size = 0
        held: list[tuple[int | None, bytes]] = []
        for batch in (part for whole in batches for part in batch_parts(whole)):
            texts, doc_ids = (column.to_pylist() for column in batch.columns)
            for doc_id, text in zip(doc_ids, texts, strict=True):
                ids = encoder.encode(text or "")
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= chunk_ids:
                    yield chunk(shard, first, held)
                    first, size, held = first + size, 0, []
        if held:
            yield chunk(shard, first, held)

    # The row's own key spreads rows that share one id over several tasks.
    keyed = with_row_key(documents.select("text", F.col("doc_id").cast("long").alias("doc_id")), "_row")
    order = ["doc_id", F.xxhash64("_row")]
    dealt = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("text", "doc_id")
    dealt.mapInArrow(chunks, _CHUNK).write.option("compression", "uncompressed").parquet(path)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The chunks, with ``first`` counted over all files."""
    table = spark.read.parquet(path)
    # One row for each task that wrote the table.
    sizes = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("shard", before.alias("before")))
    return table.join(starts, "shard").withColumn("first", F.col("first") + F.col("before")).drop("before")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens) of every stored document; ``start`` counts the ids of all documents before it."""
    found = _placed(spark, path).select("first", F.explode("documents").alias("d"))
    return found.select("d.doc_id", (F.col("first") + F.col("d.at")).alias("start"), "d.n_tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ``ids`` holds little-endian unsigned 32-bit integers."""
    found = "doc_id long, start long, n_tokens long, ids binary"
    schema = to_arrow_schema(StructType.fromDDL(found))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            data = from_planes(row["planes"], row["n_ids"], row["kind"]).tobytes()
            documents = [(d["doc_id"], row["first"] + d["at"], d["n_tokens"], data[4 * d["at"] : 4 * (d["at"] + d["n_tokens"])]) for d in row["documents"]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*documents, strict=True), schema, strict=True)], schema=schema)

    return _placed(spark, path).select("first", "n_ids", "documents", "kind", "planes").mapInArrow(unpack, found)

"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the bytes cuts every text where the hash of the last 32 bytes
says so, so passages that documents share are cut alike wherever they stand.
Documents are first brought together by their smallest cut hash, which copies and
near copies have in common; the rebalancing shuffle splits a group that is too
large for one task. Each task then encodes a chunk once and reuses it.

The tokens around a cut depend on both sides. A position between a visible ASCII
character and a space or line feed always ends a token, whatever stands around it,
so only the text between the last such position before a cut and the first one
after it is encoded again. If a chunk has none, the stretch runs on through it,
until both ends agree with the encoding of the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.llm.tokenizer import Tokenizer, read_vocabulary

#: One cut in this many bytes on average; must be a power of two.
MEAN_CHUNK = 1024
#: Bytes of chunk text that a task keeps encoded at a time.
CACHE_BYTES = 48_000_000
_STEPS = (1, 2, 4, 8, 16)
_GEAR = np.random.RandomState(20240229).randint(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)
_STABLE = re.compile(rb"[!-~](?=[ \n])")
_LAST_STABLE = re.compile(rb"(?s).*[!-~](?=[ \n])")


def cuts(data: np.ndarray, mean_chunk: int = MEAN_CHUNK) -> tuple[np.ndarray, np.ndarray]:
    """(cut positions, hashes there) of a byte array: the chunk before a position ends there."""
    h = _GEAR[data]
    for n in _STEPS:
        if len(h) > n:
            h[n:] += h[:-n] << np.uint32(n)
    at = np.flatnonzero((h >> np.uint32(8)) % np.uint32(mean_chunk) == 0)
    return at + 1, h[at]


def sharing_key(texts: pa.Array) -> pa.Array:
    """A number that texts with much in common tend to share: the smallest hash at a cut, or a hash of a text without cuts."""
    keys = []
    for text in texts.to_pylist():
        raw = (text or "").encode()
        hashes = cuts(np.frombuffer(raw, dtype=np.uint8))[1]
        keys.append(int((hashes * np.uint32(2654435761)).min()) if len(hashes) else zlib.crc32(raw))
    return pa.array(keys, pa.int64())


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping encoded chunks up to ``cache_bytes``."""

    def __init__(self, tokenizer: Tokenizer, mean_chunk: int = MEAN_CHUNK, cache_bytes: int = CACHE_BYTES):
        self.tokenizer, self.mean_chunk, self.cache_bytes = tokenizer, mean_chunk, cache_bytes
        self._known: dict[bytes, tuple[int, int, np.ndarray | None]] = {}
        self._held = 0

    def _chunk(self, chunk: bytes) -> tuple[int, int, np.ndarray | None]:
        """(start, end, ids) of the part that encodes alike in any surroundings; ids is None if there is no such part."""
        known = self._known.get(chunk)
        if known is None:
            first = _STABLE.search(chunk)
            if first is None:
                known = (len(chunk), len(chunk), None)
            else:
                start, end = first.end(), _LAST_STABLE.match(chunk).end()
                known = (start, end, self.tokenizer.encode(chunk[start:end].decode()))
            if self._held > self.cache_bytes:
                self._known.clear()
                self._held = 0
            self._known[chunk] = known
            self._held += 2 * len(chunk)
        return known

    def encode(self, text: str) -> np.ndarray:
        raw = text.encode()
        ends = cuts(np.frombuffer(raw, dtype=np.uint8), self.mean_chunk)[0].tolist()
        out, at, joint = [], 0, 0
        for end in [*ends, len(raw)]:
            start, stop, ids = self._chunk(raw[at:end])
            if ids is not None:
                out += [self.tokenizer.encode(raw[joint : at + start].decode()), ids]
                joint = at + stop
            at = end
        out.append(self.tokenizer.encode(raw[joint:].decode()))
        return np.concatenate(out)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids array<int>) of every row's whole text; null text encodes as empty. Other columns are not read.

    Rows with equal ids are encoded separately, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("bigint")
    def key(texts: pa.Array) -> pa.Array:
        return sharing_key(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(Tokenizer(vocabulary.value))
        for batch in batches:
            for at in range(0, max(1, batch.num_rows), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    grouped = rows.withColumn("shares", key("text")).hint("rebalance", "shares").drop("shares")
    kind = rows.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with its column of ids replaced by the decoded ``text``; null ids decode to null."""
    vocabulary = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    loaded: list[Tokenizer] = []

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(Tokenizer(vocabulary.value))
        return pa.array([None if x is None else loaded[0].decode(x.values.to_numpy()) for x in column], pa.string())

    others = [F.col(f"`{c}`") for c in tokens.columns if c != ids]
    return tokens.select(*others, text(ids).alias("text"))

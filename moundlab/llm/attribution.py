"""Token counts per section, from one encoding of each whole document.

Encoding sections on their own would give other tokens at their edges. Here the
fields of a row are joined into one text and encoded once; each token's character
span comes from its bytes and is matched with the spans of the sections. A token
that crosses a boundary goes to the section in which it begins (``rule="first"``)
or ends (``rule="last"``), so the counts of a document add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundlab.llm.tokenizer import Tokenizer, read_vocabulary


def token_spans(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """(first character, last character) of every token. A character cut across tokens belongs to each of them."""
    ends = np.cumsum(tokenizer.lengths[tokenizer.encode(text)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    character = np.cumsum((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80) - 1
    return (character[starts], character[ends - 1]) if len(ends) else (starts[:0], starts[:0])


def sections(fields: list[str], separator: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined text, and for every section its field number and first character; a section ends with its separator."""
    starts, owner, at = [], [], 0
    for k, field in enumerate(fields):
        for part in field.split(separator):
            starts.append(at)
            owner.append(k)
            at += len(part) + len(separator)
    return separator.join(fields), np.array(owner), np.array(starts)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",), separator: str = "\n", rule: str = "first") -> DataFrame:
    """One row per section: id, field, section (from 0 within the row), start, end (characters of the joined text) and n_tokens.

    ``fields`` are joined by ``separator``, which also splits them into sections,
    lines by default. A null field counts as empty and is one empty section; rows
    with equal ids are counted separately, and an empty table gives no rows.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule must be 'first' or 'last'")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    names = [f"f{k}" for k in range(len(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = [part.column(n).to_pylist() for n in names]
                made = []
                for row, values in enumerate(zip(*columns)):
                    text, owner, starts = sections([v or "" for v in values], separator)
                    span = token_spans(tokenizer, text)[rule == "last"]
                    counts = np.bincount(np.searchsorted(starts, span, side="right") - 1, minlength=len(starts))
                    ends = np.append(starts[1:], len(text))
                    made.append((np.full(len(starts), row), owner, np.arange(len(starts)), starts, ends, counts))
                row, owner, index, starts, ends, counts = (np.concatenate(x) for x in zip(*made))
                field = pa.DictionaryArray.from_arrays(pa.array(owner, pa.int32()), pa.array(list(fields))).cast(pa.string())
                numbers = [pa.array(x, pa.int64()) for x in (index, starts, ends, counts)]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), field, *numbers], ["id", "field", "section", "start", "end", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), *[F.col(f).alias(n) for f, n in zip(fields, names)])
    schema = f"id {rows.schema['id'].dataType.simpleString()}, field string, section bigint, start bigint, end bigint, n_tokens bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)

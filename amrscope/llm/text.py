"""Helpers shared by the text operators: Arrow batches of documents in,
columns out, a bounded number of bytes at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text handled at once inside a task; numpy kernels need about 50 times this.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
           ) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Document ids and UTF-8 texts (null: empty), about ``limit`` bytes at a
    time. A longer text comes alone."""
    for batch in batches:
        ids, texts = [], []
        size = 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            raw = text.as_py() or b""
            if ids and size + len(raw) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(raw)
            size += len(raw)
        if ids:
            yield ids, texts


def map_documents(docs: DataFrame, kernel: Callable[[list, list[bytes]], dict], schema: str,
                  carry: bool = False) -> DataFrame:
    """Apply ``kernel(ids, texts) -> {column: values}`` to all documents.

    With ``carry``, a struct ``document`` holds each row as it was."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    wanted = StructType.fromDDL(schema)
    if carry:
        # the text travels once, inside the row
        columns[1:] = [F.struct("*").alias("document")]
        wanted = wanted.add("document", StructType(docs.schema.fields))

    def run(batches):
        for batch in batches:
            start, rows = 0, batch.column(1)
            if carry:
                batch = pa.RecordBatch.from_arrays([batch.column(0), rows.field("text").cast(pa.string())], ["doc_id", "text"])
            for ids, texts in slices([batch]):
                out = kernel(ids, texts)
                if carry:
                    out["document"] = rows.slice(start, len(ids))
                    start += len(ids)
                yield pa.RecordBatch.from_pydict(out)

    return docs.select(*columns).mapInArrow(run, wanted)


def remainder(doc_id: int | None, modulus: int) -> int:
    """crc32 of the id as text, modulo ``modulus`` (null: empty text)."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % modulus


def remainder_column(doc_id: str, modulus: int) -> Column:
    """The same remainder as a column expression."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus

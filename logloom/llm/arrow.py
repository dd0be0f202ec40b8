"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in runs of rows with about SLICE_BYTES of text each, and the
    rows' text as UTF-8 (null: empty), so that memory doesn't follow the batch
    size.  A longer text is a run of its own."""
    texts = batch.column(column).cast(pa.large_binary())
    start, size = 0, 0
    values: list[bytes] = []
    for i in range(len(batch)):
        value = texts[i].as_py() or b""
        if values and size + len(value) > SLICE_BYTES:
            yield batch.slice(start, i - start), values
            start, size, values = i, 0, []
        values.append(value)
        size += len(value)
    if values:
        yield batch.slice(start), values

"""Find and remove benchmark passages in training documents.

The word windows of the benchmark items form a hash set that every task gets
as a broadcast.  Tasks scan the windows of whole document texts against it
and compare the words of each candidate, so a hash collision never counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.llm.arrow import slices, table
from logloom.runtime import free_name, stored

WINDOW_WORDS = 10
#: Items of fewer words are common phrases; finding one is no reason to drop a document.
MIN_ITEM_WORDS = 5
#: Benchmark text that one broadcast may hold.
BROADCAST_BYTES = 8 << 20

# Letters, digits and everything beyond ASCII are word characters; A-Z count as a-z.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_BETWEEN = b"|"  # stands between texts; never part of a word
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_words", T.BinaryType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class _Windows:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {_BETWEEN: 0}
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        words: list[int] = []
        for item, (_, text) in enumerate(items):
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_WORD_BYTES).split()]
            size = min(length, len(own))
            if size:
                starts[size] += [(len(words) + i, item) for i in range(len(own) - size + 1)]
            words += own
        self.words = np.array(words, dtype=np.uint64)
        self.by_length = {}
        for size, found in starts.items():
            at, item = np.array(found).T
            hashes = _hashes(self.words, size)[at]
            order = np.argsort(hashes, kind="stable")
            self.by_length[size] = hashes[order], at[order], item[order]

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, length, item) of every benchmark window in words."""
        for size, (hashes, at, item) in self.by_length.items():
            if len(words) < size:
                continue
            seen = _hashes(words, size)
            low = np.searchsorted(hashes, seen)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == seen)
            for i in hit.tolist():
                k = int(low[i])
                while k < len(hashes) and hashes[k] == seen[i]:
                    if np.array_equal(self.words[at[k] : at[k] + size], words[i : i + size]):
                        yield i, size, int(item[k])
                    k += 1


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of size words."""
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + n]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def _scan(batches: Iterable[pa.RecordBatch], windows: _Windows, text: str, column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values in slices(batch, text):
            before = rows.column(column).to_pylist()
            parts = (b" " + _BETWEEN + b" ").join(v.translate(_WORD_BYTES) for v in values).split()
            words = np.fromiter(map(windows.numbers.get, parts, repeat(1 << 40)), dtype=np.uint64, count=len(parts))
            ends = np.append(np.flatnonzero(words == 0), len(words))
            starts = np.append(0, ends[:-1] + 1)
            found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for first, size, item in windows.occurrences(words):
                found[int(np.searchsorted(ends, first))].append((first, size, item))
            hits = []
            for k, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
                old = before[k] or {"n_hit": 0, "hit_words": None, "items": []}
                if k not in found:
                    hits.append(old | {"n_words": end - start})
                    continue
                mask = np.zeros(end - start, dtype=bool)
                if old["hit_words"]:
                    mask |= np.unpackbits(np.frombuffer(old["hit_words"], dtype=np.uint8), count=len(mask)).astype(bool)
                for first, size, _ in found[k]:
                    mask[first - start : first - start + size] = True
                names = {windows.names[item] for *_, item in found[k]}.union(old["items"])
                hits.append({
                    "n_words": end - start, "n_hit": int(mask.sum()),
                    "hit_words": np.packbits(mask).tobytes(), "items": sorted(names),
                })
            place = rows.schema.get_field_index(column)
            yield rows.set_column(place, rows.schema.field(place), pa.array(hits, type=rows.schema.field(place).type))


def mark_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, column: str, window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """docs with a struct column that tells which words are benchmark text.

    Words are runs of letters and digits, A-Z lower-cased.  A window is
    `window` consecutive words of an item of `benchmark` (item_id, text), or
    all words of a shorter item.  The struct holds n_words, n_hit (words
    inside any occurrence of a window), hit_words (a bit per word, null if
    none is hit) and items (sorted distinct item_ids as strings; a null id is
    '').  A null text has no words; an item without words has no windows;
    repeated items change nothing.  All rows and columns of docs stay.

    One broadcast holds at most broadcast_bytes of benchmark text.  A larger
    benchmark is split by hash and the documents are scanned once a part."""
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // broadcast_bytes) or 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").where("text is not null")
    marked = docs.withColumn(column, F.lit(None).cast(_HITS))
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        shared = spark.sparkContext.broadcast([(r["id"], r["text"].encode()) for r in mine])
        marked = marked.mapInArrow(_scanner(shared, window, column), marked.schema)
        if part < parts - 1:
            marked = stored(marked, "marked")
    return marked


def _scanner(shared, window: int, column: str):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan(batches, _Windows(shared.value, window), "text", column)

    return scan


def without_benchmark_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """The rows of docs that hold no benchmark window, all columns unchanged.

    Items of fewer than min_item_words words drop no document, as one or two
    common words stand in most texts; mark_benchmark_words still marks them."""
    column = free_name(docs, "hits")
    words = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    marked = mark_benchmark_words(docs, benchmark.where(F.size(words) >= min_item_words), column, window)
    return marked.where(F.col(column)["n_hit"] == 0).drop(column)


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All rows of docs; from each text the benchmark passages are cut, from
    the first to the last of consecutive hit words."""
    column = free_name(docs, "hits")
    marked = mark_benchmark_words(docs, benchmark, column, window)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hits = batch.column("text").to_pylist(), batch.column(column).to_pylist()
            texts = [_cut(t, h["hit_words"]) if h["n_hit"] else t for t, h in zip(texts, hits)]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, type=batch.schema.field(place).type))

    return marked.mapInArrow(cut, marked.schema).drop(column)


def _cut(text: str, hit_words: bytes) -> str:
    data = text.encode()
    spaced = np.frombuffer(b" " + data.translate(_WORD_BYTES) + b" ", dtype=np.uint8) != 32
    edges = np.flatnonzero(spaced[1:] != spaced[:-1])
    starts, ends = edges[::2], edges[1::2]
    hit = np.unpackbits(np.frombuffer(hit_words, dtype=np.uint8), count=len(starts)).astype(bool)
    steps = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    kept, at = [], 0
    for first, last in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1):
        kept.append(data[at : starts[first]])
        at = int(ends[last])
    return b"".join([*kept, data[at:]]).decode()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the
    benchmark items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, table(spark, folder, "benchmark"), "hits")
    hits = F.col("hits")
    return marked.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
    )

"""Encode documents as token ids and keep them in compact, seekable files.

A token file is Parquet with one row per shard: whole documents in ascending
doc_id order, their ids packed into 64-bit words.  Each word's top four bits
select how many ids it holds and how wide they are, so small ids cost few
bits; an id too wide for the ordinary selectors takes an escape word.  A
table with the first word of every block of ids lets a reader start at any
block, and whole shards are decoded with a few array operations a selector."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.arrow import slices, table, tokenizer_file
from logloom.runtime import scratch_path

END_ID = 1
BLOCK_IDS = 4096
SHARD_IDS = 1 << 18
#: Words that a worker remembers; beyond that it keeps those of the texts at hand.
REMEMBERED = 1_000_000

#: Ids in a word and bits an id, by selector.  The last is the escape: one id of 32 bits.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 32)]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit words, first word of each block) for ids below 2**32.

    Each word takes as many of the next ids as one selector fits; a word
    never crosses into the next block."""
    n = len(ids)
    # For each id the first selector wide enough for it, a row a block.
    level = np.full(-(-n // BLOCK_IDS) * BLOCK_IDS, 255, dtype=np.uint8)
    level[:n] = sum((ids >= np.uint64(1 << bits)).view(np.uint8) for _, bits in SELECTORS[:-1])
    most = np.pad(level.reshape(-1, BLOCK_IDS), ((0, 0), (0, SELECTORS[0][0])), constant_values=255)
    fits = np.full(most.shape, len(SELECTORS) - 1, dtype=np.uint8)
    size = 1
    for s, (count, _) in reversed(list(enumerate(SELECTORS[:-1]))):
        # From the greatest level of `size` ids to that of `count`, at most twice as many.
        most[:, : size - count or None] = np.maximum(most[:, : size - count or None], most[:, count - size :])
        size = count
        fits[most <= s] = s
    fits = fits[:, :BLOCK_IDS].ravel()[:n]
    starts, at, steps = [], 0, np.array([c for c, _ in SELECTORS])[fits].tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = fits[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == s)
        for k in range(count if len(own) else 0):
            words[own] |= ids[starts[own] + k].astype(np.uint64) << np.uint64(k * bits)
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK_IDS))


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in words, as 32-bit numbers.  words may begin at any block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype="<u4")
    for s, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == s)
        for k in range(count if len(own) else 0):
            ids[starts[own] + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


_MARKS = b".,!?;:*#$%&()"


class _Encoder:
    """Ids of whole texts, as 32-bit little-endian numbers.

    A vocabulary with word ends that drops case and white space never joins
    two words, so each distinct word is encoded once and remembered.  Texts
    with the string of a special token, and all texts of other vocabularies,
    are encoded whole."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix) and self._whole("Ab.C, d") == b"".join(map(self._whole, ["ab", ".", "c", ",", "d"]))
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        cut: list[list[bytes] | None] = []
        for text in texts:
            lower = text.lower()
            cut.append(lower.split() if self.by_word and not any(t in lower for t in self.special) else None)
        wanted = {w for words in cut if words for w in words}
        if len(self.known) + len(wanted) > REMEMBERED:
            self.known = {w: self.known[w] for w in wanted if w in self.known}
        self._learn(wanted.difference(self.known))
        known = self.known.__getitem__
        return [self._whole(t.decode()) if words is None else b"".join(map(known, words)) for t, words in zip(texts, cut)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode words, those of letters alone in one go.

        Letters and marks after them never share an id, so they are learnt
        apart; a mark and what follows it might."""
        letters, tails, others = set(), [], []
        for word in words:
            stem = word.rstrip(_MARKS)
            if not stem.decode(errors="replace").isalpha():
                others.append(word)
            elif len(stem) == len(word):
                letters.add(word)
            else:
                letters.add(stem)
                tails.append((word, stem, word[len(stem) :]))
        joined = list(letters.difference(self.known))
        ids = self._ids(b" ".join(joined).decode())
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(ends) == len(joined):
            data, start = ids.tobytes(), 0
            for word, end in zip(joined, ends.tolist()):
                self.known[word] = data[start:end]
                start = end
        else:
            others += joined
        others += {tail for *_, tail in tails}
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        for word, encoded in zip(others, found):
            self.known[word] = array("I", encoded.ids).tobytes()
        for word, stem, tail in tails:
            self.known[word] = self.known[stem] + self.known[tail]


@cache
def _encoder(file: str) -> _Encoder:
    """One encoder a worker, so that later tasks know the words of earlier ones."""
    return _Encoder(file)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of docs (doc_id, text) to token files below path.

    tokenizer: a vocabulary file of the tokenizers library.  Every whole text
    is encoded without added special tokens and ends with end_id; a null text
    is empty.  Documents lie in ascending doc_id order, null ids first;
    repeated ids are ordered by a hash of their text, and each row is kept.

    Rows: part, before (ids of earlier shards of the part; both give the
    documents' order), doc_ids, n_tokens (a number a document), words and
    blocks (see the module's head)."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, size = _encoder(tokenizer), 0, 0
        doc_ids: list = []
        ids: list[bytes] = []
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for rows, values in slices(batch):
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), encoder(values)):
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    size += len(ids[-1]) // 4
                    if size >= SHARD_IDS:
                        yield _shard(before, doc_ids, ids, id_arrow)
                        before, size, doc_ids, ids = before + size, 0, [], []
        if ids:
            yield _shard(before, doc_ids, ids, id_arrow)

    shards = ordered.mapInArrow(
        encode, f"before bigint, doc_ids array<{id_type}>, n_tokens array<bigint>, words binary, blocks array<bigint>"
    )
    shards.select(F.spark_partition_id().alias("part"), "*").write.parquet(path)


def _shard(before: int, doc_ids: list, ids: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    words, blocks = pack(np.frombuffer(b"".join(ids), dtype="<u4"))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([before]), pa.array([doc_ids], pa.list_(id_type)), pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
            pa.array([words.astype("<u8").tobytes()]), pa.array([blocks.tolist()], pa.list_(pa.int64())),
        ],
        ["before", "doc_ids", "n_tokens", "words", "blocks"],
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents
    before it), n_tokens and ids (32-bit little-endian numbers, as binary)."""
    shards = spark.read.parquet(path)
    # A row for each written part, however many documents there are.
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = sorted(map(tuple, shards.groupBy("part").agg(F.max(F.col("before") + size)).collect()))
    starts, total = [], 0
    for part, n in sizes:
        starts.append((part, total))
        total += n
    placed = shards.join(F.broadcast(spark.createDataFrame(starts, "part int, part_start bigint")), "part")
    return _documents(placed.select("doc_ids", "n_tokens", "words", (F.col("part_start") + F.col("before")).alias("start")))


def _documents(shards: DataFrame) -> DataFrame:
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                ids = unpack(np.frombuffer(row.column("words")[0].as_py(), dtype="<u8"))
                n = np.array(row.column("n_tokens")[0].as_py(), dtype=np.int64)
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [
                        row.column("doc_ids").flatten(), pa.array(row.column("start")[0].as_py() + ends - n), pa.array(n),
                        pa.array([ids[a:b].tobytes() for a, b in zip((ends - n).tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return shards.mapInArrow(decode, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files, reads the files back and gives
    each document's place, length and checksum from them."""
    path = scratch_path(spark, "tokens")
    docs = table(spark, folder, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)

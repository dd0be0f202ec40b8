"""Pack tokenised documents into training sequences of one length.

Each task goes once through its documents and keeps a fixed number of
sequences open.  A bitset of their free space finds the tightest one that a
piece fits into; when too many are open, the fullest is closed.  What is still
open at a task's end is packed again, across tasks and longest pieces first."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from logloom.llm.arrow import SLICE_BYTES, slices, table, tokenizer_file
from logloom.runtime import stored

SEQUENCE_IDS = 2048
END_ID = 0
OPEN_SEQUENCES = 256
#: Ids that one task packs again; it keeps all their sequences open.
REPACKED_IDS = 1 << 20

_PIECE = "doc_id {}, piece int, start bigint, ids binary, sequence bigint, offset bigint"


class Sequences:
    """Open sequences, found by their free space."""

    def __init__(self, size: int, most: int | None):
        self.size, self.most, self.count = size, most, 0
        self.spaces = 0  # bit n is set if a sequence has room for n ids
        self.by_space: dict[int, list[list]] = defaultdict(list)

    def _take(self, space: int) -> list:
        group = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return group

    def add(self, length: int, piece) -> list | None:
        """Put a piece into the fullest sequence with room for it; gives a
        sequence that is closed by that."""
        fitting = self.spaces >> length
        space, group = self.size, []
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            group = self._take(space)
        group.append((self.size - space, piece))
        if space == length:
            return group
        self.by_space[space - length].append(group)
        self.spaces |= 1 << (space - length)
        self.count += 1
        if self.most is not None and self.count > self.most:
            return self._take((self.spaces & -self.spaces).bit_length() - 1)
        return None

    def rest(self) -> Iterator[list]:
        while self.spaces:
            yield self._take((self.spaces & -self.spaces).bit_length() - 1)


@cache
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary file of the tokenizers library, run by tiktoken,
    which gives the same ids in a quarter of the time."""
    tokenizer = Tokenizer.from_file(vocabulary)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # Byte-level vocabularies write the bytes that don't print as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printed)]
    byte = {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in t): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def _rows(id_type: pa.DataType, groups: Iterable[tuple[int | None, list]]) -> Iterator[pa.RecordBatch]:
    """Batches of about SLICE_BYTES from (sequence, its pieces)."""
    names = ["doc_id", "piece", "start", "ids", "sequence", "offset"]
    types = [id_type, pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    rows: list[tuple] = []
    size = 0
    for sequence, group in groups:
        for offset, piece in group:
            rows.append((*piece, sequence, offset))
            size += len(piece[-1]) + 64
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most size ids.

    docs: doc_id and text; other columns are left out, repeated rows are packed
    each, and a null text is empty.  vocabulary: a byte-pair vocabulary file of
    the tokenizers library.  Each text's ids end with end_id.  Only documents of over
    size ids are cut: the first piece takes what is over whole sequences.

    Returns doc_id, piece (from 0), start (the document's ids before it), ids
    (32-bit little-endian numbers, as binary), sequence_id, and offset (the
    sequence's ids before it)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            for rows, texts in slices(batch):
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                    ids = encoding.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        yield doc_id, k, a, ids[4 * a : 4 * b]

    def first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> Iterator[tuple[int | None, list]]:
            sequences, number = Sequences(size, OPEN_SEQUENCES), 0
            for piece in pieces(batches):
                group = sequences.add(len(piece[-1]) // 4, piece)
                if group:
                    yield number, group
                    number += 1
            yield from ((None, group) for group in sequences.rest())

        yield from _rows(arrow_id, closed())

    def last_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> Iterator[tuple[int, list]]:
            sequences, number = Sequences(size, None), 0
            for batch in batches:
                for piece in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "piece", "start", "ids")]):
                    group = sequences.add(len(piece[-1]) // 4, piece)
                    if group:
                        yield number, group
                        number += 1
            yield from enumerate(sequences.rest(), number)

        yield from _rows(arrow_id, closed())

    arrow_id = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = _PIECE.format(id_type)
    # Sequences are numbered within a task; the task's number makes them one of a kind.
    number = F.spark_partition_id().cast("long") * (1 << 32) + F.col("sequence")
    placed = stored(
        docs.select("doc_id", "text").mapInArrow(first_pass, schema).withColumn("sequence_id", number), "packed"
    )
    left = placed.where(F.col("sequence").isNull())
    tasks = -(-(left.agg(F.sum(F.octet_length("ids"))).first()[0] or 1) // (4 * REPACKED_IDS))
    again = left.drop("sequence_id").repartition(tasks).sortWithinPartitions(F.octet_length("ids").desc(), "doc_id", "piece")
    again = again.mapInArrow(last_pass, schema).withColumn("sequence_id", -1 - number)
    both = placed.where(F.col("sequence").isNotNull()).unionByName(again)
    return both.select("doc_id", "piece", "start", "ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents and gives each piece's place, length and checksum."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    length = F.octet_length("ids").cast("long") / 4
    return packed.select(
        "doc_id", "piece", "start", length.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset",
    )

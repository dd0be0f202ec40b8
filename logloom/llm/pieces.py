"""Encode and decode texts with a SentencePiece vocabulary.

Words are encoded with their space mark, each distinct one once.  Sorted,
they form a trie: a word shares its first letters with the one before, and so
everything that was worked out for the shared prefix.  For each prefix the
forward pass keeps the last piece of its best segmentation, and the traversal
goes depth-first, dropping letters back to the shared prefix and adding new
ones.

In a unigram vocabulary the best segmentation has the highest sum of scores.
In a byte-pair vocabulary it is the one that merging gives: a piece may
follow another only if merging their joined text gives these two again, and
exactly one chain of such neighbours reaches every prefix."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from logloom.llm.arrow import slices, table, tokenizer_file

MARK = "▁"
#: Words that a worker remembers; beyond that it keeps those of the texts at hand.
REMEMBERED = 500_000
#: Pairs of pieces, and endings, that it remembers before it starts afresh.
REMEMBERED_PARTS = 200_000
#: Letters by which the pieces that can end at a place are looked up.
TAIL = 4

_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_PUNCTUATION = '[.,!?;:*#$%&)"]'
_LETTER_END = _LETTERS + _PUNCTUATION


class Vocabulary:
    """The pieces of a SentencePiece model file.

    Encodes as the sentencepiece library does, for models that keep white
    space as it is, begin texts with a mark and fall back to bytes."""

    def __init__(self, file: str):
        model = SentencePieceProcessor(model_file=file)
        if model.encode(" a  b") == model.encode("a b") or model.encode("a") != model.encode_as_ids("a"):
            raise ValueError("the model changes white space")
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for bytes")
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self._prepare()
        self.merges = self._merges_pairs(model)
        self.output = [
            bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" if i in special else names[i].replace(MARK, " ").encode()
            for i in range(n)
        ]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        # A character in no piece stops every merge, and so does a mark after another character.
        breaks = "" if any("\n" in p for p in self.ids) else "\n"
        # Nor do letters merge with punctuation after them, unless some piece holds both.
        apart = "" if any(re.search(_LETTER_END, p) for p in self.ids) else f"{MARK}?{_LETTERS}++(?={_PUNCTUATION})|"
        self.word = re.compile(f"{apart}{MARK}*[^{MARK}{breaks}]+|{MARK}+|\n")

    def _merges_pairs(self, model: SentencePieceProcessor) -> bool:
        """True for a byte-pair vocabulary, whose scores only rank the merges."""
        scores = [s for p, s in self.scores.items() if len(p) > 1 and not set(p) <= {MARK}]
        return all(float(s).is_integer() for s in scores)

    def _prepare(self) -> None:
        """Note the lengths of long pieces by their last letters."""
        self.long: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > TAIL:
                self.long.setdefault(piece[-TAIL:], set()).add(len(piece))
        self.sizes: dict[str, list[int]] = {}

    def _sizes(self, tail: str) -> list[int]:
        """The lengths, longest first, of pieces that may end where tail ends."""
        if len(self.sizes) >= REMEMBERED_PARTS:
            self.sizes.clear()
        short = [k for k in range(len(tail), 0, -1) if tail[-k:] in self.scores]
        self.sizes[tail] = sorted(self.long.get(tail, ()), reverse=True) + short
        return self.sizes[tail]

    def merged(self, text: str) -> list[str]:
        """text cut by merging, again and again, the neighbours whose joined
        piece scores highest, the first of equals."""
        parts = list(text)
        while True:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return parts
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED_PARTS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def _last_piece(self, prefix: str, last: list[str], total: list[float]) -> tuple[str, float]:
        """The last piece of the best segmentation of prefix, and its score."""
        n = len(prefix)
        best, best_total = prefix[-1], -np.inf
        tail = prefix[-TAIL:]
        sizes = self.sizes.get(tail)
        if sizes is None:
            sizes = self._sizes(tail)
        for size in sizes:
            if size > n:
                continue
            piece = prefix[n - size :]
            score = self.scores.get(piece)
            if score is None:
                continue
            if self.merges:
                if size == n or self._may_follow(last[n - size], piece):
                    return piece, 0.0
            elif total[n - size] + score > best_total:
                best, best_total = piece, total[n - size] + score
        if best_total == -np.inf:  # an unknown character: worse than any piece
            best_total = total[n - 1] - 1e3
        return best, best_total

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words, walking the trie that they form."""
        before, last, total = "", [""], [0.0]
        for word in sorted(words):
            if word.startswith(MARK * 2):  # runs of marks have equal scores, which only merging in order settles
                self.words[word] = self._numbers(self.merged(word) if self.merges else self._best(word))
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], total[shared + 1 :]
            for n in range(shared + 1, len(word) + 1):
                piece, score = self._last_piece(word[:n], last, total)
                last.append(piece)
                total.append(score)
            self.words[word] = self._numbers(_chain(last))
            before = word

    def _best(self, word: str) -> list[str]:
        last, total = [""], [0.0]
        for n in range(1, len(word) + 1):
            piece, score = self._last_piece(word[:n], last, total)
            last.append(piece)
            total.append(score)
        return _chain(last)

    def _numbers(self, pieces: list[str]) -> bytes:
        numbers = list(map(self.ids.get, pieces))
        if None in numbers:
            known = [[self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()] for p in pieces]
            numbers = [i for own in known for i in own]
        return array("i", numbers).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        wanted = {w for words in cut for w in words}
        if len(self.words) + len(wanted) > REMEMBERED:
            self.words = {w: self.words[w] for w in wanted if w in self.words}
        self.learn(wanted.difference(self.words))
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), dtype=np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def _chain(last: list[str]) -> list[str]:
    """The pieces of the whole word, from the last piece of each prefix."""
    pieces, n = [], len(last) - 1
    while n:
        pieces.append(last[n])
        n -= len(last[n])
    return pieces[::-1]


@cache
def vocabulary(file: str) -> Vocabulary:
    """One vocabulary a worker, so that later tasks know the words of earlier ones."""
    return Vocabulary(file)


def encode_pieces(docs: DataFrame, model: str, column: str) -> DataFrame:
    """docs with the ids of each whole text in column (array of int).

    model: a SentencePiece model file.  All rows and other columns stay; a
    column of that name is replaced.  A null or empty text has no ids."""
    docs = docs.withColumn(column, F.lit(None).cast("array<int>"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in batches:
            for rows, texts in slices(batch):
                ids = known.encode([t.decode() for t in texts])
                place = rows.schema.get_field_index(column)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                yield rows.set_column(place, rows.schema.field(place), values.cast(rows.schema.field(place).type))

    return docs.mapInArrow(encode, docs.schema)


def decode_pieces(encoded: DataFrame, model: str, ids: str, column: str) -> DataFrame:
    """encoded with the text that the ids in one column stand for in another.

    Null ids give a null text.  A text comes back as it was, except that a
    space mark (U+2581) inside it becomes a space."""
    encoded = encoded.withColumn(column, F.lit(None).cast("string"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in batches:
            texts = [
                known.decode(own.values.to_numpy()) if own.is_valid else None for own in batch.column(ids)
            ]
            place = batch.schema.get_field_index(column)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, type=batch.schema.field(place).type))

    return encoded.mapInArrow(decode, encoded.schema)


def encoded_and_decoded(docs: DataFrame, model: str) -> DataFrame:
    """docs with their piece ids, how many there are, and whether decoding
    them gives the text again (an empty one for null).  Columns are named
    piece_ids, n_pieces and round_trip; columns of docs with these names are
    replaced."""
    docs = docs.drop("piece_ids", "n_pieces", "round_trip")
    schema = StructType([*docs.schema.fields]).add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "long").add("round_trip", "boolean")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in batches:
            for rows, values in slices(batch):
                texts = [v.decode() for v in values]
                ids = known.encode(texts)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                same = [known.decode(own) == text for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(np.diff(offsets), pa.int64()), pa.array(same)],
                    schema.names,
                )

    return docs.mapInArrow(encode, schema)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document and whether they decode to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encoded_and_decoded(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")

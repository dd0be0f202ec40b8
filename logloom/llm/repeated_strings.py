"""Remove byte strings that occur elsewhere in the corpus.

Sorting every suffix of a large corpus isn't feasible, and isn't needed: only
places whose next min_bytes bytes occur twice matter.  Each place is filed
under the least hash among the grams inside those bytes, so equal strings are
filed together, and neighbouring places mostly under the same gram; such a
run of places is one record.  Grams that occur once are done with.  Runs that
are equal as a whole are copies and need only be counted.

What is left, different runs under one gram, goes through suffix arrays: by
prefix doubling the places of a gram are put in suffix order, where the
longest earlier match of a place is with the nearest place before or after it
that has a smaller position (the longest-previous-factor array)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrow import slices, table
from logloom.runtime import free_name, stored

MIN_BYTES = 400
#: Places that are hashed at a time.
BLOCK = 1 << 20
#: Grams with more different runs are not sorted in one task; see _by_hash.
GRAM_RUNS = 2000
#: Nor are grams whose different runs have more bytes than this, as in text
#: that repeats a phrase for long: there a run can be as long as the text.
GRAM_BYTES = 2 << 20
#: Bytes of text whose suffixes a task sorts at a time.
SORTED_BYTES = 1 << 20


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the first n powers of an odd factor
    and of its inverse, modulo 2**64."""
    rng = np.random.default_rng(7)
    values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    factor = 0x9E3779B97F4A7C15
    up, down = np.full(n, factor, dtype=np.uint64), np.full(n, pow(factor, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return values, np.cumprod(up), np.cumprod(down)


def _gram_bytes(min_bytes: int) -> int:
    return max(1, min_bytes // 3)


def _least_grams(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each place with min_bytes bytes from it, the least hash of the grams in them."""
    gram = _gram_bytes(min_bytes)
    values, up, down = _powers(BLOCK + min_bytes)
    total = np.cumsum(values[data] * up[: len(data)])
    hashes = total[gram - 1 :].copy()
    hashes[1:] -= total[:-gram]
    hashes *= down[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    width, done = min_bytes - gram + 1, 1
    while 2 * done <= width:
        hashes = np.minimum(hashes[:-done], hashes[done:])
        done *= 2
    rest = width - done
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:])


def _runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """gram, digest, doc, start, n, again: runs of n places from start filed
    under one gram.  digest tells the bytes that the run's strings cover, and
    again whether two of these strings may be equal."""

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                numbers = rows.column("doc").to_numpy()
                data = np.frombuffer(b"".join(texts), dtype=np.uint8)
                ends = np.cumsum([len(t) for t in texts])
                for block in range(0, max(0, len(data) - min_bytes + 1), BLOCK):
                    part = data[block : block + BLOCK + min_bytes - 1]
                    grams = _least_grams(part, min_bytes)
                    places = np.arange(block, block + len(grams))
                    owner = np.searchsorted(ends, places, side="right")
                    whole = places + min_bytes <= ends[owner]
                    edge = np.flatnonzero((grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1]))
                    first = np.concatenate(([0], edge + 1))
                    n = np.diff(np.append(first, len(grams)))
                    first, n = first[whole[first]], n[whole[first]]
                    own = owner[first]
                    raw = part.tobytes()
                    covered = [raw[a : a + k + min_bytes - 1] for a, k in zip(first.tolist(), n.tolist())]
                    digests = [xxhash.xxh3_64_intdigest(c) for c in covered]
                    again = [_may_repeat(c, k, min_bytes) for c, k in zip(covered, n.tolist())]
                    before = ends[own] - np.array([len(texts[k]) for k in own], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(grams[first].view(np.int64)), pa.array(np.array(digests, dtype=np.uint64).view(np.int64)),
                            pa.array(numbers[own]), pa.array(places[first] - before), pa.array(n),
                            pa.array(again, pa.bool_()),
                        ],
                        ["gram", "digest", "doc", "start", "n", "again"],
                    )

    return docs.select("doc", "text").mapInArrow(
        file, "gram bigint, digest bigint, doc bigint, start bigint, n bigint, again boolean"
    )


def _may_repeat(covered: bytes, n: int, min_bytes: int) -> bool:
    """False only if no two of a run's n strings are equal.

    Equal strings that overlap make the text between them periodic, so the
    bytes that all strings share stand there once more, a period earlier."""
    most = min_bytes - _gram_bytes(min_bytes) + 1  # places around one copy of a gram
    return n > 1 and (n > most or covered.find(covered[n - 1 : min_bytes]) < n - 1)


def _suffix_ranks(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, int]:
    """The rank of the next `size` bytes of each place, by prefix doubling;
    size is the largest power of two up to min_bytes."""
    rank, size = data.astype(np.uint64), 1
    while 2 * size <= min_bytes:
        if size >= 8:  # shorter strings are their own order as numbers
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        following = np.append(rank[size:], np.zeros(size, dtype=np.uint64))
        rank = (rank << np.uint64(8 * size) if size < 8 else rank * np.uint64(len(rank))) + following
        size *= 2
    return rank, size


def _smaller_before(positions: np.ndarray) -> np.ndarray:
    """For each element the index of the nearest one before it that is
    smaller, -1 if none is.  All elements jump at once over what is larger."""
    found = np.arange(-1, len(positions) - 1)
    todo = np.flatnonzero(found >= 0)
    while len(todo):
        todo = todo[positions[found[todo]] > positions[todo]]
        found[todo] = found[found[todo]]
        todo = todo[found[todo] >= 0]
    return found


def matches(data: np.ndarray, places: np.ndarray, positions: np.ndarray, min_bytes: int, keep_first: bool) -> np.ndarray:
    """Which of the places in data begin a string of min_bytes bytes that also
    begins at one of them with a smaller position, or without keep_first at
    any other of them."""
    rank, size = _suffix_ranks(data, min_bytes)
    head, tail = rank[places], rank[places + min_bytes - size]
    order = np.lexsort((positions, tail, head))
    head, tail, positions = head[order], tail[order], positions[order]
    matched = np.zeros(len(order), dtype=bool)
    for direction in (positions,) if keep_first else (positions, -positions):
        previous = _smaller_before(direction)
        following = len(order) - 1 - _smaller_before(direction[::-1])[::-1]
        for other, exists in ((previous, previous >= 0), (following, following < len(order))):
            at = np.flatnonzero(exists)
            matched[at] |= (head[at] == head[other[at]]) & (tail[at] == tail[other[at]])
    result = np.empty(len(order), dtype=bool)
    result[order] = matched
    return result


def _spans(doc: np.ndarray, start: np.ndarray, min_bytes: int) -> pa.RecordBatch:
    """doc, start and end of what strings from these places cover, neighbours joined."""
    edge = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))
    first, last = np.concatenate(([0], edge + 1)), np.append(edge, len(doc) - 1)
    if not len(doc):
        first = last = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(start[first]), pa.array(start[last] + min_bytes)], ["doc", "start", "end"]
    )


def _sort_grams(min_bytes: int, keep_first: bool):
    """Suffix arrays over whole grams of a partition sorted by gram, some at a time."""

    def search(runs: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r["data"] for r in runs), dtype=np.uint8)
        lengths = np.array([len(r["data"]) for r in runs])
        n = np.array([r["n"] for r in runs])
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        places = np.repeat(np.cumsum(lengths) - lengths, n) + within
        doc = np.repeat(np.array([r["doc"] for r in runs]), n)
        start = np.repeat(np.array([r["start"] for r in runs]), n) + within
        positions = np.empty(len(doc), dtype=np.int64)
        positions[np.lexsort((start, doc))] = np.arange(len(doc))
        matched = matches(data, places, positions, min_bytes, keep_first)
        return _spans(doc[matched], start[matched], min_bytes)

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[dict] = []
        size = 0
        for batch in batches:
            for run in batch.to_pylist():
                if size > SORTED_BYTES and run["gram"] != runs[-1]["gram"]:
                    yield search(runs)
                    runs, size = [], 0
                runs.append(run)
                size += len(run["data"])
        if runs:
            yield search(runs)

    return sort


def _by_hash(runs: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """What _sort_grams finds, for grams with very many or very long different
    runs: every different string of a run becomes a row with its hash, and
    Spark counts them.  Strings that a run itself repeats are found on the way."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                data, n = run["data"], run["n"]
                first: dict[bytes, int] = {}
                same = np.array([first.setdefault(xxhash.xxh3_128_digest(data[i : i + min_bytes]), i) for i in range(n)])
                again = np.flatnonzero(same != np.arange(n) if keep_first else np.bincount(same, minlength=n)[same] > 1)
                known = _spans(np.full(len(again), run["doc"]), run["start"] + again, min_bytes)
                start = run["start"] + np.array(list(first.values()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*first, *[None] * len(known)], pa.binary()), pa.array(np.full(len(first) + len(known), run["doc"])),
                        pa.array(np.concatenate((start, known.column("start").to_numpy()))),
                        pa.array(np.concatenate((start + min_bytes, known.column("end").to_numpy()))),
                    ],
                    ["string", "doc", "start", "end"],
                )

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spans(batch.column("doc").to_numpy(), batch.column("start").to_numpy(), min_bytes)

    strings = stored(runs.mapInArrow(cut, "string binary, doc bigint, start bigint, end bigint"), "strings")
    known = strings.where("string is null").select("doc", "start", "end")
    strings = strings.where("string is not null").select("string", "doc", "start")
    counts = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
    found = strings.join(counts.where("n > 1"), "string")
    if keep_first:
        found = found.where("struct(doc, start) > first")
    places = found.select("doc", "start").repartition("doc").sortWithinPartitions("doc", "start")
    return known.union(places.mapInArrow(join, "doc bigint, start bigint, end bigint"))


def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True, gram_runs: int = GRAM_RUNS
) -> DataFrame:
    """doc, start, end: byte ranges of texts that are covered by strings of
    min_bytes bytes with an earlier copy, or with keep_first=False with any
    other copy.  Ranges may overlap.

    docs: doc (a different number for each row, in the table's order) and text."""
    runs = stored(_runs(docs, min_bytes), "runs")
    shared = runs.groupBy("gram").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    shared = shared.where("n > 1 or again").select("gram")
    runs = stored(runs.join(shared, "gram"), "shared_runs")
    first = F.min(F.struct("doc", "start", "n")).alias("first")
    kinds = stored(runs.groupBy("gram", "digest").agg(F.count("*").alias("copies"), F.max("again").alias("again"), first), "kinds")
    copied = runs.join(kinds.where("copies > 1"), ["gram", "digest"])
    if keep_first:
        copied = copied.where("struct(doc, start) > struct(first.doc, first.start)")
    whole = copied.select("doc", "start", (F.col("start") + F.col("n") + (min_bytes - 1)).alias("end"))

    size = F.sum(F.col("first.n") + (min_bytes - 1)).alias("size")
    sizes = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("again").alias("again"), size)
    crowded = (F.col("kinds") > gram_runs) | (F.col("size") > GRAM_BYTES)
    sizes = sizes.where("kinds > 1 or again").select("gram", crowded.alias("crowded"))
    mixed = kinds.join(sizes, "gram").select("gram", "first.*", "crowded")
    wanted = mixed.groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "n", "crowded")).alias("runs"))
    cut = docs.select("doc", "text").join(wanted.hint("shuffle_hash"), "doc").mapInArrow(
        _cutter(min_bytes), "gram bigint, crowded boolean, doc bigint, start bigint, n bigint, data binary"
    )
    cut = stored(cut, "cut_runs")
    ordered = cut.where("not crowded").repartition("gram").sortWithinPartitions("gram")
    sorted_ = ordered.mapInArrow(_sort_grams(min_bytes, keep_first), "doc bigint, start bigint, end bigint")
    return whole.union(sorted_).union(_by_hash(cut.where("crowded"), min_bytes, keep_first))


def _cutter(min_bytes: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch.column("doc"), batch.column("text"), batch.column("runs")):
                data = text.as_py().encode()
                found = [r | {"doc": doc.as_py(), "data": data[r["start"] : r["start"] + r["n"] + min_bytes - 1]} for r in runs.as_py()]
                yield pa.RecordBatch.from_pylist(found).select(["gram", "crowded", "doc", "start", "n", "data"])

    return cut


def without_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True) -> DataFrame:
    """docs without text, with kept (the UTF-8 bytes that stay), n_removed
    (bytes) and n_spans (runs of removed bytes) for every row.

    Removes every byte covered by a string of min_bytes bytes that begins
    earlier in the table too, in the same text or another; with
    keep_first=False, that begins anywhere else.  All strings are judged on
    the texts as given.  Matches never cross texts.  A null text is empty.
    Repeated rows are copies like any other.  A cut may fall inside a
    character, so kept is binary.  Columns of docs with these names are
    replaced.  docs must be a stored table, as rows are told apart by their
    place in it."""
    docs = docs.drop("kept", "n_removed", "n_spans")
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    found = repeated_spans(numbered.select(F.col(row).alias("doc"), "text"), min_bytes, keep_first)
    by_doc = found.groupBy(F.col("doc").alias(row)).agg(F.collect_list(F.struct("start", "end")).alias(spans))
    joined = numbered.join(by_doc.hint("shuffle_hash"), row, "left").drop(row)
    others = [c for c in joined.columns if c not in ("text", spans)]
    schema = joined.select(*others, F.col("text").cast("binary").alias("kept")).schema
    schema = schema.add("n_removed", "long").add("n_spans", "long")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_removed, n_spans = [], [], []
            for text, own in zip(batch.column("text"), batch.column(spans)):
                data = (text.as_py() or "").encode()
                parts, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
                    if start > at or not n:
                        parts.append(data[at:start])
                        n += 1
                    at = max(at, end)
                parts.append(data[at:])
                kept.append(b"".join(parts))
                n_removed.append(len(data) - len(kept[-1]))
                n_spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())],
                schema.names,
            )

    return joined.mapInArrow(remove, schema)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = without_repeated_strings(docs, keep_first=False)
    return found.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )

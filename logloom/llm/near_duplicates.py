"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Cut into r + 3 blocks, two fingerprints that differ in at most r bits agree on
three blocks or more.  Each choice of three blocks makes a band, and only
fingerprints with an equal band are compared.  With r = 2 a band has 38 bits
or more, so bands stay small for billions of documents.  A task holds
the fingerprints of its bands as vertical bit planes: one word of a plane is
one bit of 64 fingerprints.  Each fingerprint meets the one `lag` places on by
combining a plane with itself moved by `lag`, bitwise counters add up the
differences of 64 pairs at once, and a block is left as soon as all its pairs
are beyond the radius."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrow import table
from logloom.operators.components import connected_components
from logloom.runtime import free_name, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
AGREEING_BLOCKS = 3
#: Larger bands are not compared pair by pair; see _by_flips.
BAND_MEMBERS = 2048
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased, as a signed
    64-bit number; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)) :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[:last], ends)), dtype=">u8", count=last
    )
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, last, 1 << 14):
        bits = np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > last).view(">i8")[0])


def fingerprints(docs: DataFrame, column: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """docs without text, with the fingerprint (bigint) of each text in column."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())
            place = batch.schema.get_field_index("text")
            yield batch.remove_column(place).append_column(column, found)

    kept = docs.select(*[c for c in docs.columns if c != "text"], "text")
    return kept.mapInArrow(take, kept.drop("text").withColumn(column, F.lit(0).cast("long")).schema)


def _shifted(planes: np.ndarray, lag: int) -> np.ndarray:
    """The planes moved so that place i shows what stood at i + lag."""
    words, bits = divmod(lag, 64)
    moved = np.zeros_like(planes)
    moved[..., : planes.shape[-1] - words] = planes[..., words:]
    if bits:
        moved >>= np.uint64(bits)
        moved[..., : planes.shape[-1] - words - 1] |= planes[..., words + 1 :] << np.uint64(64 - bits)
    return moved


def _near(planes: np.ndarray, same_band: np.ndarray, lag: int, max_bits: int) -> np.ndarray:
    """The places i whose fingerprint differs from that at i + lag in at most
    max_bits bits; same_band is a plane of the pairs to look at."""
    width = max_bits.bit_length()
    # Counters begin so high that the difference after max_bits makes them run over.
    counters = [np.full(planes.shape[1], -((((1 << width) - 1 - max_bits) >> k) & 1), dtype=np.int64).view(np.uint64) for k in range(width)]
    alive = same_band.copy()
    for at in range(0, 64, 8):
        differ = planes[at : at + 8] ^ _shifted(planes[at : at + 8], lag)
        for carry in differ:
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry
        if not alive.any():
            return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of single bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    fill = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, fill)])).view(np.uint64)


def near_links(bands: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a band that are near each other.

    bands and prints go together and are sorted by band.  Links that would
    close a ring are left out, so there are fewer links than fingerprints."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, lag, place = [], 1, np.arange(len(prints))
    while len(place):
        if lag & (lag - 1) == 0:  # now and then leave out the bands that have no pair at this lag
            _, group, sizes = np.unique(bands[place], return_inverse=True, return_counts=True)
            place = place[sizes[group] > lag]
            if not len(place):
                break
            planes = _packed(np.unpackbits(prints[place].astype(">i8").view(np.uint8)).reshape(-1, 64).T)
        own = bands[place]
        same = np.zeros(len(place), dtype=bool)
        same[: max(0, len(place) - lag)] = own[lag:] == own[:-lag]
        if not same.any():
            break
        for i in _near(planes, _packed(same), lag, max_bits).tolist():
            a, b = find(int(place[i])), find(int(place[i + lag]))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(prints[place[i]]), int(prints[place[i + lag]])))
        lag += 1
    return links


def _compare(max_bits: int):
    """Compares whole bands of a partition sorted by band, some at a time."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            bands = np.append(bands, batch.column("band").to_numpy())
            prints = np.append(prints, batch.column("print").to_numpy())
            whole = int(np.searchsorted(bands, bands[-1])) if len(bands) else 0
            yield _links(near_links(bands[:whole], prints[:whole], max_bits))
            bands, prints = bands[whole:], prints[whole:]
        yield _links(near_links(bands, prints, max_bits))

    return compare


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = list(zip(*links)) or [(), ()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["a", "b"])


def _by_flips(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between near fingerprints without comparing any two.

    Fingerprints at most 2k bits apart meet in a value that is at most k bits
    away from each, and those that meet in a value are that near.  Every
    fingerprint names the values around it and is linked with the least one
    that names the same value, so the work follows the number of
    fingerprints however many lie close together."""
    flips = [0] + [sum(1 << b for b in c) for k in range(1, max_bits // 2 + 1) for c in combinations(range(64), k)]
    signed = [f - (1 << 64) if f >= 1 << 63 else f for f in flips]
    met = prints.select("print", F.explode(F.array([F.lit(f).cast("long") for f in signed])).alias("flip"))
    met = met.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    least = met.groupBy("value").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    return met.join(least, "value").where("print > least").select(F.col("print").alias("a"), F.col("least").alias("b")).distinct()


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each block, in 64 bits."""
    count = max_bits + AGREEING_BLOCKS
    edges = [64 * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _band(number: int, blocks: tuple[tuple[int, int], ...]) -> F.Column:
    """The bits of some blocks in a row, under the band's number, which keeps
    equal bits of different blocks apart."""
    band = F.lit(number).cast("long")
    for low, width in blocks:
        bits = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1))
        band = F.shiftleft(band, width).bitwiseOR(bits)
    return band


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, band_members: int = BAND_MEMBERS) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs of
    distinct fingerprints at most max_bits (an even number) apart.

    prints: distinct values in the column print.  Bands with more than
    band_members fingerprints go through _by_flips instead."""
    if max_bits % 2 or not 2 <= max_bits <= 4:
        raise ValueError("max_bits must be 2 or 4")
    parts = [_band(k, blocks) for k, blocks in enumerate(combinations(_blocks(max_bits), AGREEING_BLOCKS))]
    banded = prints.select("print", F.explode(F.array(parts)).alias("band"))
    sizes = banded.groupBy("band").count()
    large = sizes.where(F.col("count") > band_members).select("band")
    small = sizes.where((F.col("count") > 1) & (F.col("count") <= band_members)).select("band")
    compared = banded.join(small, "band").repartition("band").sortWithinPartitions("band")
    links = compared.select("band", "print").mapInArrow(_compare(max_bits), "a bigint, b bigint")
    crowded = banded.join(large, "band").select("print").distinct()
    return links.union(_by_flips(crowded, max_bits))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, band_members: int = BAND_MEMBERS
) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every
    row of docs (doc_id, text).

    Documents are linked if their fingerprints differ in at most max_bits
    bits; component_id is the smallest doc_id that links reach, null only if
    no document of the group has one.  A text that is null, empty or without
    words has the fingerprint 0 and is linked like any other."""
    found = stored(fingerprints(docs.select("doc_id", "text"), "print", shingle), "fingerprints")
    members = found.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_fingerprints(members.select("print"), max_bits, band_members))
    rooted = members.join(roots.withColumnRenamed("node", "print"), "print", "left")
    rooted = rooted.select("print", "least", F.coalesce("component", "print").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(ids, "root").select("print", "component_id")
    text = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return found.join(groups, "print").select("doc_id", text, "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with one row of each group of near duplicates, all columns kept.

    The row that stays has the smallest doc_id of its group, null last; of
    several such rows the first in the table stays.  docs must be a stored
    table, as rows are told apart by their place in it."""
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    rows = numbered.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col(row).alias("row")).alias("doc_id"), "text")
    groups = near_duplicate_groups(rows, shingle, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").drop(row)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))

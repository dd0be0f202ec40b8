"""Remove runs of lines that an earlier text already has.

The lines of all texts, as numbers, form one long sequence.  Prefix doubling
sorts its suffixes: once the order of all runs of h lines is known, the order
of two neighbouring runs orders those of 2h lines.  Equal runs get the same
rank, so each rank is an interval of the suffix array with a common prefix,
and the first place in an interval is the copy that stays.

A run counts once it has enough words.  As every line has a word or more, no
run needs more lines than that, which bounds the number of doublings however
long the texts are.  Only lines that occur twice or more take part.

Some lines and runs are very common.  Wherever rows meet what is known of
their run, the most frequent runs are dealt to many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.arrow import table
from logloom.runtime import free_name, stored

MIN_WORDS = 50
#: The most frequent runs, which are dealt to PARTS tasks each.
FREQUENT = 1000
PARTS = 64


def _run_lengths(words: list[int], min_words: int) -> list[list[int]]:
    """For each line the lengths of the shortest runs from it that have
    min_words words: the one that begins with it, and those that a later line
    ends.  A repeated run of enough words is covered by such runs inside it."""
    total = np.concatenate(([0], np.cumsum(words)))
    n = len(words)
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    lengths: list[set[int]] = [set() for _ in words]
    for i in range(n):
        if ends[i] <= n:
            lengths[i].add(int(ends[i]) - i)
        if starts[i] >= 0:
            lengths[starts[i]].add(i + 1 - int(starts[i]))
    return [sorted(own) for own in lengths]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """doc, line (its place among the text's lines with a word), number (the
    same for equal lines) and lengths (see _run_lengths)."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, line_no, numbers, lengths = [], [], [], []
            for k, text in enumerate(batch.column("text")):
                lines = [(line, n) for line in (text.as_py() or "").split("\n") if (n := len(line.encode().split()))]
                places += [k] * len(lines)
                line_no += range(len(lines))
                numbers += [xxhash.xxh3_128_digest(line) for line, _ in lines]
                lengths += _run_lengths([n for _, n in lines], min_words)
            doc = batch.column("doc").take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(line_no, pa.int64()), pa.array(numbers, pa.binary()), pa.array(lengths, pa.list_(pa.int64()))],
                ["doc", "line", "number", "lengths"],
            )

    return docs.select("doc", "text").mapInArrow(cut, "doc bigint, line bigint, number binary, lengths array<bigint>")


def _met(rows: DataFrame, runs: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """rows (doc, line and others) joined with runs, a stored table with one row
    for each combination of keys and its number of copies.

    At most FREQUENT rows are broadcast.  Each of them stands in PARTS parts of
    the join, and the rows that need it are spread over these, as are rows
    without a key."""
    most = runs.where(F.col("copies") > PARTS).orderBy(F.desc("copies"), *keys).limit(FREQUENT)
    most = F.broadcast(most.select(*keys, F.lit(PARTS).alias("parts")))
    keyless = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    parts = F.when(keyless, PARTS).otherwise(F.coalesce("parts", F.lit(1)))
    dealt = rows.join(most, keys, "left").withColumn("part", F.pmod(F.xxhash64("doc", "line"), parts)).drop("parts")
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)).cast("long") - 1))
    copied = runs.join(most, keys, "left").withColumn("part", spread).drop("parts", "copies")
    return dealt.join(copied, [*keys, "part"], how).drop("part")


def _ranked(runs: DataFrame, keys: list[str]) -> DataFrame:
    """keys, copies and the rank of each combination that occurs twice or more, in
    their order; combinations that occur once can't repeat and are left out."""
    often = runs.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")
    ordered = often.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Numbers grow with the partition and the place in it, so they keep the order.
    return stored(ordered.withColumn("rank", F.monotonically_increasing_id()), "ranks")


def _suffixes(lines: DataFrame) -> DataFrame:
    """The repeated lines with ranks: element k is the rank, in suffix order,
    of the run of 2**k lines that begins there, null if it occurs once."""
    first = _ranked(lines, ["number"])
    found = _met(lines, first, ["number"]).select("doc", "line", "lengths", F.array("rank").alias("ranks"))
    found = stored(found, "suffixes")
    longest = found.agg(F.max(F.array_max("lengths"))).first()[0] or 0
    size = 1
    while 2 * size <= longest:
        ahead = Window.partitionBy("doc").orderBy("line").rangeBetween(size, size)
        last = F.element_at("ranks", -1)
        pairs = found.withColumns({"left": last, "right": F.max(last).over(ahead)})
        doubled = _ranked(pairs.where("left is not null and right is not null"), ["left", "right"])
        found = _met(pairs, doubled, ["left", "right"], "left")
        found = stored(found.select("doc", "line", "lengths", F.concat("ranks", F.array("rank")).alias("ranks")), "suffixes")
        size *= 2
    return found


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc, line and n: the runs of n lines that begin earlier in the table too.

    docs: doc (a different number for each row, in the table's order) and
    text.  Lines count from 0 among the text's lines with a word."""
    found = _suffixes(_lines(docs, min_words))
    runs = found.select("doc", "line", "ranks", F.explode("lengths").alias("n"))
    # Two runs of 2**k lines, one at each end, tell a run of n lines.
    level = F.floor(F.log2("n")).cast("int")
    runs = runs.select(
        "doc", "line", "n", F.get("ranks", level).alias("left"),
        (F.col("line") + F.col("n") - F.pow(F.lit(2), level).cast("long")).alias("second"),
    )
    ends = found.select("doc", F.col("line").alias("second"), F.col("ranks").alias("end_ranks"))
    named = runs.where("left is not null").join(ends, ["doc", "second"])
    named = named.select("doc", "line", "n", "left", F.get("end_ranks", level).alias("right")).where("right is not null")
    named = stored(named, "runs")
    first = named.groupBy("n", "left", "right").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies"))
    again = _met(named, stored(first.where("copies > 1"), "first_copies"), ["n", "left", "right"])
    return again.where("struct(doc, line) > first").select("doc", "line", "n")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """All rows of docs; from each text the lines are deleted that lie in a run
    of lines, with min_words words or more, that an earlier text has or that
    comes earlier in the same text.  The first copy in the table's order stays.

    removed: name of an added column, the number of deleted lines.  Lines are
    split at \\n and compared as they are; those without a word don't count and
    go with the line before them.  A null text stays null; a text whose lines
    all go becomes empty.  Repeated rows are copies like any other.  docs must
    be a stored table, as rows are told apart by their place in it."""
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    column = removed or free_name(docs, "removed")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    copies = later_copies(numbered.select(F.col(row).alias("doc"), "text"), min_words)
    by_doc = copies.groupBy(F.col("doc").alias(row)).agg(F.collect_list(F.struct("line", "n")).alias(spans))
    joined = numbered.join(by_doc.hint("shuffle_hash"), row, "left").withColumn(column, F.lit(0).cast("long"))

    def delete(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, own in zip(batch.column("text"), batch.column(spans)):
                kept, count = _without(text.as_py(), own.as_py()) if own.is_valid else (text.as_py(), 0)
                texts.append(kept)
                counts.append(count)
            for name, values in (("text", texts), (column, counts)):
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, batch.schema.field(place), pa.array(values, type=batch.schema.field(place).type))
            yield batch

    done = joined.mapInArrow(delete, joined.schema).drop(row, spans)
    return done if removed else done.drop(column)


def _without(text: str, spans: list[dict]) -> tuple[str, int]:
    gone = {i for s in spans for i in range(s["line"], s["line"] + s["n"])}
    kept, i = [], -1
    for line in text.split("\n"):
        i += bool(line.encode().split())
        if i not in gone:
            kept.append(line)
    return "\n".join(kept), len(gone)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of line runs."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, removed="n_removed_lines").select("doc_id", "n_removed_lines", "text")

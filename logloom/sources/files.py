"""Files in and out: raw log scan, the headerless CSV of good rows, and the
plain-text reject messages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path_pattern(path: str) -> str:
    """A regular expression for the folders that a path or glob names."""
    pattern = re.escape(re.sub("^[a-z0-9]+:/*", "/", path).rstrip("/"))
    pattern = re.sub(r"\\{(.*?)\\}", lambda m: f"(?:{m[1].replace(',', '|')})", pattern)
    return pattern.replace(r"\*", "[^/]*").replace(r"\?", "[^/]")


def log_scan(spark: SparkSession, paths, folder_key: str | None = None) -> DataFrame:
    """Read delivered log files (plain or gzip, picked by extension) below
    one or more folders, files or globs, one row per text line.

    Columns: path (the file), line, and with folder_key a column of that
    name holding the name of the first folder below the given one.  LF, CRLF and CR all
    end a line; a byte-order mark opening a file is not part of its first
    line; empty lines are kept.  Files and folders whose names start with
    '_' or '.' are skipped.  Each file is split by the reader, so large
    plain files are read by many tasks; a gzip file is one task each."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    path = F.col("_metadata.file_path")
    # The reader itself drops a mark that opens a file.
    out = raw.select(path.alias("path"), F.col("value").alias("line"))
    if folder_key:
        # The reader gives paths with percent signs; a plus in them is just a plus.
        decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        below = F.regexp_extract(decoded, f"(?:{'|'.join(map(_path_pattern, paths))})/([^/]+)/", 1)
        out = out.select("*", below.alias(folder_key))
    return out


def csv_sink(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write rows as headerless comma-separated text to a new folder.

    The files are gzip ones, which Spark and most other readers of text open
    as they are; compression="none" writes plain files.

    Fails, leaving it untouched, when the folder exists.  Values are
    trimmed, an empty value is written as nothing, and a value holding ','
    or '"' is quoted with inner quotes escaped by a backslash."""
    # The fastest level already takes most of the size off log text.
    options = {"header": "false", "emptyValue": "", "compression": compression, "zlib.compress.level": "BEST_SPEED"}
    df.write.mode("errorifexists").options(**options).csv(path)


def bad_rows_sink(bad: DataFrame, path: str | None, message_col: str = "error") -> None:
    """Write one reject message per line as plain text to a new folder;
    with no folder nothing is written."""
    if path is None:
        return
    bad.select(F.col(message_col).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, col: str = "line") -> DataFrame:
    """Text files read back split on LF only (a CR stays in its line)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias(col))

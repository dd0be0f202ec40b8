"""The input tables of the log job, read from one folder of Parquet files.

access_lines   one row per delivered raw line (delivery_id, file_name, line_no,
               received_at, line)
log_files      the collectors' manifest, one row per delivery
geo_ranges     IPv4 location ranges
network_ranges IPv4 network-owner ranges
agent_rules    ordered user-agent classification rules
ip6_ranges     IPv6 location and owner networks
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("access_lines", "log_files", "geo_ranges", "network_ranges", "agent_rules", "ip6_ranges")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class LogTables:
    """The job's inputs.  Built from DataFrames, or read lazily from a folder
    with `LogTables.read`; a table is only scanned when a plan uses it."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LogTables":
        return cls(spark, folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "LogTables":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self.frames[name] = read_table(self.spark, self.folder, name)
        return self.frames[name]

    @property
    def access_lines(self) -> DataFrame:
        return self.table("access_lines")

    @property
    def log_files(self) -> DataFrame:
        return self.table("log_files")

    @property
    def geo_ranges(self) -> DataFrame:
        return self.table("geo_ranges")

    @property
    def network_ranges(self) -> DataFrame:
        return self.table("network_ranges")

    @property
    def agent_rules(self) -> DataFrame:
        return self.table("agent_rules")

    @property
    def ip6_ranges(self) -> DataFrame:
        return self.table("ip6_ranges")


def as_tables(spark: SparkSession, source) -> LogTables:
    """A folder path or an existing LogTables."""
    if isinstance(source, LogTables):
        return source
    return LogTables.read(spark, str(source))

"""Table-level jobs and reports over parsed requests.

Every public function taking (spark, source) reads the log tables from
`source` (a folder of Parquet files or a `LogTables`) and returns a lazy
DataFrame; nothing is collected to the driver.
"""

"""Delivered files: headed CSV read as text, newest delivery, unprocessed files.

Every delivered value stays text.  Missing-value tokens are matched exactly
after the scan (Spark's ``nullValue`` takes a single token), so a reader can
choose the default token list or a delivery's own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import DEFAULT_NULL_TOKENS, nullify_tokens
from rosterflow.sources.files import arrow_filesystem

PROCESSED_MARKER = "-processed"


class NoUnprocessedFiles(IOError):
    """Raised when every delivered file is already marked processed."""


def csv_reader(spark: SparkSession, multi_line: bool = True):
    """A CSV reader keeping every value as delivered text (no trimming, header on).

    With ``multi_line`` quoted values may hold line breaks, and each file is read
    by one task.  Rows with more or fewer values than the header stop the scan.
    """
    return (spark.read.format("csv")
            .option("header", "true")
            .option("inferSchema", "false")
            .option("escape", '"')
            .option("multiLine", "true" if multi_line else "false")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def with_row_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Make file position a value: (file path, split start, row within split).

    Attached right after the scan, before any filter or shuffle, the struct
    orders rows exactly as delivered, file by file.
    """
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"))
    return df.withColumn(name, order)


def decoded_path(column: str) -> Column:
    """A path or name from ``_metadata`` as the file system knows it: it comes URL-encoded, but with a plus sign as it is."""
    return F.url_decode(F.regexp_replace(column, r"\+", "%2B"))


def files_by_line_breaks(spark: SparkSession, paths: Sequence[str]) -> tuple[list[str], list[str]]:
    """(files whose records are lines, files in which a quoted value spans lines).

    A line with an odd number of quotes begins or ends such a value.  The lines
    are read by as many tasks as the files' sizes allow.  Empty files are left out.
    """
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2
    found = (spark.read.text(list(paths)).groupBy(decoded_path("_metadata.file_path").alias("path"))
             .agg(F.max(odd).alias("spans")).orderBy("path").collect())
    # Characters that would make a name a pattern.
    exact = [(re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]), r["spans"]) for r in found]
    return [path for path, spans in exact if not spans], [path for path, spans in exact if spans]


def scan_csv(spark: SparkSession, paths: str | Sequence[str], tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
             order_column: str | None = "line_no", multi_line: bool | None = None,
             file_name_column: str | None = None) -> DataFrame:
    """Read headed CSV files with every column as text and ``tokens`` as NULL.

    Large files are split over many tasks, except those in which a quoted value
    spans lines.  Which ones these are takes a scan of its own, unless
    ``multi_line`` says it for all.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups = [(paths, multi_line)]
    if multi_line is None:
        lines, spanning = files_by_line_breaks(spark, paths)
        groups = [g for g in ((lines, False), (spanning, True)) if g[0]] or [(paths, False)]
    out = None
    for files, spans in groups:
        raw = csv_reader(spark, spans).load(files)
        columns = list(raw.columns)
        if order_column:
            raw = with_row_order(raw, order_column)
        if file_name_column:
            raw = raw.withColumn(file_name_column, decoded_path("_metadata.file_name"))
        rows = nullify_tokens(raw, columns, tokens)
        out = rows if out is None else out.unionByName(rows)
    return out


def scan_csv_dates(spark: SparkSession, paths: str | Sequence[str], date_columns: Sequence[str],
                   tokens: Iterable[str] = DEFAULT_NULL_TOKENS, order_column: str | None = "line_no",
                   multi_line: bool | None = None) -> DataFrame:
    """:func:`scan_csv`, then the named columns parsed as dates."""
    from rosterflow.functions.dates import parse_date
    from rosterflow.functions.text import qcol
    df = scan_csv(spark, paths, tokens, order_column, multi_line)
    return df.withColumns({c: parse_date(qcol(c)) for c in date_columns})


def latest_delivery(df: DataFrame, file_col: str = "source_file", modified_col: str = "file_modified") -> DataFrame:
    """Rows of the newest delivery: greatest modification time, then greatest name.

    The newest file comes from one global aggregate over two columns (a
    single row); its values then filter the scan as literals, so the filter
    reaches Parquet and row groups of other deliveries are skipped.
    """
    newest = df.agg(F.max(F.struct(F.col(modified_col), F.col(file_col),
                                   F.col(modified_col).cast("string"))).alias("_newest"))
    row = newest.first()["_newest"]
    if row is None:
        return df.where(F.lit(False))
    # The time travels as its own text and is cast back to the column's type,
    # so neither the machine's nor the session's time zone can shift it.
    modified_type = df.schema[modified_col].dataType.simpleString()
    when = F.lit(row[2]).cast(modified_type)
    return df.where((F.col(modified_col) == when) & (F.col(file_col) == F.lit(row[1])))


def latest_file(spark: SparkSession, pattern: str) -> str:
    """Path of the newest file matching ``pattern`` in a landing folder.

    Lists the files without reading their content; newest is the greatest
    modification time, then the greatest path.
    """
    listing = (spark.read.format("binaryFile").load(pattern)
               .select("path", "modificationTime"))
    row = listing.agg(F.max(F.struct("modificationTime", "path")).alias("m")).collect()[0]["m"]
    if row is None:
        raise FileNotFoundError(f"no delivery matches {pattern}")
    return row["path"]


def unprocessed_rows(df: DataFrame, file_col: str = "source_file", marker: str = PROCESSED_MARKER) -> DataFrame:
    """Rows whose file name does not contain ``marker``; fails when none is left."""
    rows = df.where(~F.col(file_col).contains(marker))
    if rows.limit(1).count() == 0:
        raise NoUnprocessedFiles("There are no files to be processed.")
    return rows


def unprocessed_files(spark: SparkSession, pattern: str, marker: str = PROCESSED_MARKER) -> list[str]:
    """Paths matching ``pattern`` whose path lacks ``marker``; fails when none is left."""
    listing = (spark.read.format("binaryFile").load(pattern).select("path")
               .where(~F.col("path").contains(marker)))
    paths = [r["path"] for r in listing.collect()]
    if not paths:
        raise NoUnprocessedFiles("There are no files to be processed.")
    return sorted(paths)


HEADER_PROBE_BYTES = 1 << 16


def header_record(stream) -> bytes:
    """The first record of a CSV stream, however long; line breaks inside quotes belong to it."""
    data = b""
    while chunk := stream.read(HEADER_PROBE_BYTES):
        at = (data + chunk).find(b"\n", len(data))
        data += chunk
        while at >= 0:
            if data.count(b'"', 0, at) % 2 == 0:
                return data[:at]
            at = data.find(b"\n", at + 1)
    return data


def _first_lines(batches):
    """For each path, its header record, read from the beginning of the file only."""
    import pandas as pd

    for batch in batches:
        headers = []
        for path in batch["path"]:
            filesystem, inner = arrow_filesystem(path)
            with filesystem.open_input_stream(inner) as stream:
                head = header_record(stream)
            headers.append(head.rstrip(b"\r").decode("utf-8-sig"))
        yield pd.DataFrame({"path": list(batch["path"]), "header": headers})


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(path, header line) for every file; executors read only each file's first bytes."""
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    return listing.repartition(max(1, min(len(paths), _default_parallelism(spark)))).mapInPandas(
        _first_lines, "path string, header string")


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def scan_files_by_header(spark: SparkSession, paths: Sequence[str], tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
                         file_name_column: str = "source_file") -> DataFrame:
    """Read CSV files that may order their columns differently, each by its own header.

    Files are grouped by their header line (read from the first bytes of each
    file only); each group is one multi-file scan with ``enforceSchema`` off,
    and the groups are appended by column name.
    """
    groups: dict[str, list[str]] = {}
    for row in file_headers(spark, list(paths)).collect():
        groups.setdefault(row["header"], []).append(row["path"])
    frames = []
    for group_paths in groups.values():
        frames.append(scan_csv(spark, sorted(group_paths), tokens, file_name_column=file_name_column))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

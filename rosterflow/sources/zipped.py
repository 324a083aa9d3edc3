"""Named CSV members read out of many zipped exports, in parallel on executors.

Spark lists the archives, and every task opens its own by path and streams the
members, so an archive may be of any size.  A compressed member cannot be split:
one archive is read by one task.  Stores that only Spark can open deliver each
archive as one value, which Spark limits to 2 GB.  Members are read as text, with
the missing-value tokens as NULL.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rosterflow.functions.text import DEFAULT_NULL_TOKENS
from rosterflow.sources.files import arrow_filesystem

CHUNK_ROWS = 50_000


def _opens(path: str) -> bool:
    """Whether tasks can open ``path`` themselves."""
    try:
        arrow_filesystem(path)
    except Exception:  # each store has errors of its own for a scheme or library that is missing
        return False
    return True


@contextmanager
def _archive(path: str, content: bytes | None) -> Iterator[zipfile.ZipFile]:
    if content is not None:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield archive
        return
    filesystem, inner = arrow_filesystem(path)
    with filesystem.open_input_file(inner) as stream, zipfile.ZipFile(stream) as archive:
        yield archive


def _listed(spark: SparkSession, archives: str | Sequence[str]) -> DataFrame:
    """``path`` of every archive, and its ``content`` only where tasks cannot open it."""
    listing = spark.read.format("binaryFile").load(archives)
    first = listing.select("path").first()
    content = F.lit(None).cast("binary") if first is None or _opens(first["path"]) else F.col("content")
    return listing.select("path", content.alias("content"))


def member_columns(spark: SparkSession, archives: str | Sequence[str], members: Sequence[str]) -> list[str]:
    """Column names in the headers of the named members, in the order in which they are first met."""
    members = list(members)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with _archive(path, content) as archive:
                    for number, member in enumerate(members):
                        if member in archive.namelist():
                            with archive.open(member) as handle:
                                names = list(pd.read_csv(handle, dtype=str, nrows=0).columns)
                            yield pd.DataFrame({"name": names, "place": [number * 100_000 + n for n in range(len(names))]})

    found = _listed(spark, archives).mapInPandas(read, "name string, place long")
    return [r["name"] for r in found.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]


def _member_rows(archive: zipfile.ZipFile, path: str, members: Sequence[str], columns: Sequence[str],
                 tokens: Sequence[str]) -> Iterator[pd.DataFrame]:
    names = set(archive.namelist())
    for member in members:
        if member not in names:
            continue
        with archive.open(member) as handle:
            reader = pd.read_csv(handle, dtype=str, keep_default_na=False, na_values=list(tokens), chunksize=CHUNK_ROWS)
            offset = 0
            for chunk in reader:
                chunk = chunk.reindex(columns=list(columns))
                chunk = chunk.astype(object).where(chunk.notna(), None)
                chunk.insert(0, "row_in_member", range(offset + 1, offset + 1 + len(chunk)))
                chunk.insert(0, "member", member)
                chunk.insert(0, "archive", path)
                offset += len(chunk)
                yield chunk


def scan_zip_members(spark: SparkSession, archives: str | Sequence[str], members: Sequence[str],
                     columns: Sequence[str] | None = None, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Rows of the named members of every archive, all ``columns`` as text.

    Output columns: ``archive`` (path), ``member``, ``row_in_member`` (1-based
    row of the member, so the delivered order is kept), then ``columns``;
    a column absent from a member is NULL.  Without ``columns`` all that the
    members' headers name are read.
    """
    members, tokens = list(members), list(tokens)
    columns = member_columns(spark, archives, members) if columns is None else list(columns)
    schema = StructType([StructField("archive", StringType()), StructField("member", StringType()),
                         StructField("row_in_member", LongType())]
                        + [StructField(c, StringType()) for c in columns])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with _archive(path, content) as archive:
                    yield from _member_rows(archive, path, members, columns, tokens)

    return _listed(spark, archives).mapInPandas(read, schema)

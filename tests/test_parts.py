"""An upsert rewrites only the parts of a table that its rows fall into."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.corrections import write_backup
from rosterflow.operators.parts import read_parts, upsert_parts


def test_one_row_leaves_other_parts_alone(spark, tmp_path):
    table, names = str(tmp_path / "table"), "id string, version int, value string"

    def apply(rows):
        upsert_parts(spark, table, spark.createDataFrame(rows, names), "id", F.col("version"), parts=8)
        now = read_parts(spark, table)
        files = {r[0] for r in now.select(F.input_file_name()).distinct().collect()}
        return {r.id: (r.version, r.value) for r in now.collect()}, files, now.count()

    first, files, count = apply([(str(i), 1, "a") for i in range(200)] + [(None, 1, "a")])
    assert count == len(first) == 201 and len(files) == 8
    second, later, count = apply([("7", 2, "b")])
    assert second == first | {"7": (2, "b")} and count == 201
    assert len(files - later) == len(later - files) == 1
    # A row older than the stored one changes nothing; a missing id is one key; no rows, no change.
    assert apply([("7", 1, "late")])[0] == second
    assert apply([(None, 3, "c"), ("new", 1, "d")])[0] == second | {None: (3, "c"), "new": (1, "d")}
    assert apply([])[2] == 202
    # An upsert that broke off before its list was written does not count, and its folder is not used again.
    (tmp_path / "table" / "rows" / "v=9").mkdir()
    assert apply([("7", 4, "e")])[0]["7"] == (4, "e") and (tmp_path / "table" / "rows" / "v=10").exists()


def test_no_table_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_parts(spark, str(tmp_path / "none"))


def test_second_backup_to_one_place_fails(spark, tmp_path):
    backup = str(tmp_path / "backup")
    assert write_backup(spark.range(3), backup).count() == 3
    with pytest.raises(Exception, match="already exists"):
        write_backup(spark.range(5), backup)
    assert spark.read.parquet(backup).count() == 3

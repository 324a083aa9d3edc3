"""Several districts in one run: each as if alone, and a broken one stops nobody."""

from __future__ import annotations

import os
from collections import Counter

from rosterflow.plans import history, roster, spells
from rosterflow.plans.districts import TABLES, publish_districts
from rosterflow.sources.sinks import read_csv_extract
from rosterflow.sources.tables import read_table


def test_a_broken_file_costs_only_its_extract(spark, sf0001, tmp_path):
    for district in ("north", "south", "west"):
        for name in TABLES:
            if (district, name) != ("south", "lep_supplement"):
                read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/in/{district}/{name}")
    # Made up for the test: a file that is no Parquet file.
    folder = f"{tmp_path}/in/west/spell_deliveries"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/broken.parquet", "w") as out:
                out.write("not a table")
    report, failures = publish_districts(spark, ["north", "south", "west", "nowhere"], f"{tmp_path}/in/{{district}}/{{table}}",
                                         f"{tmp_path}/out", roster.AS_OF)
    assert {(r.district, r.extract) for r in failures.collect()} == {
        ("south", "roster"), ("west", "spell"), ("nowhere", "roster"), ("nowhere", "history"), ("nowhere", "spell")}
    expected = {"roster": Counter(r.eb_status for r in roster.roster_job(spark, sf0001).collect()),
                "history": Counter(r.lep_status_derived for r in history.history_job(spark, sf0001).collect()),
                "spell": Counter(r.spell_status for r in spells.spell_job(spark, sf0001).collect())}
    got = report.collect()
    for district, extract in [("north", "roster"), ("north", "history"), ("north", "spell"), ("south", "spell"), ("west", "roster")]:
        assert {r.status: r.rows for r in got if (r.district, r.extract) == (district, extract)} == expected[extract]
    assert read_csv_extract(spark, f"{tmp_path}/out/north/roster.csv").count() == sum(expected["roster"].values())

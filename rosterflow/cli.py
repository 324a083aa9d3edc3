"""Command-line entry points: one command per job.

    python -m rosterflow.cli roster --as-of 2026-07-01 --district tx-district \\
        --demographics d.csv --supplement s.csv --users u.csv --output /extracts
    python -m rosterflow.cli history --students s.csv --history h.csv --as-of ... --district ...
    python -m rosterflow.cli spells --landing '/landing/ELP_*.csv' --as-of ... --district ...
    python -m rosterflow.cli assessments --landing '/landing/*.csv' --registry reg.parquet --output /out ...
    python -m rosterflow.cli reassign --tables /db --output /runs/1 --from 15812 --to 16096 \\
        --date 2021-05-01 --types 77,79,84 --changed-by 247847
    python -m rosterflow.cli purge --tables /db --output /runs/2 --accommodation 1 --day 2022-02-15
    python -m rosterflow.cli bulk-reassign --tables /db --output /runs/3
    python -m rosterflow.cli bulk-purge --tables /db --output /runs/4
    python -m rosterflow.cli stream-assessments --landing '/landing/*' --registry reg.parquet \
        --output /out --checkpoint /ck --district tx-district [--continuous]
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from rosterflow.session import build_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> dict:
    """Parse the command line, run one job, print its result (paths or counts) as JSON."""
    parser = argparse.ArgumentParser(prog="rosterflow")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, dated: bool = True):
        p = sub.add_parser(name)
        if dated:
            p.add_argument("--as-of", type=_date, default=dt.date.today())
            p.add_argument("--district", required=True)
        return p

    p = job("roster")
    for a in ("--demographics", "--supplement", "--users", "--output"):
        p.add_argument(a, required=True)
    p = job("history")
    p.add_argument("--students", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--output")
    p = job("spells")
    p.add_argument("--landing", required=True)
    p.add_argument("--output")
    p = job("assessments")
    for a in ("--landing", "--registry", "--output"):
        p.add_argument(a, required=True)
    p = job("reassign", dated=False)
    for a in ("--tables", "--output", "--date", "--types", "--changed-by"):
        p.add_argument(a, required=True)
    p.add_argument("--from", dest="from_student", type=int, required=True)
    p.add_argument("--to", dest="to_student", type=int, required=True)
    p = job("purge", dated=False)
    for a in ("--tables", "--output", "--day"):
        p.add_argument(a, required=True)
    p.add_argument("--accommodation", type=int, required=True)

    for name in ("bulk-reassign", "bulk-purge"):
        p = job(name, dated=False)
        p.add_argument("--tables", required=True)
        p.add_argument("--output", required=True)
    p = job("stream-assessments", dated=False)
    for a in ("--landing", "--registry", "--output", "--checkpoint", "--district"):
        p.add_argument(a, required=True)
    p.add_argument("--continuous", action="store_true")
    p = job("import-scores", dated=False)
    for a in ("--landing", "--registry", "--tests", "--output", "--checkpoint"):
        p.add_argument(a, required=True)
    p.add_argument("--continuous", action="store_true")
    p = job("districts", dated=False)
    p.add_argument("--as-of", type=_date, default=dt.date.today())
    p.add_argument("--districts", required=True, help="names, separated by commas")
    p.add_argument("--tables", required=True, help="place of a district's table, with {district} and {table}")
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "roster":
        from rosterflow.plans.roster import run_roster_job
        result = {"extract": run_roster_job(spark, args.demographics, args.supplement, args.users, args.output,
                                            args.as_of, args.district)}
    elif args.job == "history":
        from rosterflow.plans.history import run_history_job
        result = {"extract": run_history_job(spark, args.students, args.history, args.as_of, args.district,
                                             args.output)}
    elif args.job == "spells":
        from rosterflow.plans.spells import run_spell_job
        result = {"extract": run_spell_job(spark, args.landing, args.as_of, args.district, args.output)}
    elif args.job == "assessments":
        from rosterflow.plans.assessments import run_assessment_job
        result = run_assessment_job(spark, args.landing, args.registry, args.output, args.district, args.as_of)
    elif args.job == "reassign":
        from rosterflow.plans.corrections import Reassignment, run_reassign
        from rosterflow.sources.tables import read_table
        r = Reassignment(args.from_student, args.to_student, _date(args.date),
                         tuple(int(t) for t in args.types.split(",")), args.changed_by)
        _, audit = run_reassign(read_table(spark, args.tables, "student_tests"), r, args.output)
        result = audit.first().asDict()
    elif args.job == "bulk-reassign":
        from rosterflow.plans.corrections import run_bulk_reassign
        from rosterflow.sources.tables import read_table
        _, per_ticket = run_bulk_reassign(read_table(spark, args.tables, "student_tests"),
                                          read_table(spark, args.tables, "correction_tickets"), args.output)
        result = {"output": args.output, "rows_moved": per_ticket.groupBy().sum("rows_moved").first()[0] or 0}
    elif args.job == "bulk-purge":
        from rosterflow.operators.corrections import write_backup, write_version
        from rosterflow.plans.corrections import bulk_purge
        from rosterflow.sources.tables import read_table
        kept, removed, per_ticket = bulk_purge(read_table(spark, args.tables, "test_accommodations"),
                                               read_table(spark, args.tables, "correction_tickets"))
        write_backup(removed, f"{args.output}/backup")
        per_ticket.write.parquet(f"{args.output}/removed_per_ticket")
        write_version(kept, f"{args.output}/test_accommodations")
        result = {"output": args.output, "removed": spark.read.parquet(f"{args.output}/removed_per_ticket").groupBy().sum("removed").first()[0] or 0}
    elif args.job == "stream-assessments":
        from rosterflow.streaming.assessments import start_assessment_stream
        registry = spark.read.parquet(args.registry)
        schema = spark.read.parquet(args.landing).schema
        query = start_assessment_stream(spark, args.landing, schema, registry, args.output, args.checkpoint,
                                        args.district, available_now=not args.continuous)
        query.awaitTermination()
        result = {"output": args.output, "last_batch": (query.lastProgress or {}).get("batchId")}
    elif args.job == "import-scores":
        from rosterflow.streaming.imports import start_score_import
        query = start_score_import(spark, args.landing, spark.read.parquet(args.registry), spark.read.parquet(args.tests),
                                   args.output, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        result = {"output": args.output, "last_batch": (query.lastProgress or {}).get("batchId")}
    elif args.job == "districts":
        from rosterflow.plans.districts import publish_districts
        report, failures = publish_districts(spark, args.districts.split(","), args.tables, args.output, args.as_of)
        result = {"report": f"{args.output}/report", "rows": report.groupBy().sum("rows").first()[0] or 0,
                  "failed": failures.count()}
    else:
        from rosterflow.plans.corrections import Purge, run_purge
        from rosterflow.sources.tables import read_table
        _, counts = run_purge(read_table(spark, args.tables, "test_accommodations"),
                              read_table(spark, args.tables, "student_registry"),
                              Purge(args.accommodation, _date(args.day)), args.output)
        result = counts
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()

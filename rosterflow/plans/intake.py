"""Sort student records keyed by hand into known students, new students and cases for review.

A record is compared with the registry and with the other records by birth date
and similar name.  Records of the registry that equal names or reassignment
tickets link count as one person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.graph import connected_components
from rosterflow.plans.identity import fuzzy_pairs, identity_clusters
from rosterflow.session import new_run_dir
from rosterflow.sources.tables import read_table

PLACEHOLDER_BIRTH_DATE = dt.date(1900, 1, 1)
NAMES = ["student_id", "birth_date", "given_name", "family_name"]


def similar_records(intake: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``student_id``, ``candidate_id``, ``name_distance`` for intake and registry records; ``src``, ``dst`` for two of the intake).

    Registry records whose birth date no intake record has take no part.
    """
    dated = intake.where(F.col("birth_date") != F.lit(PLACEHOLDER_BIRTH_DATE)).select(*NAMES)
    same_day = registry.select(*NAMES).join(dated.select("birth_date").distinct(), "birth_date", "left_semi")
    both = dated.withColumn("_intake", F.lit(True)).unionByName(same_day.withColumn("_intake", F.lit(False)))
    keyed = dated.select("student_id").distinct().withColumn("_keyed", F.lit(True))
    pairs = (fuzzy_pairs(both, new="_intake").select("student_id_a", "student_id_b", "name_distance")
             .join(keyed.toDF("student_id_a", "_a"), "student_id_a", "left")
             .join(keyed.toDF("student_id_b", "_b"), "student_id_b", "left").checkpoint())
    first = F.col("_a").isNotNull()
    candidates = pairs.where("_a is null or _b is null").select(
        F.when(first, F.col("student_id_a")).otherwise(F.col("student_id_b")).alias("student_id"),
        F.when(first, F.col("student_id_b")).otherwise(F.col("student_id_a")).alias("candidate_id"), "name_distance")
    return candidates, pairs.where("_a and _b").selectExpr("student_id_a as src", "student_id_b as dst")


def sort_intake(intake: DataFrame, registry: DataFrame, tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decision per intake record, unclear records with all their candidates).

    ``known``: the nearest names in the registry belong to one person, whose
    smallest id among them is ``resolved_id``.  ``unclear``: they belong to several, or
    the birth date is missing or a placeholder.  Records like none in the registry
    are new students: similar ones are one student, whose smallest id is ``new`` and
    stands as ``resolved_id`` for all; the others are ``repeat``.
    """
    candidates, alike = similar_records(intake, registry)
    persons = identity_clusters(registry, tickets).select(F.col("student_id").alias("candidate_id"), "cluster_id")
    candidates = (candidates.join(persons, "candidate_id", "left")
                  .select("student_id", "candidate_id", "name_distance",
                          F.coalesce("cluster_id", "candidate_id").alias("person_id")).checkpoint())
    nearest = (candidates.groupBy("student_id", "name_distance")
               .agg(F.min("candidate_id").alias("_id"), F.min("person_id").alias("_low"), F.max("person_id").alias("_high"))
               .groupBy("student_id").agg(F.min_by(F.struct("_id", "_low", "_high"), "name_distance").alias("_near"))
               .select("student_id", "_near.*"))
    unlisted = lambda name: nearest.select(F.col("student_id").alias(name))
    groups = connected_components(alike.join(unlisted("src"), "src", "left_anti").join(unlisted("dst"), "dst", "left_anti"))
    missing = F.col("birth_date").isNull() | (F.col("birth_date") == F.lit(PLACEHOLDER_BIRTH_DATE)) | F.col("student_id").isNull()
    first = F.coalesce("component", "student_id")
    decision = (F.when(missing | (F.col("_low") < F.col("_high")), "unclear").when(F.col("_id").isNotNull(), "known")
                .when(first == F.col("student_id"), "new").otherwise("repeat"))
    decided = (intake.select("student_id", "birth_date").join(nearest, "student_id", "left")
               .join(groups.withColumnRenamed("node", "student_id"), "student_id", "left")
               .withColumn("decision", decision)
               .select("student_id", "decision", F.when(F.col("decision") != "unclear", F.coalesce("_id", first)).alias("resolved_id")))
    review = decided.where("decision = 'unclear'").select("student_id").join(candidates, "student_id", "left")
    return decided, review


def registry_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision of every record keyed at a campus; unclear ones are written with their candidates for review."""
    decided, review = sort_intake(*(read_table(spark, tables_dir, name) for name in
                                    ("registry_intake", "student_registry", "correction_tickets")))
    run = new_run_dir(spark, "registry_intake")
    decided.write.parquet(f"{run}/decisions")
    review.write.parquet(f"{run}/review")
    return spark.read.parquet(f"{run}/decisions")

"""Performance level learned from scale score, test grade and test type.

A decision tree (Spark MLlib) over the scored rows that carry a level: the
grade and type are categorical features, the scale score numeric.  Training
aggregates split statistics across partitions, so it scales with the table;
prediction is a map-only pass.  Identity columns never reach the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.tables import read_table

LEVELS = ["1 - Beginning", "2 - Intermediate", "3 - Early Intermediate", "4 - Early Advanced", "5 - Advanced"]
FEATURES = ["scale_score", "test_grade", "assessment_type_id"]


def _prepared(tests: DataFrame) -> DataFrame:
    return tests.select("test_row_id", F.col("scale_score").cast("double").alias("score"),
                        F.coalesce(F.col("test_grade"), F.lit("(none)")).alias("grade"),
                        F.col("assessment_type_id").cast("string").alias("type"), "performance_level")


def train_level_model(tests: DataFrame, max_depth: int = 12, seed: int = 7) -> PipelineModel:
    """Fit the level model on rows with both a scale score and a level."""
    train = _prepared(tests.where(F.col("scale_score").isNotNull() & F.col("performance_level").isin(LEVELS)))
    label = StringIndexer(inputCol="performance_level", outputCol="label", stringOrderType="alphabetAsc")
    grade = StringIndexer(inputCol="grade", outputCol="grade_ix", handleInvalid="keep")
    kind = StringIndexer(inputCol="type", outputCol="type_ix", handleInvalid="keep")
    vec = VectorAssembler(inputCols=["score", "grade_ix", "type_ix"], outputCol="features")
    indexed = Pipeline(stages=[label, grade, kind]).fit(train)
    # A tree needs a bin for each value of a category, and one for values it has not seen.
    bins = max(256, *(len(s.labels) + 1 for s in indexed.stages))
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=bins,
                                  minInstancesPerNode=5, seed=seed)
    return Pipeline(stages=[*indexed.stages, vec, tree]).fit(train)


def predict_levels(model: PipelineModel, tests: DataFrame) -> DataFrame:
    """(test_row_id, predicted_level) for every row with a scale score."""
    labels = model.stages[0].labels
    scored = model.transform(_prepared(tests.where(F.col("scale_score").isNotNull()))
                             .drop("performance_level").withColumn("performance_level", F.lit(LEVELS[0])))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels)
    return to_text.transform(scored).select("test_row_id", "predicted_level")


def performance_level_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the level model on the test table and predict a level for every scored row."""
    tests = read_table(spark, tables_dir, "student_tests")
    return predict_levels(train_level_model(tests), tests)

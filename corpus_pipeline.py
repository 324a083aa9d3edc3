"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, tables folder): drop documents in no
recognisable language, drop toxic ones, keep one document of each group of near
copies, cut passages that occur earlier, and pack what is left.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.familiar_text import familiar_rows, train_familiar
from rosterflow.llm.language_id import learned_network, training_texts, training_words
from rosterflow.llm.packing import pack_documents
from rosterflow.llm.shingle_join import similar_groups
from rosterflow.llm.substring_dedup import without_repeats
from rosterflow.llm.toxicity import train_field, with_toxicity
from rosterflow.operators.corrections import write_version
from rosterflow.session import checkpoint_and_free, new_run_dir
from rosterflow.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text reads like the labelled documents of the language it is most likely in."""
    texts = checkpoint_and_free(training_texts(docs))
    words = training_words(texts)
    return familiar_rows(docs, learned_network(words), train_familiar(texts, words))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    field = train_field(docs, read_table(spark, tables_dir, "labels"))
    own = {name: f"_own_{name}" for name in docs.columns if name != "text"}  # keeps columns named like the stage's own
    judged = with_toxicity(docs.withColumnsRenamed(own), field, with_spans=False).where("score < 0.5")
    return judged.select(*(own.get(name, name) for name in docs.columns)).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all others; rows without an id stay.

    Rows that repeat another one with the same id go.
    """
    # Written, so that Spark knows their sizes when it plans the joins with the texts.
    folder = new_run_dir(spark, "near_copies")
    copies = write_version(similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct(), f"{folder}/copies")
    repeated = write_version(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                             f"{folder}/repeated")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return (kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct()))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which nothing is left go."""
    cut = F.size("removed") > 0
    # A passage can end inside a character; its other bytes are dropped.
    rest = F.regexp_replace(F.expr("make_valid_utf8(cast(kept AS string))"), "�", "")
    return (without_repeats(docs).where(~cut | (F.octet_length("kept") > 0))
            .withColumn("text", F.when(cut, rest).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into full sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written to the shared folder and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

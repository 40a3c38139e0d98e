"""A corpus from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the step
before it kept, and all but the last return the same columns. ``run`` writes
the result of every step as Parquet and hands it to the next one, so a step
that fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, host_rules, near_duplicates, packing, secrets
from tripflow.session import run_folder
from tripflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return host_rules.keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count the characters anew."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences, in four stages.

Each stage is a function of ``(spark, docs, location)``. ``run`` writes what a
stage returns as Parquet and hands the written table to the next one. Learning
stages fit their models on the labels and documents that they are given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import curve_packing, language_models, ordinal_quality
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.storage import stored
from starmart.llm.word_tokens import tokenizer_file


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ids were chosen.

    Documents that share an id share its verdict, and so do those without one:
    they stay if any of them was chosen.
    """
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi")


def quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents that are likely to be rated readable and clean."""
    ratings = ordinal_quality.ratings_from_labels(spark.read.parquet(f"{location}/labels.parquet"))
    graded = ordinal_quality.grade_documents(docs, ordinal_quality.fit(docs, ratings))
    return _only(docs, graded.where("selected"))


def language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents that are written in one of the known languages."""
    models = language_models.calibrate(language_models.learn(docs), docs)
    return _only(docs, language_models.identify_languages(docs, models).where("accepted"))


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, percent=80)
    return _only(docs, groups.where("kept").select(F.col("id").alias("doc_id")))


def packing(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens along a space-filling curve."""
    return curve_packing.pack(docs, tokenizer_file(os.environ["TOKENIZER_DIR"])).drop("row")


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table in ``location`` and return the packed pieces."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace("_", "-"))
    return docs

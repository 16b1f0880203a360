"""Prepare a corpus for training: drop poor and unreadable documents, keep one of each group of near copies, pack.

Each stage takes (spark, docs, folder), folder holding the tables to learn from, and returns what goes on.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import stored
from stratus.llm.jaccard_join import drop_near_copies
from stratus.llm.language_id import UNDETERMINED, fit_language_id, identify_languages
from stratus.llm.packing import pack_documents
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.queries import QUALITY_THRESHOLD

#: Documents whose likeliest language has a lower mean probability are mixed or unreadable.
LEAST_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels in folder, doesn't reject.

    A null or empty text is judged by the share of good documents alone. Repeated rows are judged each.
    """
    weights = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return score_quality(docs, weights).filter(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is recognisably in one of the corpus' languages; those without a letter go."""
    found = identify_languages(docs, fit_language_id(docs, F.lit(True)))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; documents without words, ids or copies all stay."""
    return drop_near_copies(spark, docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; what each returns is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

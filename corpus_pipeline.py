"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it
keeps, with the columns of ``documents``; the last one returns the plan of the
training sequences.  ``run`` writes each stage's result as a Parquet table and
gives that table to the next stage, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.llm.jobs import toxicity_model, word_model
from searchtrends.llm.line_dedup import dedup_lines
from searchtrends.llm.near_dedup import one_of_each_group
from searchtrends.llm.packing import packed_sequences
from searchtrends.llm.secret_scan import mask_secrets
from searchtrends.sources.clicks import read_table
from searchtrends.sources.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model learned from the ``labels`` of ``folder`` finds toxic."""
    score = "_".join([*docs.columns, "score"])  # longer than any column's name, so none has it
    return toxicity_model(spark, folder).score(docs, score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them; every document stays."""
    return dedup_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret; every document stays."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Plan which part of which document stands where in the training sequences."""
    return packed_sequences(docs, word_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Prepares a training corpus: from raw documents to a clean, deduplicated and weighted mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes every stage's result to the shared folder and reads it as the next
stage's input, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsplit.llm import jobs
from costsplit.llm.benchmark_leaks import without_leaks
from costsplit.llm.languages import UNDETERMINED, fit_languages, identify_languages
from costsplit.llm.near_duplicates import near_duplicates
from costsplit.llm.repeated_passages import remove_repeated_passages
from costsplit.llm.source_mix import mix_sources
from costsplit.llm.work import WorkFolder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language identified from the text; documents without one go."""
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a document with nothing left goes."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, jobs.table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weigh the remaining sources; documents read in two epochs appear twice."""
    return mix_sources(docs, jobs.MIX_WEIGHTS, jobs.mix_domain(), epochs=jobs.MIX_EPOCHS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    work = WorkFolder(spark, "corpus")
    docs = jobs.table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{i + 1}")
    return docs

"""From raw documents to packed training windows, in four stages.

``run(spark, data_dir)`` applies the stages to the documents table. Each stage
writes its result as Parquet in the shared work folder, and the next one reads
it, so a lost executor costs part of one stage. Every stage but the last
returns documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import decontamination, packing, simhash, toxicity
from shelfwatch.llm.corpus import read_corpus
from shelfwatch.sources.store import materialize


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose doc_id is (left_semi) or isn't (left_anti) among the ids."""
    picked = ids.select(ids[ids.columns[0]].alias("picked"))
    return docs.join(picked, docs["doc_id"] == picked["picked"], how)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, weighted by the labels table, doesn't reject."""
    model = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"))
    rejected = toxicity.score_documents(docs, model).where(F.col("score") >= toxicity.THRESHOLD)
    return _only(docs, rejected, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and those without an id."""
    groups = simhash.near_duplicate_groups(docs)
    return _only(docs, groups.where("id != component"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return _only(docs, decontamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents' tokens in windows for training."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

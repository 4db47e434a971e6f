"""Made-up documents with nulls, blanks, repeats, long texts and clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id long, fp string, seed int"

TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    None, "", " \n\t ", "one", "naïve café — 漢字 🙂 <|endoftext|>  two  spaces\r\n\r\nend ",
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "word " * 30_000, "x" * 20_000, "Line one\nLine two\n\nLine four\n",
]


def documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n, text, None, "a", 1) for n, text in enumerate(TEXTS)], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)

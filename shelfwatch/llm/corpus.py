"""Helpers shared by the corpus operators: reading a table, and Arrow passes
over a text column that keep only what an operator needs in memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts that one step of a Python pass holds as Python strings.
TEXTS_PER_STEP = 512


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer to use: a file, or byte_bpe_50k.json in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` (long) and ``text`` (null texts become empty); other
    columns, whatever their names, don't reach the pass that follows."""
    text: Column = F.coalesce(df[text_col].cast("string"), F.lit(""))
    return df.select(df[id_col].cast("long").alias("id"), text.alias("text"))


def map_texts(df: DataFrame, step: Callable[[pa.Array, list[str]], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``step(ids, texts)`` over a frame from ``id_and_text``, a few
    hundred rows at a time, where the scan reads them (no shuffle)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                out = step(part.column(0), part.column(1).to_pylist())
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)

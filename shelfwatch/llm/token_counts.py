"""Token counts of a document's fields and sections.

A document is encoded once, as a whole: encoding its parts one by one would
give other tokens at their edges. Each token's first character then tells where
the token lies, and tokens are joined with the intervals of characters that the
sections span.

A token that crosses a boundary belongs to the section of its first character;
every token so belongs to exactly one section, and sections add up to the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import id_and_text, map_texts, read_corpus, tokenizer_file
from shelfwatch.llm.encoding import encoder

COUNTS = "id long, section int, start long, n_chars long, n_tokens long"


def line_starts(text: str) -> list[int]:
    """Where the sections of a plain text begin: at its start and after each
    line feed. A section ends with its line feed."""
    starts, at = [0], text.find("\n") + 1
    while at:
        if at < len(text):
            starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def field_starts(text: str) -> list[int]:
    """Where the fields of a text from ``joined_fields`` begin, each with the separator before it."""
    return [0] + [n for n, c in enumerate(text) if c == "\x1e"]


def joined_fields(*fields: Column) -> Column:
    """Several fields as one text, set apart by the record separator character,
    which is removed from the fields themselves. A null field is empty."""
    return F.concat_ws("\x1e", *[F.regexp_replace(F.coalesce(field.cast("string"), F.lit("")), "\x1e", "") for field in fields])


def count_section_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", starts=line_starts,
                         tokenizer: str | None = None) -> DataFrame:
    """(id, section, start, n_chars, n_tokens) for every section of every row.

    ``starts(text)`` gives the rising positions where sections begin, 0 first.
    A null or empty text is one section without tokens. Rows with equal or
    null ids are counted each for itself."""
    path = tokenizer_file(tokenizer)

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        first, bounds = encoder(path, offsets=True).token_starts(texts)
        begins = [np.array(starts(text), dtype=np.int64) for text in texts]
        sizes = np.array([len(begin) for begin in begins])
        # One axis for all texts: each begins where the one before has ended.
        chars = np.array([len(text) + 1 for text in texts], dtype=np.int64)
        base = np.cumsum(chars) - chars
        edges = np.concatenate(begins) + np.repeat(base, sizes)
        at = np.searchsorted(edges, first + np.repeat(base, np.diff(bounds)), side="right") - 1
        ends = np.append(edges[1:], 0)
        ends[np.cumsum(sizes) - 1] = base + chars - 1
        number = np.arange(len(edges)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(np.repeat(np.arange(len(texts)), sizes))), pa.array(number.astype(np.int32)), pa.array(np.concatenate(begins)),
             pa.array(ends - edges), pa.array(np.bincount(at, minlength=len(edges)).astype(np.int64))],
            ["id", "section", "start", "n_chars", "n_tokens"])

    return map_texts(id_and_text(docs, id_col, text_col), step, COUNTS)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    found = count_section_tokens(read_corpus(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")

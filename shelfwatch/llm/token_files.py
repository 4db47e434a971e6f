"""Token ids as flat files that a trainer memory-maps.

A store is a folder of parts. Part N holds consecutive documents in id order:

* ``N.ids``: the token ids of its documents, one after the other, as unsigned
  little-endian integers of 16 bits (32 if the vocabulary needs them);
* ``N.offsets``: for each document and for the end, the position of its first
  token in the part, as 64-bit integers;
* ``N.docs``: the documents' ids as 64-bit integers, the least one for null.

The index has a row for each part with the number of tokens and documents in
all parts before it (prefix sums), so a document's place in the whole corpus
is its part's base plus its offset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import TEXTS_PER_STEP, id_and_text, read_corpus, tokenizer_file
from shelfwatch.llm.encoding import encoder, with_end
from shelfwatch.sources.store import materialize, new_run_folder

END_ID = 2
NULL_ID = np.iinfo(np.int64).min

PARTS = "part int, name string, n_docs long, n_tokens long, id_bytes int"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given by URI or as a local path."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids to ``folder``, which all executors share, and
    return the index: part, name, n_docs, n_tokens, id_bytes, first_doc, first_token.

    Documents go in ascending id order, null ids first, equal ids by a hash of
    their text. Each ends with ``end_id``; a null or empty text is that id
    alone. An empty table gives an empty index. A task that runs again writes
    files with new names, and the index names those of the attempt that
    counted, so a lost executor never leaves a part half written.
    """
    path = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        batches = (batch for batch in batches if batch.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store, root = _opened(folder)
        store.create_dir(root, recursive=True)
        encode = encoder(path)
        id_type = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        offsets, doc_ids, total = [np.zeros(1, np.int64)], [], 0
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            while batch is not None:
                for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                    rows = batch.slice(at, TEXTS_PER_STEP)
                    ids, bounds = with_end(*encode.encode(rows.column(1).to_pylist()), end_id)
                    out.write(ids.astype(id_type).tobytes())
                    offsets.append(bounds[1:] + total)
                    doc_ids.append(rows.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                    total += len(ids)
                batch = next(batches, None)
        for suffix, values in (("offsets", offsets), ("docs", doc_ids)):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(np.concatenate(values).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "n_docs": sum(map(len, doc_ids)), "n_tokens": total, "id_bytes": id_type.itemsize}],
            schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32())]))

    rows = id_and_text(docs, id_col, text_col).withColumn("tie", F.xxhash64("text"))
    in_order = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    # One row for each part: the prefix sums need all of them in one place.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = materialize(in_order.mapInArrow(run, PARTS))
    return index.select("*", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(first)
                               for n, first in (("n_docs", "first_doc"), ("n_tokens", "first_token"))])


def _values(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers, memory-mapped where the folder is a local path."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_stream(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_part(folder: str, name: str, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, offsets and document ids of one part."""
    store, root = _opened(folder)
    return tuple(_values(store, f"{root}/{name}.{suffix}", kind)
                 for suffix, kind in (("ids", f"<u{id_bytes}"), ("offsets", "<i8"), ("docs", "<i8")))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document of a store; ids are
    little-endian unsigned 32-bit integers, start counts all tokens before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets, docs = read_part(folder, part["name"], part["id_bytes"])
                for at in range(0, len(docs), TEXTS_PER_STEP):
                    bounds = offsets[at: at + TEXTS_PER_STEP + 1]
                    raw = ids[bounds[0]: bounds[-1]].astype("<u4").tobytes()
                    cuts = ((bounds - bounds[0]) * 4).tolist()
                    doc_ids = np.asarray(docs[at: at + TEXTS_PER_STEP])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(bounds[:-1] + part["first_token"]),
                         pa.array(np.diff(bounds)), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    parts = index.select("name", "id_bytes", "first_token").repartition(index.sparkSession.sparkContext.defaultParallelism * 4)
    return parts.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: each document's
    place in the corpus, its length and a checksum of its ids."""
    folder = new_run_folder(spark, "token-files")
    index = write_token_files(read_corpus(spark, data_dir, "documents"), folder)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

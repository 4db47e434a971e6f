"""Packing tokenized documents into fixed windows by multiway differencing.

Each document is cut into full windows, which need no packing, and a tail.
Karmarkar-Karp differencing spreads a step's tails over windows of near-equal
length: it repeatedly takes the two partial partitions with the largest
imbalance and merges them so that the fullest windows of one meet the emptiest
of the other. If a window then exceeds the capacity, the number of windows
rises and the step is partitioned anew.

A few tails of each step are cut into small pieces. They level the windows,
so that the least number of windows, or one more, nearly always suffices.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import TEXTS_PER_STEP, id_and_text, read_corpus, tokenizer_file
from shelfwatch.llm.encoding import encoder, with_end

WINDOW, END_ID = 1024, 0
#: Of a step's tails one in so many is cut into pieces of so many tokens.
LEVELLING_SHARE, LEVELLING_TOKENS = 16, 24
#: Documents whose tails are packed together; bounds a worker's memory.
DOCS_PER_STEP = 512

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over a number of windows so that their sums are near-equal.

    A partial partition is a list of (sum, items) in falling order; windows
    that it leaves empty are not listed. Items are nested pairs until the end,
    so that a merge does not copy them."""
    heap = [(-size, n, [(size, n)]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        both = max(0, len(one) + len(two) - windows)  # windows that hold items of either
        merged = one[: len(one) - both] + two[: len(two) - both]
        merged += [(x[0] + y[0], (x[1], y[1])) for x, y in zip(one[len(one) - both:], reversed(two[len(two) - both:]))]
        merged.sort(key=itemgetter(0), reverse=True)
        lowest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (lowest - merged[0][0], count, merged))
        count += 1
    found = []
    for _, items in heap[0][2] if heap else []:
        flat, rest = [], [items]
        while rest:
            item = rest.pop()
            if isinstance(item, tuple):
                rest += item
            else:
                flat.append(item)
        found.append(sorted(flat))
    return found


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by window, no window over the capacity; the window count starts
    at the least possible and rises whenever the capacity is exceeded."""
    windows = max(1, -(-sum(sizes) // capacity))
    while sizes:
        found = differencing(sizes, windows)
        most = max(sum(sizes[item] for item in items) for items in found)
        if most <= capacity:
            return found
        windows += 1 + windows * (most - capacity) // (8 * capacity)
    return []


def cut(lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(document, start, length) of all full windows, and of the tails' pieces."""
    full, tails = [], []
    for doc, length in enumerate(lengths.tolist()):
        whole = length - length % capacity
        full += [(doc, start, capacity) for start in range(0, whole, capacity)]
        step = LEVELLING_TOKENS if doc % LEVELLING_SHARE == 0 else capacity
        tails += [(doc, start, min(step, length - start)) for start in range(whole, length, step)]
    return full, tails


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their place in a window (see ``PIECES``);
    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal or null ids are packed as documents of their own. Windows
    are filled within a partition, so nothing is shuffled; sequence ids are
    unique but leave gaps between partitions. An empty table gives no pieces.
    """
    path = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            doc_ids = pa.concat_arrays([x[0] for x in held])
            ids = np.concatenate([x[1] for x in held])
            lengths = np.concatenate([np.diff(x[2]) for x in held])
            first = np.cumsum(lengths) - lengths
            full, tails = cut(lengths, window)
            rows = [(*piece, next_sequence + n, 0) for n, piece in enumerate(full)]
            next_sequence += len(full)
            for items in fill_windows([piece[2] for piece in tails], window):
                offset = 0
                for item in items:
                    rows.append((*tails[item], next_sequence, offset))
                    offset += tails[item][2]
                next_sequence += 1
            doc, start, length, sequence, offset = np.array(rows, dtype=np.int64).T
            raw = ids.astype("<u4").tobytes()
            at = (first[doc] + start) * 4
            pieces = [raw[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            return pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(doc)), *map(pa.array, (start, length, lengths[doc], sequence, offset)), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                held.append((part.column(0), *with_end(*encoder(path).encode(part.column(1).to_pylist()), end_id)))
                if sum(len(x[0]) for x in held) >= DOCS_PER_STEP:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

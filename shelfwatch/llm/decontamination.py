"""Benchmark decontamination: find test items inside training documents.

Every run of four words of a test item is a seed, and of fewer if it is short. Documents are scanned once;
a bit table of fixed size, built from the seeds, decides which word runs may be
seeds, and only the passages around those leave the scan. Equal passages are
judged once, however many documents have them. Each passage that shares a seed
with an item is aligned with it word by word (Smith-Waterman), so copies with
words changed, added or left out are found too. Passages that share only a
stock phrase lack most of the item's words and need no alignment.

Four words suffice: an item of sixteen words or more of which a fifth is
changed still has four words in a row unchanged somewhere. Shorter items have
three, and those of five words two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import id_and_text, map_texts, read_corpus
from shelfwatch.sources.store import materialize

SEED_WORDS = 4
#: An item is found where at least this share of its words is aligned with equal words.
SIMILARITY = 0.8
#: Alignment: an equal word gains 1; a changed, added or missing word costs this.
COST = 0.25
#: Bits of the table of possible seeds, as a power of two: 8 MB however many items there are.
TABLE_BITS = 26

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)
_MAX_KNOWN = 400_000
_known: dict[str, int] = {}


def _word_hash(word: str) -> int:
    """Hash of a word's letters and digits; 0 if it has none."""
    kept = word if word.isalnum() else "".join(filter(str.isalnum, word))
    return xxhash.xxh64_intdigest(kept) or 1 if kept else 0


def split_words(text: str) -> tuple[list[str], np.ndarray]:
    """A text's words in lower case, without signs, and their hashes."""
    words = text.lower().split()
    hashes = np.fromiter(map(_known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
    for i in np.flatnonzero(hashes == -1):
        value = int(np.uint64(_word_hash(words[i])).astype(np.int64))
        if len(_known) < _MAX_KNOWN:
            _known[words[i]] = value
        hashes[i] = value
    if not hashes.all():
        kept = np.flatnonzero(hashes)
        words, hashes = [words[i] for i in kept], hashes[kept]
    return words, hashes.view(np.uint64)


def seed_length(n_words: int) -> int:
    """Words in a row that an item surely keeps if a fifth of its words is
    changed, four at most. Items of fewer than four words have no seeds."""
    changed = n_words // 5
    return min(SEED_WORDS, -(-(n_words - changed) // (changed + 1))) if n_words >= SEED_WORDS else SEED_WORDS


def seeds(hashes: np.ndarray, length: int = SEED_WORDS) -> np.ndarray:
    """A hash for each run of so many words, in order."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = (total ^ hashes[k: k + n]) * _MIX[k]
        total ^= total >> np.uint64(29)
    return total


def _bits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two positions of each seed in the bit table."""
    mask = np.uint64((1 << TABLE_BITS) - 1)
    return (found & mask).astype(np.int64), (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def item_seeds(items: DataFrame) -> DataFrame:
    """(item, seed, n_words) for a frame of id and text, each seed once."""

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        rows = [(i, s, len(h)) for i, text in zip(ids.to_pylist(), texts) for h in [split_words(text)[1]]
                for s in np.unique(seeds(h, seed_length(len(h)))).view(np.int64).tolist()]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "seed", "n_words"])

    return map_texts(items, step, "item long, seed long, n_words long")


def seed_table(found: DataFrame) -> np.ndarray:
    """The bit table of all seeds, gathered as at most 2^20 words of 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(_bits(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], ["word", "bits"])

    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    words = found.select("seed").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    if words.num_rows:
        table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool) if words.num_rows else np.zeros(0, bool)


def passages(docs: DataFrame, table: np.ndarray, reach: int, lengths: set[int]) -> DataFrame:
    """(doc, passage, words, seeds): the stretches of documents around possible
    seeds of these lengths, ``reach`` words to either side; stretches that overlap are one.
    Stretches of equal words have the same ``passage``, a hash of 128 bits."""
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch | None:
        bits = packed.value
        rows = []
        for doc, text in zip(ids.to_pylist(), texts):
            words, hashes = split_words(text)
            places, values = [], []
            for length in lengths:
                found = seeds(hashes, length)
                one, two = _bits(found)
                at = np.flatnonzero((bits[one >> 3] << (one & 7) & 128).astype(bool) & (bits[two >> 3] << (two & 7) & 128).astype(bool))
                places.append(at)
                values.append(found[at])
            hits = np.concatenate(places)
            if not len(hits):
                continue
            order = np.argsort(hits)
            hits, own = hits[order], np.concatenate(values)[order]
            cuts = np.flatnonzero(np.diff(hits) > reach) + 1
            for group, held in zip(np.split(hits, cuts), np.split(own, cuts)):
                start = max(0, int(group[0]) - reach)
                end = int(group[-1]) + SEED_WORDS + reach
                stretch = " ".join("".join(filter(str.isalnum, word)) for word in words[start:end])
                rows.append((doc, xxhash.xxh3_128_digest(stretch), stretch, np.unique(held).view(np.int64)))
        if not rows:
            return None
        doc, passage, text, own = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(passage, pa.binary()), pa.array(text, pa.string()), pa.array(own, pa.list_(pa.int64()))],
            ["doc", "passage", "words", "seeds"])

    return map_texts(docs, step, "doc long, passage binary, words string, seeds array<long>")


def align(item: list[str], passage: list[str]) -> float:
    """Best local alignment of an item's words in a passage: its gain as a
    share of the item's length, 1 for an exact copy."""
    if not item:
        return 0.0
    numbers: dict[str, int] = {}
    a = [numbers.setdefault(word, len(numbers)) for word in item]
    b = np.array([numbers.get(word, -1) for word in passage])
    slope = COST * np.arange(len(b) + 1)
    above, best = np.zeros(len(b) + 1), 0.0
    for word in a:
        row = np.maximum(above - COST, 0)
        np.maximum(row[1:], above[:-1] + np.where(b == word, 1.0, -COST), out=row[1:])
        # Words that the passage adds: each costs the same, so a running maximum finds them.
        above = np.maximum.accumulate(row + slope) - slope
        best = max(best, float(above.max()))
    return best / len(item)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc, item, score): every document that holds a test item, or a copy of
    it with up to a fifth of its words changed. Score is the best alignment's.

    Items of fewer than four words, null or empty ones among them, are no
    evidence of a leak and are never found. Equal items are all reported; null
    ids are ignored. Without documents or items the result is empty.
    """
    items = materialize(id_and_text(items, item_col, item_text_col).where("id is not null").distinct())
    of_items = materialize(item_seeds(items))
    sizes = {row["n_words"] for row in of_items.select("n_words").distinct().collect()}
    reach = max(sizes, default=0)
    table = seed_table(of_items) if reach else np.zeros(1 << TABLE_BITS, bool)
    around = id_and_text(docs, id_col, text_col).where("id is not null")
    near = materialize(passages(around, table, int(reach * (2 - similarity)) + 1, set(map(seed_length, sizes)) or {SEED_WORDS}))

    texts = materialize(near.select("passage", "words", "seeds").dropDuplicates(["passage"]))
    pairs = texts.select("passage", F.explode("seeds").alias("seed")).join(of_items, "seed").select("passage", "item").distinct()
    least = similarity - (1 - similarity) * COST - 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for passage, item, text, words in zip(*(column.to_pylist() for column in batch.columns)):
                wanted, given = ["".join(filter(str.isalnum, word)) for word in split_words(text)[0]], words.split(" ")
                # Only equal words gain anything, so their share is the most that an alignment can score.
                if sum(map(set(given).__contains__, wanted)) >= least * len(wanted):
                    rows.append((passage, item, align(wanted, given)))
            passage, item, score = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(passage, pa.binary()), pa.array(item, pa.int64()), pa.array(score, pa.float64())],
                                             ["passage", "item", "score"])

    full = pairs.join(texts.select("passage", "words"), "passage").join(items.withColumnRenamed("id", "item"), "item")
    scored = full.select("passage", "item", "text", "words").mapInArrow(run, "passage binary, item long, score double")
    # A written table: Spark knows its size and broadcasts it if it is small, however many documents share a passage.
    held = materialize(scored.where(F.col("score") >= least))
    return near.select("doc", "passage").join(held, "passage").groupBy("doc", "item").agg(F.max("score").alias("score"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table, exact or edited."""
    found = find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "score")

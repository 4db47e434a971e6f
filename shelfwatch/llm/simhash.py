"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of their first or second 31 bits. Each half is covered by the Hamming code
of length 31: every value lies within one bit of exactly one code word, its
anchor. A fingerprint is kept at its own anchor and replicated to every code
word within covering radius plus threshold, two bits, so that each near pair
meets at the smaller fingerprint's own anchor and is compared there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.corpus import id_and_text, map_texts, read_corpus
from shelfwatch.sources.store import materialize

#: Words of a shingle, bits that linked fingerprints may differ in, and the hash seed.
SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HALF = 31


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8-byte SimHash of a text: a bit is 1 if it is set in more than half
    of the hashes of the text's shingles, repeats included."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()  # ASCII white space only
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): every row's fingerprint as a signed long. Null and blank
    texts have fingerprint zero."""

    def step(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        found = b"".join([fingerprint(text, shingle_words) for text in texts])
        return pa.RecordBatch.from_arrays([ids, pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["id", "fp"])

    return map_texts(id_and_text(docs, id_col, text_col), step, "id long, fp long")


def _half(fp: Column, number: int) -> Column:
    return F.shiftrightunsigned(fp, _HALF * number).bitwiseAND(F.lit((1 << _HALF) - 1))


def _syndrome(value: Column) -> Column:
    """0 for a code word, else the number (from 1) of the bit to flip to get to the anchor."""
    masks = [sum(1 << (bit - 1) for bit in range(1, _HALF + 1) if bit >> k & 1) for k in range(5)]
    parts = [F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), k) for k, mask in enumerate(masks)]
    return reduce(lambda x, y: x.bitwiseOR(y), parts)


def _flip(value: Column, bit: Column) -> Column:
    """The value with one bit flipped; bit number 0 flips nothing."""
    one = F.shiftrightunsigned(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")), 1)
    return value.bitwiseXOR(one)


def near_pairs(prints: DataFrame, fp_col: str = "fp", max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): all pairs of distinct fingerprints a < b that differ in at most
    ``max_bits`` bits. ``prints`` holds each fingerprint once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves cover differences of at most 3 bits")
    fp = F.col(fp_col)
    own, copies = [], []
    for number in (0, 1):
        half = prints.select(fp.alias("fp"), F.lit(number).alias("half"), _half(fp, number).alias("value"))
        half = half.withColumn("off", _syndrome(F.col("value")))
        anchor = _flip(F.col("value"), F.col("off"))
        own.append(half.select("half", anchor.alias("anchor"), F.col("fp").alias("a")))
        # Code words two bits away flip two bits whose numbers combine to the syndrome.
        two = F.transform(
            F.filter(F.sequence(F.lit(1), F.lit(_HALF)), lambda i: i < i.bitwiseXOR(F.col("off"))),
            lambda i: _flip(_flip(F.col("value"), i), i.bitwiseXOR(F.col("off"))))
        reached = F.when(F.col("off") == 0, F.array("value")).otherwise(F.concat(F.array(anchor), two))
        copies.append(half.select("half", F.explode(reached).alias("anchor"), F.col("fp").alias("b")))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    met = own[0].union(own[1]).alias("x").join(
        copies[0].union(copies[1]).alias("y"),
        (F.col("x.half") == F.col("y.half")) & (F.col("x.anchor") == F.col("y.anchor")) & near)
    return met.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component): every row with the smallest id that it reaches by
    links between fingerprints at most ``max_bits`` apart.

    Equal texts share a fingerprint and are compared once, however many they
    are. Rows with a null id are left out; an id that occurs twice keeps two rows.
    """
    prints = materialize(fingerprints(docs.where(docs[id_col].isNotNull()), id_col, text_col, shingle_words))
    groups = materialize(prints.groupBy("fp").agg(F.min("id").alias("first")))
    pairs = near_pairs(groups, max_bits=max_bits)
    links = (pairs.join(groups.select(F.col("fp").alias("a"), F.col("first").alias("first_a")), "a")
             .join(groups.select(F.col("fp").alias("b"), F.col("first").alias("first_b")), "b"))
    found = connected_components(links, "first_a", "first_b")
    joined = groups.join(found, groups["first"] == found["node"], "left")
    of_print = joined.select("fp", F.coalesce("component", "first").alias("component"))
    return prints.join(of_print, "fp").select("id", "fp", "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the
    smallest doc_id of its group of near duplicates."""
    found = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))

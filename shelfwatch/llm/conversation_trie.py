"""The beginnings that conversations share, as a tree of turns.

A node stands for a distinct sequence of first turns. It tells how many
conversations begin that way, how they branch from there, and how many words of
context a trainer or a prompt cache saves by handling shared turns once.

Method: whole-sequence collapse. Every prefix of a conversation gets a key of 128
bits. Conversations with the same last key are one sequence with a weight, however
many they are, and only one of them is followed further. An anti-join with the keys
of all proper prefixes leaves the sequences that end in a leaf. Weights then add up
by prefix key. For what lies below a node, one leaf sequence carries each node's own
value, and values are summed from its end to its start.

Long conversations are cut into blocks of turns, and sums run over blocks first,
so neither a long conversation nor a common beginning ends up in one task. Texts
are read once; what moves later is keys and numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.sources.store import materialize

#: Turn numbers that are put in order together, and conversation ids that are listed together.
BLOCK_TURNS, BLOCK_IDS = 256, 4096

_KEY = ["k1", "k2"]


def _running(rows: DataFrame, key: str, block: Column, order: list[str], values: list[str],
             total: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """The rows with each of ``values`` replaced by its total over the rows of the
    same ``key`` up to this one. Blocks rise with the order of the rows."""
    rows = rows.withColumn("block", block)
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key_before").orderBy("block_before").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col(key).alias("key_before"), F.col("block").alias("block_before")).agg(*[total(v).alias(v) for v in values])
    before = blocks.select("key_before", "block_before", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    others = [name for name in rows.columns if name not in (*values, "block")]
    return rows.select(*others, "block", *[total(v).over(within).alias(v) for v in values]).join(
        before, (F.col(key) == F.col("key_before")) & (F.col("block") == F.col("block_before"))).select(
        *others, *[add(F.col(v), F.col(f"{v}_before")).alias(v) for v in values])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with the turns of each conversation numbered from 0.

    Turns without a number come first; equal numbers are ordered by role, then text.
    Null roles and texts become empty. Rows without a conv_id are left out."""
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("given"), F.lit(1).cast("long").alias("turn"),
        *[F.coalesce(turns[name].cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    block = F.coalesce(F.floor(F.col("given") / BLOCK_TURNS), F.lit(-(1 << 62)))
    found = _running(rows, "conv_id", block, ["given", "role", "text"], ["turn"], F.sum, lambda x, y: x + y)
    return found.select("conv_id", (F.col("turn") - 1).alias("turn"), "role", "text")


def _keyed_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, words): the key of the conversation up to and with
    each turn, the key before it, and the number of words of its text."""
    depth = (F.col("turn") + 1).alias("depth")
    rows = turns.select(
        "conv_id", depth, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        # As each hash covers the turn's number too, their combination tells sequences apart.
        F.xxhash64(F.lit(1), "turn", "role", "text").alias("k1"), F.xxhash64(F.lit(2), "text", "role", "turn").alias("k2"))
    rows = rows.select("*", F.col("k1").alias("own1"), F.col("k2").alias("own2"))
    found = _running(rows, "conv_id", F.floor(F.col("depth") / BLOCK_TURNS), ["depth"], _KEY, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return found.select("conv_id", "depth", "words", *_KEY, F.col("k1").bitwiseXOR(F.col("own1")).alias("p1"),
                        F.col("k2").bitwiseXOR(F.col("own2")).alias("p2"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends in it.

    ``turns`` is a table from ``numbered_turns``; ``conversations`` (conv_id) may
    name more conversations, which have no turns and end in the root.

    Nodes: (k1, k2, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens). (k1, k2) is the node's key. ``conv_id`` is the smallest id of the
    ``n_convs`` conversations that begin with the node's turns, and
    ``parent_conv_id`` that of the parent. ``n_leaves`` counts the nodes without
    children in the node's subtree, itself included. ``saved_tokens`` adds up, over
    the same subtree, the words of each node's last turn times the conversations
    that repeat it. Ends: (conv_id, k1, k2), one row per conversation.

    The root has no turns and depth 0. Without conversations there are no nodes."""
    keyed = materialize(_keyed_turns(turns))
    last = keyed.groupBy("conv_id").agg(F.max_by(F.struct("depth", *_KEY), "depth").alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        last = last.unionByName(named.join(last, "conv_id", "left_anti").selectExpr("conv_id", "0L AS depth", "0L AS k1", "0L AS k2"))
    ends = materialize(last)

    sequences = materialize(ends.groupBy("depth", *_KEY).agg(F.min("conv_id").alias("first"), F.count("*").alias("weight")))
    followed = materialize(keyed.join(sequences.select("first", "weight"), F.col("first") == F.col("conv_id")).drop("conv_id"))
    longer = followed.select(F.col("p1").alias("k1"), F.col("p2").alias("k2")).distinct()
    leaves = sequences.join(longer, _KEY, "left_anti").select(F.col("first").alias("leaf"))
    # All prefixes of the distinct sequences, the empty one too.
    starts = sequences.selectExpr("0L AS depth", "0L AS words", "0L AS k1", "0L AS k2", "null AS p1", "null AS p2", "first", "weight")
    prefixes = materialize(followed.unionByName(starts).join(leaves, F.col("first") == F.col("leaf"), "left"))
    nodes = materialize(prefixes.groupBy("depth", *_KEY).agg(
        F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("carrier"),
        F.min("words").alias("words"), F.min("p1").alias("p1"), F.min("p2").alias("p2")))

    value = F.when(F.col("leaf") == F.col("carrier"), (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    paths = prefixes.where("leaf IS NOT NULL").select("leaf", *_KEY).join(nodes, _KEY).select(
        "leaf", *_KEY, (-F.col("depth")).alias("up"), value.alias("saved_tokens"))
    below = _running(paths, "leaf", F.floor(F.col("up") / BLOCK_TURNS), ["up"], ["saved_tokens"], F.sum, lambda x, y: x + y)
    saved = below.groupBy(*_KEY).agg(F.sum("saved_tokens").alias("saved_tokens"))
    children = nodes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    inner = materialize(children.join(nodes.select(*_KEY, "conv_id"), _KEY).select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children"))
    found = nodes.join(inner.drop("n_children"), ["p1", "p2"], "left").join(saved, _KEY).join(
        inner.select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "n_children"), _KEY, "left")
    return found.select(*_KEY, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", "saved_tokens"), ends.drop("depth")


def end_digests(ends: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256): for each node where conversations end, the SHA-256 of
    their ids in rising order, joined by commas.

    Ids are joined in ranges first; the digest is then taken range by range, so a
    sequence that many conversations repeat is never held as one list."""
    ranges = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / BLOCK_IDS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if (k1, k2) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*_KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], [*_KEY, "ends_sha256"])

    dealt = ranges.repartition(*_KEY).sortWithinPartitions(*_KEY, "range").select(*_KEY, "ids")
    return dealt.mapInArrow(run, "k1 long, k2 long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie`` with the digest of the conversations that end
    in each, to compare two states of a corpus without listing them."""
    nodes, ends = conversation_trie(turns, conversations)
    found = nodes.join(end_digests(ends), _KEY, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

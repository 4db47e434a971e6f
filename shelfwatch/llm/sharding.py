"""Placement of documents on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size, given by an offset and a step. The shards take turns, each claiming the
first slot of its order that is still free, until the table is full. Every
shard so gets the same number of slots, give or take one, and when a shard is
added or removed few slots change hands. A document's key is hashed to a slot,
and the table, whose size is a parameter, is broadcast: placing a document is
one look-up. ``write_shards`` then moves the rows to one folder for each shard.
A hot key or a large shard is split over tasks.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.sources.store import new_run_folder

#: Slots of the table: a prime, over a hundred times the number of shards.
SLOTS = 65_537
SHARDS = 256


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, one at least and no more than slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    place = [zlib.crc32(f"offset {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def shard_names(count: int) -> list[str]:
    return [f"shard-{n:05d}" for n in range(count)]


def assign_shards(df: DataFrame, key: str, shards: list[str] | None = None, slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot``, ``shard`` (number) and ``shard_name``
    after its own; own columns of these names are replaced.

    Equal keys go to the same shard, null keys all to the slot of the empty
    text. An empty table stays empty."""
    shards = shards or shard_names(SHARDS)
    spark = df.sparkSession
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    owner = F.col("_owner").cast("int")
    name = F.element_at(F.split(F.lit("\n".join(shards)), "\n"), owner + 1)
    table = spark.range(1).select(F.posexplode(owners).alias("_slot", "_owner")).select("_slot", owner.alias("_shard"), name.alias("_name"))
    slot = F.pmod(F.xxhash64(F.coalesce(df[key].cast("string"), F.lit(""))), F.lit(slots)).cast("int")
    # The table's own columns travel as one, so none of their names can clash.
    own = df.drop("slot", "shard", "shard_name").columns
    placed = df.select(F.struct(*[df[c] for c in own]).alias("row"), slot.alias("slot")).join(F.broadcast(table), F.col("slot") == F.col("_slot"))
    return placed.select("row.*", "slot", F.col("_shard").alias("shard"), F.col("_name").alias("shard_name"))


def write_shards(df: DataFrame, key: str, folder: str, shards: list[str] | None = None) -> DataFrame:
    """Write a table as one folder for each shard, ``shard_name=<name>``, into a
    new folder, and read it back. Spark deals the rows by shard, joins small
    shards in one task and splits large ones, so files are of about equal size."""
    placed = assign_shards(df, key, shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard_name").parquet(folder)
    names = [*[c for c in placed.columns if c != "shard_name"], "shard_name"]
    return df.sparkSession.read.schema(placed.select(*names).schema).parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 256 shards; each document's place, read from them."""
    written = write_shards(read_corpus(spark, data_dir, "documents"), "doc_id", new_run_folder(spark, "document_shards"))
    return written.select("doc_id", "source", "slot", "shard", "shard_name")

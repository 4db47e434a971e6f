"""Exact duplicates of texts, by an index of live digests that also forgets.

Texts are equal when they are the same after each run of white space became one
space. A text is known by the SHA-256 digest of that form.

Digests are kept in a cuckoo filter: a table of buckets with four slots, where a
slot holds one byte of a digest, and a digest may lie in either of two buckets. A
byte that doesn't occur in both buckets proves a digest new. A hit is compared
with the whole digest that is stored for the slot. A digest whose text is gone is
deleted from its slot. When no slot can be freed for a new digest, the table
doubles and is filled again from the stored digests.

Each task that reads texts indexes what it reads, so copies are counted where they
are, and a text with millions of copies sends one row per task to the part of the
index that holds its digest. Parts are as many as their digests need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.sources.store import materialize

#: Digests that one part of the index is planned for. A reading task passes on
#: what it has counted whenever it holds as many.
PART_DIGESTS = 500_000

SLOTS = 4
#: Slots that one insertion may empty for others before the table doubles.
MAX_MOVES = 200

ENTRIES = "digest binary, first long, copies long"
#: What a row does to the index, in this order: it is there already, it goes, it comes.
_STORED, _DELETED, _ADDED = 0, 1, 2


class CuckooIndex:
    """Digests with the smallest id and the number of their texts."""

    def __init__(self, buckets: int = 256):
        self.marks = bytearray(buckets * SLOTS)  # 0 is a free slot
        self.entry_at = [-1] * len(self.marks)
        self.digests: list[bytes | None] = []
        self.firsts: list[int | None] = []
        self.copies: list[int] = []
        self.free: list[int] = []

    def __len__(self) -> int:
        return len(self.digests) - len(self.free)

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        """A digest's mark and the first slots of its two buckets."""
        mark = digest[8] % 255 + 1
        slot = int.from_bytes(digest[:8], "little") * SLOTS % len(self.marks)
        return mark, slot, self._other(slot, mark)

    def _other(self, slot: int, mark: int) -> int:
        return slot ^ mark * 0x5BD1E995 * SLOTS % len(self.marks)

    def _find(self, digest: bytes) -> int:
        """The digest's slot, or -1."""
        mark, *buckets = self._place(digest)
        for bucket in buckets:
            slot = self.marks.find(mark, bucket, bucket + SLOTS)
            while slot >= 0:
                if self.digests[self.entry_at[slot]] == digest:
                    return slot
                slot = self.marks.find(mark, slot + 1, bucket + SLOTS)
        return -1

    def _fill(self, entry: int) -> bool:
        """Put an entry into a slot; false if the table is too full. Then some entry has no slot."""
        mark, *buckets = self._place(self.digests[entry])
        for bucket in buckets:
            slot = self.marks.find(0, bucket, bucket + SLOTS)
            if slot >= 0:
                self.marks[slot], self.entry_at[slot] = mark, entry
                return True
        for move in range(MAX_MOVES):
            slot = bucket + move % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entry_at[slot] = self.entry_at[slot], entry
            bucket = self._other(bucket, mark)
            slot = self.marks.find(0, bucket, bucket + SLOTS)
            if slot >= 0:
                self.marks[slot], self.entry_at[slot] = mark, entry
                return True
        return False

    def _grow(self) -> None:
        size = len(self.marks)
        while True:
            size *= 2
            self.marks, self.entry_at = bytearray(size), [-1] * size
            if all(self._fill(entry) for entry, digest in enumerate(self.digests) if digest is not None):
                return

    def insert(self, digest: bytes, first: int | None, copies: int = 1) -> None:
        """Count texts with this digest, of which ``first`` is the smallest id."""
        slot = self._find(digest)
        if slot >= 0:
            entry = self.entry_at[slot]
            self.copies[entry] += copies
            if first is not None and (self.firsts[entry] is None or first < self.firsts[entry]):
                self.firsts[entry] = first
            return
        if self.free:
            entry = self.free.pop()
            self.digests[entry], self.firsts[entry], self.copies[entry] = digest, first, copies
        else:
            entry = len(self.digests)
            self.digests.append(digest)
            self.firsts.append(first)
            self.copies.append(copies)
        if not self._fill(entry):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Forget a digest; false if it isn't in the index."""
        slot = self._find(digest)
        if slot < 0:
            return False
        entry = self.entry_at[slot]
        self.marks[slot], self.entry_at[slot], self.digests[entry] = 0, -1, None
        self.free.append(entry)
        return True

    def batches(self, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
        """The live digests as Arrow batches."""
        live = [entry for entry, digest in enumerate(self.digests) if digest is not None]
        for at in range(0, len(live), rows):
            part = live[at: at + rows]
            columns = [pa.array([column[entry] for entry in part], kind) for column, kind in (
                (self.digests, pa.binary()), (self.firsts, pa.int64()), (self.copies, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "first", "copies"])


def _indexer(most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over rows (digest, first, copies, change) that returns what is live after them.
    With ``most``, it returns counts so far, and begins anew, whenever it holds so many digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, first, copies, change in zip(*[column.to_pylist() for column in batch.columns]):
                if change == _DELETED:
                    index.delete(digest)
                else:
                    index.insert(digest, first, copies)
            if most and len(index) >= most:
                yield from index.batches()
                index = CuckooIndex()
        yield from index.batches()

    return run


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) of every row. A null text is empty; other columns are not looked at."""
    plain = F.regexp_replace(F.coalesce(docs[text_col].cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(docs[id_col].cast("long").alias("id"), F.unhex(F.sha2(plain, 256)).alias("digest"))


def _counted(live: DataFrame) -> DataFrame:
    """Rows of ``text_digests`` as additions, counted where they are read."""
    rows = live.select("digest", F.col("id").alias("first"), F.lit(1).cast("long").alias("copies"), F.lit(_ADDED).alias("change"))
    return rows.mapInArrow(_indexer(PART_DIGESTS), ENTRIES).withColumn("change", F.lit(_ADDED))


def _apply(changes: DataFrame) -> DataFrame:
    """The index after rows of (digest, first, copies, change)."""
    changes = materialize(changes)
    parts = max(int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")), changes.count() // PART_DIGESTS + 1)
    dealt = changes.repartition(parts, "digest").sortWithinPartitions("change")
    return materialize(dealt.mapInArrow(_indexer(None), ENTRIES))


def build_index(live: DataFrame) -> DataFrame:
    """(digest, first, copies): each distinct digest of a table from ``text_digests``
    with the smallest id and the number of its rows. Null ids count as copies,
    and ``first`` is null where a digest has no other."""
    return _apply(_counted(live))


def update_index(index: DataFrame, live: DataFrame, added: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index and its live rows (id, digest) after adding the rows of ``added``
    (id, digest) and removing all live rows whose id is in ``removed`` (id).

    A digest that loses a row is deleted, and inserted again if rows are left to
    it; the rows of all other digests are not counted again. Ids that are not live
    change nothing."""
    removed, added = removed.select("id").distinct(), added.select("id", "digest")
    left = live.join(removed, "id", "left_anti")
    touched = materialize(live.join(removed, "id", "left_semi").select("digest").distinct())
    deleted = touched.select("digest", F.lit(None).cast("long").alias("first"), F.lit(0).cast("long").alias("copies"), F.lit(_DELETED).alias("change"))
    again = _counted(left.join(touched, "digest", "left_semi").unionByName(added))
    return (_apply(index.withColumn("change", F.lit(_STORED)).unionByName(deleted).unionByName(again)),
            materialize(left.unionByName(added)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep, copies, kept, digest) for every row: the smallest id among the rows
    with an equal text, their number, whether this row is the one that stays, and
    the SHA-256 of the text with single spaces.

    Null texts are empty, and all empty texts are equal. A row without an id stays
    only if no equal row has one. Rows that repeat the smallest id all stay."""
    live = materialize(text_digests(docs, id_col, text_col))
    joined = live.join(build_index(live), "digest")
    return joined.select("id", F.col("first").alias("keep"), "copies", F.col("id").eqNullSafe(F.col("first")).alias("kept"), "digest")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    found = exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))

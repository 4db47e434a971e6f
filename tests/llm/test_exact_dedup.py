"""The index of live digests against a dictionary, and exact duplicates against grouping in Python."""

from __future__ import annotations

import hashlib
import random
import re

from shelfwatch.llm import exact_dedup
from tests.llm.odd_rows import TEXTS, documents, no_documents


def digest_of(text: str | None) -> bytes:
    return hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


def as_groups(index) -> dict[bytes, tuple]:
    return {bytes(row.digest): (row.first, row.copies) for row in index.select("digest", "first", "copies").toLocalIterator()}


def test_index_follows_insertions_and_deletions():
    pick, index, live = random.Random(3), exact_dedup.CuckooIndex(buckets=1), {}
    for n in range(40_000):
        digest = digest_of(str(pick.randrange(9_000)))
        if pick.random() < 0.4:
            assert index.delete(digest) == (live.pop(digest, None) is not None)
        else:
            index.insert(digest, n)
            first, copies = live.get(digest, (n, 0))
            live[digest] = (first, copies + 1)
    assert len(index) == len(live) > 1000
    rows = [row for batch in index.batches(rows=700) for row in batch.to_pylist()]
    assert {row["digest"]: (row["first"], row["copies"]) for row in rows} == live and len(rows) == len(live)


def test_duplicates_equal_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PART_DIGESTS", 50)
    pick = random.Random(4)
    texts = [pick.choice(["same text", "same \t text", f"text {pick.randrange(200)}", f" text\n{pick.randrange(200)}", None, " ", "same text"])
             for _ in range(1500)]
    groups: dict[bytes, list[int]] = {}
    for n, text in enumerate(texts):
        groups.setdefault(digest_of(text), []).append(n)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = exact_dedup.exact_duplicates(df).collect()
    assert {(row.id, row.keep, row.copies, row.kept, bytes(row.digest)) for row in found} == {
        (n, ids[0], len(ids), n == ids[0], digest) for digest, ids in groups.items() for n in ids}
    assert len(found) == len(texts)


def test_updates_equal_a_new_index(spark):
    old = spark.createDataFrame([(n, f"text {n % 40}") for n in range(300)] + [(None, "text 1")], "doc_id long, text string")
    new = spark.createDataFrame([(n, f"text {n % 70}") for n in range(300, 500)], "doc_id long, text string")
    gone = [n for n in range(500) if n < 45 or n % 40 == 7]
    live = exact_dedup.text_digests(old)
    index, rows = exact_dedup.update_index(
        exact_dedup.build_index(live), live, exact_dedup.text_digests(new), spark.createDataFrame([(n,) for n in gone], "id long"))
    kept = old.where(~old.doc_id.isin(gone) | old.doc_id.isNull()).union(new)
    assert as_groups(index) == as_groups(exact_dedup.build_index(exact_dedup.text_digests(kept)))
    assert digest_of("text 7") in as_groups(index) and rows.count() == kept.count()
    emptied, _ = exact_dedup.update_index(index, rows, exact_dedup.text_digests(new.limit(0)), rows.select("id"))
    assert as_groups(emptied) == {digest_of("text 1"): (None, 1)}


def test_odd_documents(spark):
    found = {row.id: row.keep for row in exact_dedup.exact_duplicates(documents(spark)).collect()}
    # A blank text of several characters is one space, which is not an empty text.
    assert found == {n: {2: 1, 6: 0}.get(n, n) for n in range(len(TEXTS))}
    assert exact_dedup.exact_duplicates(no_documents(spark)).count() == 0
    twice = documents(spark).select("doc_id", "text", "id").where("doc_id = 4")
    unnamed = spark.createDataFrame([(None, "one", 1), (None, "alone", 1), (None, "alone", 1)], twice.schema)
    rows = exact_dedup.exact_duplicates(twice.union(twice).union(unnamed)).collect()
    assert sorted((row.keep or 0, row.copies, row.kept) for row in rows) == [(0, 2, True)] * 2 + [(4, 3, False)] + [(4, 3, True)] * 2

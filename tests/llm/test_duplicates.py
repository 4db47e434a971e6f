"""SimHash and embedding groups against comparing everything with everything."""

from __future__ import annotations

import numpy as np
import xxhash

from shelfwatch.llm import embedding_dedup, simhash
from shelfwatch.llm.components import connected_components
from tests.llm.odd_rows import documents, no_documents


def smallest_reachable(ids: list[int], links) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {row.node: row.component for row in connected_components(df).collect()}
    assert found == smallest_reachable(sorted({x for pair in links for x in pair}), links)
    assert connected_components(df.limit(0)).count() == 0


def test_near_pairs_lose_none(spark):
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1 << 63, 60, dtype=np.uint64) * np.uint64(2)
    prints = set(base.tolist()) | {0, (1 << 64) - 1}
    for value in base.tolist():
        for bits in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << int(b) for b in pick.choice(64, bits, replace=False)))
    signed = sorted(int(np.uint64(p).astype(np.int64)) for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert len(found) == len(expected) > 100 and {tuple(row) for row in found} == expected


def test_fingerprints_by_their_definition():
    text = "A b c D e\tf\n a b c d"
    words = ["a", "b c", "d", "e", "f", "a", "b c", "d"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n: n + 3]).encode(), 42) for n in range(6)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3)
    assert int.from_bytes(simhash.fingerprint(text), "big") == expected
    assert int.from_bytes(simhash.fingerprint("Two words"), "big") == xxhash.xxh64_intdigest(b"two words", 42)


def test_odd_documents_are_grouped(spark):
    groups = {row.id: row.component for row in simhash.near_duplicate_groups(documents(spark)).collect()}
    assert groups == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 0, 7: 7, 8: 8, 9: 9}
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 32)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 8)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(40, 12))
    vectors = [(centres[n % 40] + pick.normal(scale=0.09, size=12)).tolist() for n in range(300)]
    rows = [(n, vector, n % 3) for n, vector in enumerate(vectors)]
    rows += [(300, vectors[0], 0), (301, vectors[0], 0), (302, vectors[0], None), (303, None, 0), (304, [0.0] * 12, 0),
             (305, [float("nan")] * 12, 0), (306, [None] * 12, 0), (307, [], 0), (308, [x * 2 for x in vectors[3]], 0)]
    sound = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and i not in range(303, 308)]
    links = [(a, b) for a, x, p in sound for b, y, q in sound if a < b and p == q and x @ y >= 0.98]
    low = smallest_reachable([row[0] for row in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row.id: (row.n_links, row.component) for row in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert len(links) > 100
    assert found == {i: (sum(i in pair for pair in links), low[i]) for i in low}
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0

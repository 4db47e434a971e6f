"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least c lie at most epsilon = sqrt(2 - 2c)
apart, and so do their projections on any directions. Vectors are sorted by
the cells of a grid of width epsilon on the leading principal directions and
cut into blocks, intervals of that sequence. Pairs of blocks whose bounds are
more than epsilon apart are skipped; the others are halved and compared again,
until a pair is far apart or small enough to compare all its vectors.

Equal vectors are compared once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.corpus import read_corpus
from shelfwatch.sources.store import materialize

MIN_COSINE = 0.98
#: Directions of the grid, and rows that they are fitted on (their choice affects speed alone).
GRID_DIRECTIONS, FIT_ROWS = 8, 5_000
#: Vectors of a block, and of an interval that is compared without halving it further.
BLOCK_ROWS, LEAF_ROWS = 1024, 128


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of equal width, shorter lists filled with zeros."""
    sizes = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _blocks(vectors: DataFrame, width: int, directions: np.ndarray, epsilon: float) -> DataFrame:
    """Vectors in grid order, cut into blocks with their bounds."""
    names = [f"c{n}" for n in range(len(directions))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("vector"), width))
                cells = np.floor(unit @ directions.T / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first"), batch.column("label"), batch.column("n"), *[pa.array(c) for c in cells.T],
                     pa.array([row.tobytes() for row in unit], pa.binary())], ["first", "label", "n", *names, "unit"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
            for a, b in zip(starts, starts[1:]):
                for at in range(a, b, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, b - at))
                    unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(-1, width)
                    along = unit @ directions.T
                    ids = part.column("first").to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[0]]), pa.array([int(labels[a])]), pa.array([along.min(0).tolist()]), pa.array([along.max(0).tolist()]),
                         pa.array([ids]), pa.array([part.column("n").to_pylist()]), pa.array([unit.tobytes()], pa.binary())],
                        ["block", "label", "low", "high", "ids", "copies", "units"])

    placed = vectors.mapInArrow(place, f"first long, label long, n long, {', '.join(f'{c} int' for c in names)}, unit binary")
    in_order = placed.repartitionByRange("label", *names, "first").sortWithinPartitions("label", *names, "first")
    return in_order.select("first", "label", "n", "unit").mapInArrow(
        cut, "block long, label long, low array<double>, high array<double>, ids array<long>, copies array<long>, units binary")


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks of one label whose bounds are at most epsilon apart in
    every direction, each pair once. Blocks meet by cells of the first one."""
    bounds = blocks.select("block", "label", "low", "high")
    first = lambda side: F.floor(F.col(side)[0] / epsilon)
    one = bounds.select(*[F.col(c).alias(f"{c}_a") for c in bounds.columns], F.explode(F.sequence(first("low"), first("high"))).alias("cell_a"))
    two = bounds.select(*[F.col(c).alias(f"{c}_b") for c in bounds.columns], F.explode(F.sequence(first("low") - 1, first("high") + 1)).alias("cell_b"))
    slack = epsilon + 1e-9
    close = F.forall(F.arrays_zip("low_a", "high_a", "low_b", "high_b"),
                     lambda x: (x["low_a"] <= x["high_b"] + slack) & (x["low_b"] <= x["high_a"] + slack))
    met = one.join(two, (F.col("label_a") == F.col("label_b")) & (F.col("cell_a") == F.col("cell_b")) & (F.col("block_a") <= F.col("block_b")))
    return met.where(close).select("block_a", "block_b").distinct()


def join_intervals(a: np.ndarray, b: np.ndarray, directions: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where two runs of vectors have links: offsets in each and a matrix of
    which vectors are linked. Runs are halved; distant halves are skipped."""
    slack = np.sqrt(2 - 2 * min_cosine) + 1e-9
    along = a @ directions.T, b @ directions.T
    rest = [(0, len(a), 0, len(b))]
    while rest:
        i, j, k, m = rest.pop()
        x, y = along[0][i:j], along[1][k:m]
        gap = np.maximum(np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)), 0)
        if gap @ gap > slack * slack:
            continue
        if max(j - i, m - k) <= LEAF_ROWS:
            linked = a[i:j] @ b[k:m].T >= min_cosine
            if linked.any():
                yield i, k, linked
        elif j - i >= m - k:
            rest += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            rest += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]


def _compare(width: int, directions: np.ndarray, min_cosine: float):
    """Links of block pairs, summed up: for each vector with links the number
    of linked vectors, and one link that keeps the pair's components together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids_a, n_a, u_a), (ids_b, n_b, u_b) = (
                    (np.array(batch.column(f"ids_{s}")[row].as_py()), np.array(batch.column(f"copies_{s}")[row].as_py()),
                     np.frombuffer(batch.column(f"units_{s}")[row].as_py(), np.float64).reshape(-1, width)) for s in "ab")
                same = ids_a[0] == ids_b[0]
                count_a, count_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
                found = []
                for i, k, linked in join_intervals(u_a, u_b, directions, min_cosine):
                    if same:
                        linked &= (np.arange(i, i + linked.shape[0])[:, None] != np.arange(k, k + linked.shape[1])[None, :])
                    count_a[i: i + linked.shape[0]] += linked @ n_b[k: k + linked.shape[1]]
                    count_b[k: k + linked.shape[1]] += n_a[i: i + linked.shape[0]] @ linked
                    found.append((i, k, linked))
                # Spread the smallest id along the links until nothing changes.
                low_a = ids_a.copy()
                low_b = low_a if same else ids_b.copy()
                changed = bool(found)
                while changed:
                    before = low_a.sum() + low_b.sum()
                    for i, k, linked in found:
                        x, y = low_a[i: i + linked.shape[0]], low_b[k: k + linked.shape[1]]
                        np.minimum(x, np.where(linked, y[None, :], np.iinfo(np.int64).max).min(1), out=x)
                        np.minimum(y, np.where(linked, x[:, None], np.iinfo(np.int64).max).min(0), out=y)
                    changed = low_a.sum() + low_b.sum() != before
                for ids, low, n in [(ids_a, low_a, count_a)] + [(ids_b, low_b, count_b)] * (not same):
                    at = n > 0
                    if at.any():
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(low[at]), pa.array(n[at])], ["a", "b", "n"])

    return run


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, n_links, component) for every row: how many other vectors of its
    label have a cosine of at least ``min_cosine`` with it, and the smallest id
    that it reaches by such links.

    Null or zero vectors, vectors with null or non-finite components and rows
    without a label have no links. Vectors shorter than others count as filled
    with zeros. Rows with a null id are left out."""
    rows = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("vector"),
                     df[label_col].cast("long").alias("label")).where("id is not null")
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = rows.where(fit & F.col("label").isNotNull())
    groups = materialize(sound.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    width = groups.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = groups.orderBy(F.xxhash64("first")).limit(FIT_ROWS).select("vector").toArrow().combine_chunks()
    unit = _unit(_matrix(sample["vector"].combine_chunks(), width)) if sample.num_rows else np.zeros((1, width))
    directions = np.linalg.svd(unit - unit.mean(0), full_matrices=False)[2][:GRID_DIRECTIONS]
    epsilon = float(np.sqrt(2 - 2 * min_cosine))

    blocks = materialize(_blocks(groups, width, directions, epsilon))
    side = lambda s: blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "copies", "units")])
    pairs = _near_blocks(blocks, epsilon).join(side("a"), "block_a").join(side("b"), "block_b")
    links = materialize(pairs.mapInArrow(_compare(width, directions, min_cosine), "a long, b long, n long"))

    reached = connected_components(links)
    counts = links.groupBy("a").agg(F.sum("n").alias("others"))
    of_group = (groups.join(counts, groups["first"] == counts["a"], "left").join(reached, groups["first"] == reached["node"], "left")
                .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                        F.coalesce("component", "first").alias("component")))
    return rows.join(of_group, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links and group of near duplicates; one vector of each group is kept."""
    found = near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))

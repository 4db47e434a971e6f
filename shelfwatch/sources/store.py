"""Stored tables on shared storage: append by run, read back by source.

A stored table is a folder of Parquet files partitioned by ``source_name``,
plus one sub-folder per job run. A run writes each of its outputs into its own
run folder with overwrite semantics, and only then writes its commit marker.
Readers see the base rows plus committed runs. Re-running a stopped run
recomputes the same rows and overwrites its own folder, so a run that stops
at any point and is started again leaves the tables exactly as one
uninterrupted run would (no row lost, none written twice).

Work folders come from ``spark.checkpoint.dir``, the shared folder a cluster
names for checkpoints. Only a local-mode session without that setting gets a
fresh folder of its own, as tests do.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.sources.tables import SCHEMAS, WRITTEN_SCHEMAS, Tables

#: The size of a merged data file, and how many of them a folder holds that is not merged again.
FILE_BYTES, FULL_FILES = 128 << 20, 8


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set it on clusters)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shelfwatch-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Compute a DataFrame once, as a Parquet table in the shared work folder,
    and read it back: for results that several branches of a plan read
    (Spark would otherwise compute them once per branch). One job writes it;
    the lineage of what is read back starts at those files, so a lost
    executor never recomputes the upstream work."""
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def write_rejects(rows: DataFrame, stage: str, id_col: str) -> DataFrame:
    """Write rejected rows as a table of their own: (stage, row_id, product_id, reason)."""
    return materialize(rows.select(F.lit(stage).alias("stage"), F.col(id_col).alias("row_id"), "product_id", "reason"), f"rejects/{stage}")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``materialize`` for results that nobody reads after the
    block: their tables are removed at its end."""
    root = new_run_folder(spark, "scratch")

    def keep(df: DataFrame) -> DataFrame:
        folder = os.path.join(root, uuid.uuid4().hex)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield keep
    finally:
        path, fs = hadoop_path(spark, root)
        fs.delete(path, True)


def hadoop_path(spark: SparkSession, *names: str):
    """A path of any file system that Spark reads, and that file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*names))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "shelfwatch", purpose, uuid.uuid4().hex)


def append_rows(df: DataFrame, table_dir: str, partition_by: str = "source_name") -> None:
    """Append rows to a stored table folder, partitioned by source."""
    df.write.mode("append").partitionBy(partition_by).parquet(table_dir)


def read_rows(spark: SparkSession, table_dir: str, schema: T.StructType, source: str | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Read a stored table folder back; the source filter prunes partitions."""
    df = spark.read.schema(schema).parquet(table_dir)
    if source is not None:
        df = df.where(F.col("source_name") == source)
    return df.select(*columns) if columns else df


class RunStore:
    """Stored tables as base tables plus committed job-run folders.

    ``base_dir`` holds the tables as they were (``<name>.parquet``);
    ``root`` receives run outputs: ``<root>/<table>/run=<id>/`` and
    ``<root>/_committed/<id>``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root

    def children(self, *names: str) -> list[str]:
        """Names in a folder of the store, in order; none where there is no folder."""
        path, fs = hadoop_path(self.spark, self.root, *names)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def mark(self, *names: str) -> None:
        """Create an empty file, which tells later readers that something is complete."""
        path, fs = hadoop_path(self.spark, self.root, *names)
        fs.create(path, True).close()

    def run_dir(self, table: str, run_id: str) -> str:
        return os.path.join(self.root, table, f"run={run_id}")

    def committed_runs(self, table: str, exclude_run: str | None = None) -> list[str]:
        """Committed runs that wrote to a table, but ``exclude_run``."""
        written = set(self.children(table))
        return [run for run in self.children("_committed") if run != exclude_run and f"run={run}" in written]

    def segments(self, table: str) -> list[dict]:
        """The folders that runs of a table were merged into: name, runs and bytes of each."""
        lists = self.children("_merged", table)
        if not lists:
            return []
        path, fs = hadoop_path(self.spark, self.root, "_merged", table, max(lists))
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _parts(self, name: str, schema: T.StructType, segments: list[dict], runs: list[str]) -> list[DataFrame]:
        """Rows of merged folders and of single runs, with their run."""
        schema = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        parts = []
        if segments:
            parts.append(self.spark.read.schema(schema).parquet(*[os.path.join(self.root, "_segments", name, one["name"]) for one in segments]))
        if runs:
            parts.append(self.spark.read.schema(schema).option("basePath", os.path.join(self.root, name)).parquet(
                *[self.run_dir(name, run) for run in runs]))
        return parts

    def table(self, name: str, exclude_run: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The stored table: base rows plus every committed run but ``exclude_run``."""
        schema = schema or SCHEMAS[name]
        segments = self.segments(name)
        merged = {run for segment in segments for run in segment["runs"]}
        runs = [run for run in self.committed_runs(name, exclude_run) if run not in merged]
        table = self.spark.read.schema(schema).parquet(os.path.join(self.base_dir, f"{name}.parquet"))
        for part in self._parts(name, schema, segments, runs):
            table = table.unionByName((part.where(F.col("run") != exclude_run) if exclude_run in merged else part).drop("run"))
        return table

    def data_files(self, *names: str) -> tuple[int, int]:
        """How many data files a folder of the store holds, and their bytes."""
        path, fs = hadoop_path(self.spark, self.root, *names)
        files = [status for status in fs.listStatus(path) if status.getPath().getName().startswith("part-")]
        return len(files), sum(status.getLen() for status in files)

    def merge_runs(self, name: str, file_bytes: int = FILE_BYTES) -> tuple[int, int]:
        """Merge the files that single runs left into files of about ``file_bytes``;
        how many files runs and merged folders held before and after.

        Merged folders that hold several full files are left alone, so a row is
        rewritten a few times at most, however many runs follow. The new list of
        folders appears by one rename. Readers that began before it find the runs
        where they were: nothing is removed here, and ``replaced_folders`` names
        what nobody needs any more."""
        segments = self.segments(name)
        merged = {run for segment in segments for run in segment["runs"]}
        runs = [run for run in self.committed_runs(name) if run not in merged]
        sizes = {run: self.data_files(name, f"run={run}") for run in runs}
        held = {segment["name"]: self.data_files("_segments", name, segment["name"]) for segment in segments}
        before = sum(count for count, _ in [*sizes.values(), *held.values()])
        small = [segment for segment in segments if held[segment["name"]][1] < FULL_FILES * file_bytes]
        files = sum([count for count, _ in sizes.values()] + [held[segment["name"]][0] for segment in small])
        size = sum([size for _, size in sizes.values()] + [held[segment["name"]][1] for segment in small])
        wanted = max(1, -(-size // file_bytes))
        if not runs or files <= wanted:
            return before, before
        folder = uuid.uuid4().hex
        rows = reduce(DataFrame.unionByName, self._parts(name, WRITTEN_SCHEMAS[name], small, runs))
        rows.coalesce(wanted).write.parquet(os.path.join(self.root, "_segments", name, folder))
        kept = [segment for segment in segments if segment not in small]
        kept.append({"name": folder, "runs": sorted({*runs, *(run for segment in small for run in segment["runs"])})})
        listed = bytearray(json.dumps(kept).encode())
        draft, fs = hadoop_path(self.spark, self.root, "_segments", name, f"{folder}.json")
        stream = fs.create(draft, True)
        stream.write(listed)
        stream.close()
        lists = self.children("_merged", name)
        target, _ = hadoop_path(self.spark, self.root, "_merged", name, f"{int(max(lists, default='0')) + 1:012d}")
        fs.mkdirs(target.getParent())
        if not fs.rename(draft, target):
            raise RuntimeError(f"another merge of {name} finished first")
        return before, sum(self.data_files("_segments", name, segment["name"])[0] for segment in kept)

    def replaced_folders(self, name: str) -> list[str]:
        """Folders of a table that hold nothing of its present state: merged runs,
        merged folders that were merged again, and those of merges that stopped.
        They can go once no reader and no merge from before is at work."""
        segments = self.segments(name)
        merged = {f"run={run}" for segment in segments for run in segment["runs"]}
        used = {segment["name"] for segment in segments}
        return [os.path.join(self.root, name, child) for child in self.children(name) if child in merged] + [
            os.path.join(self.root, "_segments", name, child) for child in self.children("_segments", name) if child not in used]

    def write(self, table: str, df: DataFrame, run_id: str, schema: T.StructType | None = None) -> str:
        """Write one run's rows for a table, replacing what an earlier attempt wrote."""
        if any(run_id in segment["runs"] for segment in self.segments(table)):
            raise ValueError(f"run {run_id} is merged with others and can't be written again")
        folder = self.run_dir(table, run_id)
        schema = schema or SCHEMAS[table]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("overwrite").parquet(folder)
        return folder

    def write_extra(self, name: str, df: DataFrame, run_id: str) -> str:
        """Write a run output that is not a stored table (rejects, summaries, plans)."""
        folder = self.run_dir(name, run_id)
        df.write.mode("overwrite").parquet(folder)
        return folder

    def commit(self, run_id: str) -> None:
        """Mark a run complete: its folders become part of the stored tables."""
        marker = os.path.join(self.root, "_committed", run_id)
        self.spark.createDataFrame([(run_id,)], "run string").write.mode("overwrite").text(marker)

    def is_committed(self, run_id: str) -> bool:
        return run_id in self.children("_committed")

    def read_run(self, name: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.run_dir(name, run_id))


def appended(spark: SparkSession, data_dir: str, table: str, rows: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Append rows to a stored table, as one committed run in a fresh folder; the
    rows as stored. ``rejects`` are written beside them."""
    store = RunStore(spark, data_dir, new_run_folder(spark, f"append_{table}"))
    store.write(table, rows, "run-1", WRITTEN_SCHEMAS[table])
    if rejects is not None:
        store.write_extra("rejects", rejects, "run-1")
    store.commit("run-1")
    return store.read_run(table, "run-1")


class VersionedTables(Tables):
    """Stored tables that are rewritten together.

    A version is a folder ``<root>/versions/<n>`` with all rewritten tables.
    It counts once ``<root>/current/<n>`` exists, which appears by one rename
    after everything is written. Until then readers see the version before, or
    the tables in ``base_dir``; tables that no version holds are read there too.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        super().__init__(spark, base_dir)
        self.root = root

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        path, fs = self._path("current")
        return max([0, *(int(s.getPath().getName()) for s in fs.listStatus(path))]) if fs.exists(path) else 0

    def __getattr__(self, name: str) -> DataFrame:
        if name in WRITTEN_SCHEMAS and (version := self.version()):
            path, fs = self._path("versions", str(version), f"{name}.parquet")
            if fs.exists(path):
                return self.spark.read.schema(WRITTEN_SCHEMAS[name]).parquet(path.toString())
        return super().__getattr__(name)

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write the next version of the given tables, then switch to it.
        Tables that the current version holds and that are not given are carried over."""
        version = self.version()
        for name in WRITTEN_SCHEMAS:
            if name not in tables and version and self._path("versions", str(version), f"{name}.parquet")[1].exists(
                    self._path("versions", str(version), f"{name}.parquet")[0]):
                tables = tables | {name: getattr(self, name)}
        for name, df in tables.items():
            fields = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in WRITTEN_SCHEMAS[name].fields]
            df.select(*fields).write.mode("overwrite").parquet(os.path.join(self.root, "versions", str(version + 1), f"{name}.parquet"))
        ready, fs = self._path("versions", str(version + 1), "ready")
        fs.create(ready, True).close()
        fs.mkdirs(self._path("current")[0])
        if not fs.rename(ready, self._path("current", str(version + 1))[0]):
            raise RuntimeError(f"version {version + 1} exists already")

    def remove(self, removed: DataFrame, id_columns: dict[str, str]) -> None:
        """Rewrite tables without the rows (table_name, row_id) of ``removed``."""
        self.replace({name: getattr(self, name).join(
            removed.where(F.col("table_name") == name).select(F.col("row_id").alias(id_col)), id_col, "left_anti")
            for name, id_col in id_columns.items()})


def raw_table_store(spark: SparkSession, data_dir: str, source: str = "mocha_beauty") -> DataFrame:
    """Append the stored listings to a table partitioned by source, then read
    one source back with chosen columns (the payload url in place of the payload)."""
    folder = os.path.join(new_run_folder(spark, "raw_table_store"), "listings")
    listings = spark.read.schema(SCHEMAS["listings"]).parquet(os.path.join(data_dir, "listings.parquet"))
    append_rows(listings, folder)
    back = read_rows(spark, folder, SCHEMAS["listings"], source=source)
    url = F.try_variant_get(F.try_parse_json("data"), "$.url", "string")
    return back.select("listing_id", "session_id", "product_id", "created_at", url.alias("url"))

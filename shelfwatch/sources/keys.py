"""What the stored snapshots hold, as a table of keys that new observations are compared with.

A snapshot is stored once per (product_id, price, bought), over its whole history.
Reading these from the payloads would parse and shuffle the history in every run.
The key table holds them ready: parsed once for the base table, then added by each
run that stores snapshots. It is bucketed by the whole key, so a join shuffles only
the new observations, and a popular product's keys lie in many buckets.

Keys are partitioned by run. A run that is repeated replaces its own, and the keys
of a run count once the run is committed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.store import RunStore
from shelfwatch.sources.tables import WRITTEN_SCHEMAS

KEY = ["product_id", "price", "bought"]
_BASE = "base"


class SnapshotKeys:
    """The key table of a run store, in the store's own folder.

    ``base_keys`` are the keys of the store's base table. They are computed
    only when the table is new."""

    def __init__(self, store: RunStore, base_keys: DataFrame):
        self.store, self.spark, self.base_keys = store, store.spark, base_keys
        # Files of different numbers of buckets can't be joined, so the number stays as it was at first.
        made = [name for name in store.children("snapshot_keys") if name.startswith("buckets=")]
        self.buckets = int(made[0].split("=")[1]) if made else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = os.path.join(store.root, "snapshot_keys", f"buckets={self.buckets}")
        self.name = f"snapshot_keys_{hashlib.md5(path.encode()).hexdigest()}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (product_id STRING, price DECIMAL(18,2), bought INT, run STRING) USING parquet "
            f"PARTITIONED BY (run) CLUSTERED BY ({', '.join(KEY)}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        if made:
            self.spark.catalog.recoverPartitions(self.name)

    def add(self, run_id: str, snapshots: DataFrame) -> None:
        """Write the keys of one run's snapshots in place of those of an earlier
        attempt. Keys with a NULL match nothing and are left out."""
        keys = snapshots.select(*KEY).where("price IS NOT NULL AND bought IS NOT NULL").distinct().repartition(self.buckets, *KEY)
        keys.createOrReplaceTempView(f"{self.name}_new")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (run = '{run_id}') SELECT * FROM {self.name}_new")
        self.spark.catalog.dropTempView(f"{self.name}_new")
        self.store.mark("snapshot_keys", "complete", run_id)

    def read(self, exclude_run: str | None = None) -> DataFrame:
        """The keys of the base table and of every committed run but ``exclude_run``."""
        complete = set(self.store.children("snapshot_keys", "complete"))
        runs = self.store.committed_runs("product_snapshots", exclude_run)
        if _BASE not in complete:
            self.add(_BASE, self.base_keys)
        for run in runs:
            if run not in complete:
                stored = self.spark.read.schema(WRITTEN_SCHEMAS["product_snapshots"]).parquet(self.store.run_dir("product_snapshots", run))
                self.add(run, stored)
        return self.spark.table(self.name).where(F.col("run").isin(_BASE, *runs)).select(*KEY)

"""Stored tables: the warehouse folder the batch jobs publish into.

Every table is written with ``mode("overwrite")`` as Parquet, so a rerun replaces
it and never appends. A small marker table is written after a table is complete;
a restarted pipeline skips the steps whose marker matches the current input and
recomputes the rest, so a stop in the middle of a write never leaves a half
table behind as finished.

The warehouse lives in shared storage: by default under the folder the cluster
names in ``spark.checkpoint.dir`` (read from the session), or wherever
``spark.orderlife.warehouse`` points.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.orderlife.warehouse"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and published data, from the session settings."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return f"{root.rstrip('/')}/orderlife"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the configured shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
        sc.setCheckpointDir(configured)


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Warehouse for the tables derived from one input folder, under the shared root."""
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/warehouse-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name``, replacing any previous copy, and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_bucketed(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Store ``df`` as table ``name`` in files dealt by ``keys``, so that joins, groups and windows on all of them need no shuffle.

        The session's catalog knows the files' layout; read by its path, the table is an ordinary one.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"orderlife_{name}_{hashlib.sha1(self.path(name).encode()).hexdigest()[:12]}"
        dealt = df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
        dealt.option("path", self.path(name)).saveAsTable(table)
        return self.spark.table(table)

    def new_release(self, group: str) -> Warehouse:
        """An empty folder for the next release of a group of tables; readers don't see it before ``publish``."""
        return Warehouse(self.spark, self.path(f"{group}/{uuid.uuid4().hex}"))

    def publish(self, group: str, release: Warehouse) -> None:
        """Make ``release`` the one that readers of ``group`` get, all its tables at once.

        One row is added to a small table, which happens entirely or not at all. Earlier releases stay for those who read them.
        """
        row = (time.time_ns(), release.root.rsplit("/", 1)[1])
        pointer = self.spark.createDataFrame([row], "published long, folder string").coalesce(1)
        pointer.write.mode("append").parquet(self.path(f"{group}/_published"))

    def released(self, group: str) -> Warehouse:
        """The last published release of a group of tables."""
        last = self.read(f"{group}/_published").orderBy("published", ascending=False).first()
        return Warehouse(self.spark, self.path(f"{group}/{last['folder']}"))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    # Step markers make a rerun after a stop resume where it stopped.
    def mark_done(self, step: str, fingerprint: str) -> None:
        marker = self.spark.createDataFrame([(step, fingerprint)], "step string, fingerprint string")
        marker.coalesce(1).write.mode("overwrite").parquet(self.path(f"_steps/{step}"))

    def is_done(self, step: str, fingerprint: str) -> bool:
        if not self.exists(f"_steps/{step}"):
            return False
        rows = self.read(f"_steps/{step}").where(f"fingerprint = '{fingerprint}'").limit(1).collect()
        return bool(rows)

    def clear_mark(self, step: str) -> None:
        marker = self.spark.createDataFrame([], "step string, fingerprint string")
        marker.coalesce(1).write.mode("overwrite").parquet(self.path(f"_steps/{step}"))

"""Versioned Parquet tables with an append-only commit log.

Layout under the store root (any Hadoop-compatible folder shared by the
cluster, by default inside the session's ``spark.checkpoint.dir``)::

    <root>/<table>/<attempt>/        data of one written version
    <root>/<table>/<attempt>/<part>/ or the parts of a version that holds a
                                     job's several outputs, published together
    <root>/<table>/_commits/         JSON commit records, one file per publish

A version is readable as soon as it is written, but only a commit record
makes it the table's current version. Readers take the newest commit, so a
job stopped before publishing leaves the previous version in force, and a
rerun with the same input fingerprint finds its committed result and writes
nothing new. Commit records are written by a single writer per table.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STORE_FOLDER = "verdant-store"


class StoreNotConfigured(RuntimeError):
    """No shared folder is configured for the session."""


def session_store_root(spark: SparkSession) -> str:
    """The store folder inside the cluster's shared checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``). A
    local-mode session without one gets a fresh temporary folder, which is
    then also its checkpoint folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise StoreNotConfigured("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-run-"))
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{STORE_FOLDER}"


_SESSION_STORES: dict[str, TableStore] = {}


@dataclass(frozen=True)
class Commit:
    table: str
    version: int
    path: str
    fingerprint: str
    committed_at: str


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, list[Commit]] = {}

    @classmethod
    def for_session(cls, spark: SparkSession) -> TableStore:
        """The store in the session's shared folder (one instance per folder)."""
        root = session_store_root(spark)
        store = _SESSION_STORES.get(root)
        if store is None or store.spark is not spark:
            store = _SESSION_STORES[root] = cls(spark, root)
        return store

    def _commits_path(self, table: str) -> str:
        return f"{self.root}/{table}/_commits"

    def commits(self, table: str) -> list[Commit]:
        """All commit records of a table, oldest first (a handful of tiny rows).

        Records this store wrote or read are remembered, so repeated lookups by
        the single writer of a table do not re-read the log."""
        if table in self._known:
            return list(self._known[table])
        try:
            log = self.spark.read.schema(
                "table string, version long, path string, fingerprint string, committed_at string"
            ).json(self._commits_path(table))
            rows = log.orderBy("version").collect()
        except AnalysisException:
            return []
        known = [Commit(**r.asDict()) for r in rows]
        if known:
            self._known[table] = known
        return list(known)

    def current(self, table: str) -> Commit | None:
        commits = self.commits(table)
        return commits[-1] if commits else None

    def find(self, table: str, fingerprint: str) -> Commit | None:
        """The newest commit of `table` made from inputs with this fingerprint."""
        current = self.current(table)
        return current if current is not None and current.fingerprint == fingerprint else None

    def new_version(self, table: str) -> str:
        """A fresh folder for one version of a table (not yet written or published)."""
        return f"{self.root}/{table}/attempt-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
    ) -> str:
        """Write a new, not yet published, version of a table; returns its folder.

        With ``partition_by`` each partition value's rows meet in one task, unless they
        are many: Spark then splits them over several balanced tasks. So each task
        writes few files, and the rows are computed only once. Within a file they are
        ordered by ``cluster_by``."""
        return self.write_to(df, self.new_version(table), partition_by, cluster_by)

    def write_part(
        self,
        df: DataFrame,
        version: str,
        part: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> str:
        """Write one of several tables that make up a version (a job's outputs,
        published together by one commit record); returns its folder."""
        return self.write_to(df, f"{version}/{part}", partition_by, cluster_by)

    @staticmethod
    def write_to(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> str:
        writer = df.write.mode("errorifexists")
        if partition_by:
            balanced = df.hint("rebalance", *[F.col(c) for c in partition_by]).sortWithinPartitions(*partition_by, *cluster_by)
            writer = balanced.write.mode("errorifexists").partitionBy(*partition_by)
            # A partitioned table without rows has no file to read its columns from.
            spark = df.sparkSession
            spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.text(f"{path}.schema")
        writer.parquet(path)
        return path

    def publish(self, table: str, path: str, fingerprint: str) -> Commit:
        previous = self.current(table)
        commit = Commit(
            table=table,
            version=0 if previous is None else previous.version + 1,
            path=path,
            fingerprint=fingerprint,
            committed_at=datetime.now(timezone.utc).isoformat(),
        )
        record = self.spark.createDataFrame([commit.__dict__])
        record.coalesce(1).write.mode("append").json(self._commits_path(table))
        self._known[table] = [*self._known.get(table, []), commit]
        return commit

    def read_path(self, path: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            schema = StructType.fromJson(json.loads(self.spark.read.text(f"{path}.schema").first()[0]))
            return self.spark.createDataFrame([], schema)

    def read(self, table: str, part: str | None = None) -> DataFrame:
        """The current version of a table, or one part of a multi-table version."""
        current = self.current(table)
        if current is None:
            raise LookupError(f"table {table} has no published version in {self.root}")
        return self.read_path(current.path if part is None else f"{current.path}/{part}")


def input_fingerprint(spark: SparkSession, paths: Iterable[str], params: dict) -> str:
    """Fingerprint of input files (path, size, modification time) and parameters.

    Only file metadata is listed; file contents are not read.
    """
    paths = list(paths)
    meta = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    row = meta.agg(
        F.count(F.lit(1)).alias("files"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    text = json.dumps({"paths": paths, "files": row["files"], "h": row["h"], **params}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:24]

"""Where jobs keep what they write, and how they replace it safely.

On a cluster every executor must see the same folder, so all stored output
lives under the shared folder the session names in ``spark.checkpoint.dir``.
When a session has none, a cluster uses the shared warehouse folder; on a
single machine (a laptop or a test) a fresh local folder is made and registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works
too.

Everything that a later run replaces is kept as a :class:`VersionedTable`: new
data goes to a folder of its own, and becomes current once a commit record is
appended to the table's log.  A job stopped at any point leaves the old version
or the new one, never a part.  Nothing is overwritten, so readers of the last
version can finish.

Large tables are cut into buckets by key.  An upsert then rewrites only the
buckets its keys fall in; the commit record lists the folder of each bucket.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def key_range(key: str, size: int = 5_000_000) -> Column:
    """Buckets of ``size`` neighbouring whole-number ids.

    Ids are mostly given in ascending order, so the rows of one load share few buckets.
    """
    return F.expr(f"`{key}` DIV {size}")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir`` of the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir")  # shared, unlike any machine's own folders
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = tempfile.mkdtemp(prefix="cartwheel-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"


def fixed_folder(spark: SparkSession, label: str, data_dir: str) -> str:
    """The same folder under the storage root for every run of a job over ``data_dir``."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/cartwheel/{label}/{source}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path``; returns it as stored."""
    return VersionedTable(df.sparkSession, path).commit(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    stored = VersionedTable(spark, path).current()
    if stored is None:
        raise FileNotFoundError(f"nothing is stored at {path}")
    return stored


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """:func:`replace_table`, then point the catalog's table ``name`` to the new version.

    Pointing an existing table elsewhere is one step in the catalog.  Only when the columns
    changed is the name dropped and made again; the data stays stored either way.
    """
    spark = df.sparkSession
    folder = VersionedTable(spark, path).switch(lambda new: df.write.parquet(new))
    if spark.catalog.tableExists(name) and spark.read.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.read.table(name)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` on whichever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class VersionedTable:
    """A table stored as versions, with an append-only log of commits.

    ``root/_commits`` holds one JSON record per version: its number, the folder
    of its data and a free-form ``marker`` (for example the loads applied so far).
    A table with a ``bucket`` column expression lists a folder per bucket, and
    :meth:`upsert` writes only buckets that change.  Rows must keep their bucket for life, so it has to
    follow from the key.  One writer at a time.

    Data that this object wrote is deleted once neither of the two latest
    versions uses it.  Folders of earlier runs are never deleted here;
    :meth:`unused_folders` names those that can go.
    """

    COMMIT = "version bigint, marker string, folder string, buckets map<string,string>"

    def __init__(self, spark: SparkSession, root: str, bucket: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self.bucket = None if bucket is None else F.coalesce(bucket.cast("string"), F.lit("none"))
        self._written: set[str] = set()

    def commits(self, latest: int) -> list[dict]:
        """The newest commit records, latest first."""
        if not _exists(self.spark, self.log_path):
            return []
        log = self.spark.read.schema(self.COMMIT).json(self.log_path)
        return [row.asDict() for row in log.orderBy(F.col("version").desc()).limit(latest).collect()]

    def last_commit(self) -> dict | None:
        """The newest commit record, or None when nothing was committed yet."""
        return next(iter(self.commits(1)), None)

    def current(self, buckets: Iterable[str] | None = None) -> DataFrame | None:
        """The current version, or of it the given ``buckets``; None where nothing is stored."""
        return self._read(self.last_commit(), buckets)

    def _read(self, commit: dict | None, buckets: Iterable[str] | None = None) -> DataFrame | None:
        if commit is None:
            return None
        if commit["buckets"] is None:
            return self.spark.read.parquet(f"{self.root}/{commit['folder']}")
        stored = commit["buckets"]
        wanted = stored if buckets is None else [b for b in buckets if b in stored]
        paths = [f"{self.root}/{stored[b]}/{BUCKET}={b}" for b in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def location(self) -> str | None:
        """The folder of the current version, for readers that know only files (tables without buckets)."""
        last = self.last_commit()
        return last and f"{self.root}/{last['folder']}"

    def switch(self, write: Callable[[str], None], marker: str | None = None) -> str:
        """Let ``write`` fill a new folder, make it the current version and return its path."""
        last = self.last_commit()
        folder = self._fill(last, write)
        self._record(last, marker, folder, None)
        return f"{self.root}/{folder}"

    def commit(self, df: DataFrame, marker: str | None = None) -> DataFrame:
        """Store ``df`` as the next version and return it as stored."""
        if self.bucket is not None:
            return self._commit_buckets(self.last_commit(), df, {}, marker)
        return self.spark.read.parquet(self.switch(lambda path: df.write.parquet(path), marker))

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], marker: str | None = None
    ) -> DataFrame:
        """Store ``merge(stored rows, updates)``, reading and writing only the buckets of ``updates``.

        Without buckets the whole table is merged and written.
        """
        last = self.last_commit()
        if self.bucket is None:
            return self.commit(merge(self._read(last), updates), marker)
        updates = updates.persist()
        try:
            touched = [row[0] for row in updates.select(self.bucket).distinct().collect()]
            kept = {b: folder for b, folder in ((last and last["buckets"]) or {}).items() if b not in touched}
            return self._commit_buckets(last, merge(self._read(last, touched), updates), kept, marker)
        finally:
            updates.unpersist()

    def _commit_buckets(self, last: dict | None, df: DataFrame, kept: dict[str, str], marker: str | None) -> DataFrame:
        dealt = df.withColumn(BUCKET, self.bucket)
        stored_schema = dealt.schema  # states that buckets are text, which folder names don't

        def write(path: str) -> None:
            # rebalancing gives a bucket few files, and splits one that is too large for a task
            dealt.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)

        folder = self._fill(last, write)
        written = self.spark.read.schema(stored_schema).parquet(f"{self.root}/{folder}")
        changed = [row[0] for row in written.select(BUCKET).distinct().collect()]
        if not changed and not kept:  # an empty table has no bucket folders, only a schema
            return self.spark.read.parquet(self.switch(lambda path: df.limit(0).write.parquet(path), marker))
        return self._read(self._record(last, marker, folder, kept | dict.fromkeys(changed, folder)))

    def _fill(self, last: dict | None, write: Callable[[str], None]) -> str:
        folder = f"v{last['version'] + 1 if last else 1:06d}-{uuid.uuid4().hex[:8]}"
        self._written.add(folder)
        write(f"{self.root}/{folder}")
        return folder

    def _record(self, last: dict | None, marker: str | None, folder: str, buckets: dict[str, str] | None) -> dict:
        commit = {"version": last["version"] + 1 if last else 1, "marker": marker, "folder": folder, "buckets": buckets}
        record = self.spark.createDataFrame([tuple(commit.values())], self.COMMIT)
        record.coalesce(1).write.mode("append").json(self.log_path)
        in_use = self._folders(commit) | (self._folders(last) if last else set())
        for old in self._written - in_use:
            remove_folder(self.spark, f"{self.root}/{old}")
        self._written &= in_use
        return commit

    @staticmethod
    def _folders(commit: dict) -> set[str]:
        return set(commit["buckets"].values()) if commit["buckets"] is not None else {commit["folder"]}

    def unused_folders(self) -> list[str]:
        """Folders of older versions and of stopped runs that neither of the two latest versions uses."""
        in_use = set().union(*map(self._folders, self.commits(2)))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        names = [entry.getPath().getName() for entry in files]
        return [f"{self.root}/{name}" for name in sorted(names) if name.startswith("v") and name not in in_use]

"""Reading the input tables and keeping the job's own tables.

``read_table`` loads one of the Parquet tables of a data folder.

``TableStore`` holds the tables a daily load writes, under one root URI (any
Hadoop file system: HDFS, object stores, local). Its rules make re-runs safe:

* A day's partition (staging, change log, report) is written straight to its
  ``date=<d>`` directory in overwrite mode, so a re-run replaces it and never
  appends; readers see partitions through partition discovery.
* State is versioned: each load publishes ``<table>/version=<load date>``. A
  version counts only once its ``_SUCCESS`` marker exists, which the file
  committer writes last; the previous version stays readable throughout. A load
  of day D reads the newest committed version before D, so a re-run of D starts
  from the same state as the first attempt. Versions of one replay share rows:
  a note in such a version names the replay whose rows it is made of.
* Readers follow releases: one atomic step names the versions of all state
  tables that belong together.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro source is an external module; its class name also resolves when
# the short name "avro" is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


# The version under which a store may keep the states that it starts from.
INITIAL = "0000-00-00"
# One row for each state table of a release; the greatest number counts.
RELEASE = T.StructType([T.StructField("number", T.LongType()), T.StructField("table", T.StringType()),
                        T.StructField("version", T.StringType())])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A path the streaming file source accepts for table ``name`` of a data folder.

    The file source watches a directory or a glob; a one-character class turns
    the single-file table into a glob that matches exactly that file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name that resolves in this session."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return AVRO
    except Exception:
        return "avro"


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint directory: the cluster's shared, reliable storage.

    Only a local-mode session without one gets a temporary folder of its own;
    on a cluster a missing ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
        sc.setCheckpointDir(base or tempfile.mkdtemp(prefix="snapsync-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's tables under the checkpoint directory, where they survive a lost executor."""
    return f"{checkpoint_base(spark)}/snapsync/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


class TableStore:
    """The job's own tables under one root: day partitions and versioned state."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "orc"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- day partitions -------------------------------------------------------

    def write_day(self, df: DataFrame, table: str, day: str, fmt: str | None = None,
                  options: dict | None = None) -> None:
        """Replace partition ``date=<day>`` of ``table`` with ``df``.

        Its ``date`` column is dropped, unless an Avro record in ``options`` asks for it.
        """
        if "avroSchema" not in (options or {}):
            df = df.drop("date")
        w = df.write.mode("overwrite").format(fmt or self.fmt)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save(f"{self.path(table)}/date={day}")

    def write_days(self, df: DataFrame, table: str, days: Iterable[str], fmt: str | None = None,
                   options: dict | None = None) -> None:
        """Replace the partitions of ``days`` in one job; those without rows in ``df`` become empty.

        ``df`` may stem from the same partitions, which are replaced once all rows are written. An Avro record holds
        its date, which Spark drops when it deals rows out to folders, so Avro days are dealt out
        beside the table first and then written one by one.
        """
        if options:
            aside = TableStore(self.spark, work_dir(self.spark, "days"), self.fmt)
            aside.write_days(df, table, days)
            for day in days:
                self.write_day(aside.read_day(table, df.schema, day), table, day, fmt, options)
            return
        days, written = sorted(set(days)), Observation()
        if not days:
            return
        df.filter(F.col("date").isin(days)).observe(written, *[F.count_if(F.col("date") == day).alias(day) for day in days]) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date") \
            .format(fmt or self.fmt).save(self.path(table))
        for day in (d for d in days if not written.get.get(d)):
            self.write_day(self.spark.createDataFrame([], df.schema), table, day, fmt)

    def read_days(self, table: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
        """All partitions of ``table`` (newly written ones included), ``date`` as text.

        The schema names ``date`` as a string, so partition discovery keeps the
        directory value as text instead of inferring a date type.
        """
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.format(fmt or self.fmt).schema(schema)
                .load(self.path(table)).select(*schema.fieldNames()))

    def read_day(self, table: str, schema: T.StructType, day: str,
                 fmt: str | None = None) -> DataFrame:
        """One partition of ``table``; empty when it was never written."""
        p = f"{self.path(table)}/date={day}"
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        data = T.StructType([f for f in schema.fields if f.name != "date"])
        df = self.spark.read.format(fmt or self.fmt).schema(data).load(p)
        return df.withColumn("date", F.lit(day)).select(*schema.fieldNames())

    # -- versioned state ------------------------------------------------------

    def versions(self, table: str) -> list[str]:
        """Committed state versions of ``table``, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.path(table)):
            version = name.partition("version=")[2]
            if version and (path_exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS") or self.shared_by(table, version)):
                out.append(version)
        return out

    def held_path(self, table: str, run: str) -> str:
        """Where a replay keeps the rows that its versions share, by the dates from and until which they hold."""
        return f"{self.path(table)}_held/{run}"

    def point(self, table: str, version: str, run: str) -> None:
        """Commit a version that is made of a replay's rows."""
        make_dir(self.spark, f"{self.path(table)}/version={version}/_held={run}")

    def shared_by(self, table: str, version: str) -> str | None:
        """The replay whose rows a version is made of; None if it has its own."""
        names = list_dirs(self.spark, f"{self.path(table)}/version={version}")
        return next((n.split("=", 1)[1] for n in names if n.startswith("_held=")), None)

    def publish(self, df: DataFrame, table: str, version: str) -> None:
        """Write ``df`` as state version ``version``; it counts once committed."""
        df.write.mode("overwrite").format(self.fmt).save(f"{self.path(table)}/version={version}")

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table without days or versions and read it back, so that it is computed once."""
        df.write.format(self.fmt).save(self.path(table))
        return self.spark.read.format(self.fmt).schema(df.schema).load(self.path(table))

    def older_rows(self, table: str, schema: T.StructType) -> list[DataFrame]:
        """All rows of the versions before the newest; those that versions share are there once."""
        older = self.versions(table)[:-1]
        runs = {v: self.shared_by(table, v) for v in self.versions(table)}
        held = [self.spark.read.format(self.fmt).schema(schema).option("recursiveFileLookup", "true").load(self.held_path(table, run))
                for run in sorted({r for r in runs.values() if r})]
        return held + [self.read_version(table, schema, v) for v in older if not runs[v]]

    def rewrite_held(self, table: str, run: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Change all rows that the versions of a replay share."""
        path = self.held_path(table, run)
        read = self.spark.read.format(self.fmt)
        dated = read.load(path).withColumns({c: F.col(c).cast("string") for c in ("since", "until")})
        change(dated).checkpoint().write.mode("overwrite").partitionBy("since", "until").format(self.fmt).save(path)

    def state_before(self, table: str, schema: T.StructType, day: str,
                     initial: DataFrame) -> DataFrame:
        """The newest committed version older than ``day``, else ``initial``."""
        older = [v for v in self.versions(table) if v < day]
        if not older:
            return initial
        return self.read_version(table, schema, older[-1])

    def read_version(self, table: str, schema: T.StructType, version: str) -> DataFrame:
        if run := self.shared_by(table, version):
            dated = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in ("since", "until"))])
            day = version[:len(INITIAL)]
            return self.spark.read.format(self.fmt).schema(dated).load(self.held_path(table, run)) \
                .filter((F.col("since") <= day) & (F.col("until") > day)).select(*schema.fieldNames())
        return self.spark.read.format(self.fmt).schema(schema) \
            .load(f"{self.path(table)}/version={version}")

    # -- what readers see -------------------------------------------------------

    def release(self, versions: dict[str, str]) -> None:
        """Let readers see these state versions, all at once.

        A release is one small file that names a version for each table. Its number
        is greater than all before, and it appears in one step, so readers see
        either all old versions or all new ones. One job releases at a time.
        """
        number = (self._releases().agg(F.max("number")).first()[0] or 0) + 1
        rows = self.spark.createDataFrame([(number, *v) for v in sorted(versions.items())], RELEASE)
        rows.coalesce(1).write.mode("append").format(self.fmt).save(self.path("release"))

    def _releases(self) -> DataFrame:
        if not path_exists(self.spark, self.path("release")):
            return self.spark.createDataFrame([], RELEASE)
        return self.spark.read.format(self.fmt).schema(RELEASE).load(self.path("release"))

    def released(self) -> dict[str, str]:
        """The version of each state table that readers see now; empty before the first release."""
        last = self._releases().groupBy("table").agg(F.max_by("version", "number"))
        return dict(map(tuple, last.collect()))

    def latest(self, table: str, schema: T.StructType, initial: DataFrame) -> DataFrame:
        vs = self.versions(table)
        return self.read_version(table, schema, vs[-1]) if vs else initial

    def newest(self, table: str, day: str) -> str | None:
        """The latest version that a load date's state has; None if it has none."""
        return max((v for v in self.versions(table) if v.partition(".")[0] == day), default=None)

    def revision(self, table: str, day: str) -> str:
        """A name for a renewed state of a load date; it sorts before the next date."""
        number = (self.newest(table, day) or "").partition(".r")[2]
        return f"{day}.r{int(number or 0) + 1:04d}"

    def version_for(self, table: str, day: str) -> str:
        """The name under which a load publishes its state: the date, or a revision if the date has one already."""
        return self.revision(table, day) if "." in (self.newest(table, day) or "") else day

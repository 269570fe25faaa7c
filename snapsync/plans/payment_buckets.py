"""Payment states kept in buckets, so that a load day leaves most of the state where it is.

Each state version is a catalog table whose rows are dealt into buckets by a digest of
the whole payment key. The digest is never null and spreads a document with very many
payments over all buckets. A load shuffles the day's keys only: each task compares one
bucket with them, passes untouched payments on to the same bucket of the next version,
and hands the few touched ones to change capture and merge.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.model import REGISTRY_DELTA, RunContext
from snapsync.operators.changes import REGISTRY_KEYS, REGISTRY_MIRROR_COLS, registry_merge
from snapsync.plans.registry import DELTA, capture_day
from snapsync.sources.tables import TableStore, read_table, work_dir

KEY = "payment_key"


def payment_key() -> Column:
    """A digest of the payment key; equal keys give the same one, missing parts included."""
    amount = F.when(F.col("sm") == 0, F.lit(0.0)).otherwise(F.col("sm")).alias("sm")  # 0.0 equals -0.0
    return F.md5(F.to_json(F.struct(*[amount if c == "sm" else F.col(c) for c in REGISTRY_KEYS])))


@dataclass(frozen=True)
class PaymentBuckets:
    """State versions of payments in the catalog's ``database``, their files under ``folder``.

    All versions should have the same number of buckets: a few for each core of the
    cluster, and enough for a bucket to fit a task. Another number gives the same
    results, but the next load shuffles the state once.
    """

    spark: SparkSession
    database: str
    folder: str
    buckets: int

    def table(self, version: str) -> str:
        return f"{self.database}.registry_state_{version.replace('-', '')}"

    def read(self, version: str) -> DataFrame:
        """The payments of a version."""
        return self.spark.table(self.table(version)).select(*REGISTRY_MIRROR_COLS)

    def seed(self, state: DataFrame, version: str) -> None:
        """Deal a state that isn't in buckets yet into those of ``version``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.folder}/{self.database}.db'")
        self._write(self._dealt(state), version)

    def _dealt(self, state: DataFrame) -> DataFrame:
        return state.select(*REGISTRY_MIRROR_COLS, payment_key().alias(KEY)).repartition(self.buckets, KEY)

    def _write(self, dealt: DataFrame, version: str) -> None:
        """Write rows that already lie by bucket; the catalog names them once all are written.

        Each attempt has a folder of its own, so one that stopped halfway is never read.
        """
        dealt.write.format("orc").bucketBy(self.buckets, KEY).mode("overwrite") \
            .option("path", f"{self.folder}/{version}-{uuid.uuid4().hex[:12]}").saveAsTable(self.table(version))

    def split(self, version: str, day: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A version's payments whose keys ``day`` has, and all others with their digests; neither moves the state."""
        keys = day.select(payment_key().alias(KEY)).distinct().repartition(self.buckets, KEY).hint("shuffle_hash")
        state = self.spark.table(self.table(version))
        return state.join(keys, KEY, "left_semi").select(*REGISTRY_MIRROR_COLS), \
            state.join(keys, KEY, "left_anti").select(*REGISTRY_MIRROR_COLS, KEY)

    def load_day(self, store: TableStore, staged: DataFrame, before: str, ctx: RunContext) -> DataFrame:
        """Apply one day of staged payments to version ``before``; returns the version of the load date.

        The change log and duplicate report go to ``store``, as in ``registry.load_day``. A day can be
        loaded again from the same earlier version.
        """
        if before >= ctx.load_date:
            raise ValueError(f"state {before} is not older than load date {ctx.load_date}")
        touched, others = self.split(before, staged.filter(F.col("date") == ctx.load_date))
        touched = touched.checkpoint()
        capture_day(store, staged, touched, ctx)
        merged = registry_merge(touched, store.read_day(DELTA, REGISTRY_DELTA, ctx.load_date), ctx)
        self._write(others.unionByName(self._dealt(merged)), ctx.load_date)
        return self.read(ctx.load_date)


def load_day_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01") -> DataFrame:
    """One load day over the stored payment state in buckets; returns the new state."""
    root = work_dir(spark, "payment-buckets")
    states = PaymentBuckets(spark, "snapsync_" + root.rsplit("-", 1)[-1], root,
                            int(spark.conf.get("spark.sql.shuffle.partitions")))
    states.seed(read_table(spark, tables_dir, "registry_mirror"), "0000-00-00")
    return states.load_day(TableStore(spark, root), read_table(spark, tables_dir, "registry_staging"),
                           "0000-00-00", RunContext.for_date(load_date))

"""Keep payment or recipient state current from staging read as a stream.

Staging rows arrive through Structured Streaming's file source. Each
micro-batch is stored by load date, in a folder named for the batch, and then
its load dates are applied in ascending order with the same ``load_day`` as the
batch job, each from all rows stored for the date. When rows arrive for a date
that was applied before, or for a date before it, every date from there on is
loaded again. So the state depends only on the rows stored, not on how they
were split into batches. Each date that a batch has applied is noted as soon as its
state is published, so a batch replayed after a stop goes on after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.model import RECEIVER_MIRROR, RECEIVER_STAGING, REGISTRY_MIRROR, REGISTRY_STAGING
from snapsync.plans import receiver as receiver_plan
from snapsync.plans import registry as registry_plan
from snapsync.sources.tables import TableStore, list_dirs, make_dir, read_table, stream_path, work_dir

_ENTITIES = {
    "registry": (registry_plan, REGISTRY_STAGING, REGISTRY_MIRROR),
    "receiver": (receiver_plan, RECEIVER_STAGING, RECEIVER_MIRROR),
}


def state_stream(spark: SparkSession, entity: str, staging_path: str, initial_state: DataFrame,
                 store: TableStore, checkpoint: str, files_per_batch: int | None = None):
    """Start a stream that applies staged load dates to the entity's state.

    ``staging_path`` is a directory (or file glob) of Parquet staging files.
    Returns the running ``StreamingQuery``; it processes what is available and
    stops (``availableNow``), so schedule it like a batch job or loop it.
    """
    plan, staging_schema, _ = _ENTITIES[entity]
    reader = spark.readStream.schema(staging_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(staging_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        root = store.path(f"{entity}_arrived")
        batch.write.mode("overwrite").partitionBy("date").format(store.fmt).save(f"{root}/batch={batch_id}")
        stored = spark.read.schema(staging_schema).format(store.fmt)
        due = plan.staged_dates(stored.load(f"{root}/batch={batch_id}"))
        if due:
            arrived = stored.load(root).select(*staging_schema.fieldNames())
            applied = f"{store.path(f'{entity}_applied')}/batch={batch_id}"
            done = max(list_dirs(spark, applied), default="")
            days = [day for day in plan.staged_dates(arrived) if day >= due[0] and day > done]
            dated = plan.for_dates(store, arrived, initial_state, days)
            for day in days:
                plan.replay(dated, arrived, initial_state, dates=[day])
                make_dir(spark, f"{applied}/{day}")

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_to_end(spark: SparkSession, entity: str, staging_path: str, initial_state: DataFrame,
               store: TableStore, checkpoint: str) -> DataFrame:
    """Run the stream over everything available; returns the newest published state."""
    plan, _, state_schema = _ENTITIES[entity]
    q = state_stream(spark, entity, staging_path, initial_state, store, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return store.latest(plan.MIRROR, state_schema, initial_state)


def _job(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    root = work_dir(spark, f"{entity}-stream")
    store = TableStore(spark, f"{root}/tables")
    staging = stream_path(tables_dir, f"{entity}_staging")
    return run_to_end(spark, entity, staging, read_table(spark, tables_dir, f"{entity}_mirror"),
                      store, f"{root}/checkpoint")


def registry_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment state kept current from the staging table read as a stream."""
    return _job(spark, tables_dir, "registry")


def receiver_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient state kept current from the staging table read as a stream."""
    return _job(spark, tables_dir, "receiver")


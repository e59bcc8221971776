"""Shared utilities for streaming jobs: file sources and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, year
from pyspark.sql.streaming import StreamingQuery

from quadtrail.domain import ACTIVITY_TABLES, EVENT_TYPES
from quadtrail.reports.activities import union_exports, parse_activities
from quadtrail.sources.scratch import temporary_tables
from quadtrail.sources.stored import StoredTable
from quadtrail.sources.tables import SCHEMAS

# State grows unbounded without a watermark, so keep it in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, landing_dir: str, table_name: str, **options
) -> DataFrame:
    """Read the Parquet files in `<landing_dir>/<table_name>` as a stream.

    `options` are passed to Spark's file source; use `maxBytesPerTrigger` to limit the batch size.
    """
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(f"{landing_dir}/{table_name}")
    )


def read_activity_stream(
    spark: SparkSession,
    landing_dir: str,
    event_types: Sequence[str] = EVENT_TYPES,
    **options,
) -> DataFrame:
    """Union the activity tables into a single stream of parsed activities."""
    streams = {
        event_type: read_table_stream(
            spark, landing_dir, ACTIVITY_TABLES[event_type], **options
        )
        for event_type in event_types
    }
    return parse_activities(union_exports(streams))


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, e.g. when Spark replays it after a restart."""
    return table.current().notes.get("batch", -1) >= batch_id


def to_quarter_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to a sequential calendar quarter index, used as the partition key of stored rows."""
    return year(timestamp) * 4 + F.quarter(timestamp)


def get_affected_quarters(
    df: DataFrame, start_time: Column, end_time: Column
) -> list[int]:
    """Return the quarters that overlap the rows' time ranges. The calendar bounds the size of the collected list."""
    quarters_df = df.select(
        explode(sequence(to_quarter_index(start_time), to_quarter_index(end_time)))
    ).distinct()
    return [quarter for (quarter,) in quarters_df.collect()]


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a result table and a checkpoint under `path`.

    Each batch is committed together with its batch ID, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: type[StoredTable] = StoredTable,
        **options,
    ):
        self.spark = spark
        self.path = path
        self.table = kind(spark, f"{path}/result", **options)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without `trigger_interval`, it processes the available data and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (
                writer.option("checkpointLocation", f"{self.path}/progress")
                .trigger(**trigger)
                .start()
            )

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs; Spark cannot push pruning down from inside `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of prepared rows into the result, recording `batch=batch_id` in the commit metadata."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.table, batch_id):
            # Write to the noop sink, because Spark only updates its state store when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_tables(self.spark):
                self.apply(batch_df, batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `_STATE_STORE_CONFIG` entries that the session has not set, for use at query start."""
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _STATE_STORE_CONFIG.items()
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

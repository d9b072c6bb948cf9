"""Streaming sinks that write to tables without losing or duplicating rows on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offblock.session import temporarily
from offblock.sources.scratch import materialized
from offblock.sources.tables import Store, Table

# State store defaults; the session configuration takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """Output store and trigger configuration for streaming queries.

    Checkpoints are kept inside the store, so they stay with the tables a stream resumes. Without
    an ``interval`` such as ``"1 minute"``, a stream processes the available data and then stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed at first start.
    """

    store: Store
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append using Spark's file sink, whose metadata log provides exactly-once semantics."""
        writer = table.conform(df).writeStream.format("parquet")
        return self._start(
            writer.option("path", self.store.location(table).path), table.name
        )

    def upsert(self, aggregates: DataFrame, table: Table) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch."""
        return self.on_change(
            aggregates, [table], lambda df: self.store.upsert(table, df)
        )

    def on_change(
        self,
        aggregates: DataFrame,
        tables: Sequence[Table],
        callback: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Create any missing ``tables`` and pass each batch's updated aggregates to ``callback``.

        The rows contain cumulative totals rather than deltas, so retrying a batch is idempotent.
        """
        for table in tables:
            self.store.create_if_absent(table)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Materialize the batch to avoid rerunning the stateful operators on every action.
            with materialized(batch_df, self.store.spark) as changes:
                callback(changes)

        return self.for_each_batch(aggregates, tables[0].name, process_batch)

    def for_each_batch(
        self, df: DataFrame, name: str, callback: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``callback`` with each batch and its ID. An interrupted batch reruns on restart."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(callback), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.store.root / "_checkpoints" / name
        conf = self.store.spark.conf
        settings = {
            key: conf.get(key, default) for key, default in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session configuration at startup, so a temporary override is enough.
        with temporarily(self.store.spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

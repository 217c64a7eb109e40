"""Run streaming queries that publish each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcrest.runtime.session import get_shuffle_partitions
from loadcrest.sinks.store import TableChange, Store

# State never expires here, so use RocksDB rather than require it to fit in executor memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a starting query copies the session config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its ID, checkpointing in the store.

    ``every`` is a trigger interval such as '1 minute'; None processes all available data and then stops.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/progress/{name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    spark = stream.sparkSession
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        spark,
        _ROCKSDB_STATE_CONF
        | {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))},
    ):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], dict[str, TableChange]],
    every: str | None,
) -> StreamingQuery:
    """Start a query that publishes ``build_changes(batch)`` for each micro-batch of new or updated rows.

    Evaluating a batch updates Spark's state store, so ``build_changes`` must evaluate it exactly once and in full:
    it should write or checkpoint the batch before joining or reusing it.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if store.done(name, batch_id):
            # This batch was published before the job stopped. It must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            store.publish(name, batch_id, **build_changes(batch))

    return start_foreach_batch(stream, store, name, publish_batch, every)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running := [query for query in running if not query.awaitTermination(1)]:
            continue
    finally:
        for query in running:
            query.stop()

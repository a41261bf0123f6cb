"""Write micro-batches to a dataset with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripyard.runtime import checkpoint
from tripyard.sinks.dataset import Dataset, Write

SMALL_STATE_PARTITIONS = 4


def start_foreach_batch(
    stream: DataFrame,
    dataset: Dataset,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that checkpoints under the dataset root. Batches may be replayed."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{dataset.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def commit_batches(
    stream: DataFrame,
    dataset: Dataset,
    name: str,
    build_writes: Callable[[DataFrame], Mapping[str, Write]],
    interval: str | None = None,
    stateful_mode: str | None = None,
) -> StreamingQuery:
    """Commit each batch's writes together with its batch ID, so that replays are idempotent.

    ``stateful_mode`` is the output mode of a stream that aggregates or deduplicates.
    """
    last_batch_key = f"last_batch:{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if stateful_mode:
            # Evaluating the batch updates Spark's state store, so do it once, even for a replay.
            batch = checkpoint(batch)
        if batch_id > dataset.marks.get(last_batch_key, -1):
            dataset.commit(build_writes(batch), {last_batch_key: batch_id})

    return start_foreach_batch(
        stream, dataset, name, process_batch, interval, stateful_mode or "append"
    )


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with few shuffle partitions, for streams with small state.

    A query opens one state store per shuffle partition, which can mean thousands on a cluster.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    return session

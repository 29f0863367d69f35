"""Runner for streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gatehouse.store.tables import SourceOffset
from gatehouse.store.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, SourceOffset], dict[str, int]]


def run_stream(
    warehouse: Warehouse,
    job: str,
    stream: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to `handler` and log the counts it returns.

    Without `every`, the job processes all available data and stops. With a trigger interval such as
    '1 minute', it runs until it is stopped.

    On restart, the job resumes at the interrupted batch from its checkpoint in the warehouse. That batch
    is replayed with the same offset, so tables that already committed it skip it. The offset includes the
    query id, so batches from a new checkpoint, whose ids restart at zero, are not mistaken for replays.
    """
    run = warehouse.log.new_run(job)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with run.step(f"batch {batch_id}") as counts:
            counts.update(
                handler(batch, SourceOffset(f"stream-{query_id}", batch_id + 1))
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.folder / "checkpoints" / job).path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

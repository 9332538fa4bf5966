"""Run a streaming query with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of the available input, then stop.

    Spark replays the last batch after a failure, so `process_batch` also receives a tag that is
    stable across replays. Using it as an idempotency key makes `Table.append` exactly-once.
    """

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(process_with_tag)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

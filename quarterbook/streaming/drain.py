"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from quarterbook.sources.files import Location


def run_to_completion(
    writer: DataStreamWriter, output: Location, job_name: str
) -> None:
    """Start the query from the job's checkpoint in the output folder, and wait for it to terminate."""
    checkpoint = output / "_progress" / job_name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

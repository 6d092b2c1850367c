"""Base class for streaming jobs, providing checkpointing and per-batch scratch space."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayledger.scratch import materialize, short_lived_scratch


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder` and resumes from them on restart."""

    # Required input columns; empty means all columns.
    reads: Sequence[str] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. If interrupted, Spark retries it on restart with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def stored(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch into the job's session, since adaptive execution is off in the query's session."""
        return materialize(batch, "batch", into=self.spark)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to Spark, e.g. `processingTime="5 minutes"`."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.write_batch(batch, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(run_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process a bounded stream to completion and return the result."""
        self.catch_up(stream)
        return self.result()

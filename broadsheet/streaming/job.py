"""Base classes for streaming jobs: the shared lifecycle, and file sink and ``foreachBatch`` outputs."""

import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from broadsheet.sources.formats import PARQUET, FileFormat
from broadsheet.streaming.sinks import force_evaluation, file_writer, start_query
from broadsheet.workspace import cached, scratch_scope


@dataclass
class StreamJob(ABC):
    """A streaming query that stores both its output and its checkpoint in ``folder``.

    Restarting a job with the same ``folder`` resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before it is written to the sink."""
        return stream

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far as a batch DataFrame."""

    def start(
        self, stream: DataFrame, poll_interval: str | None = None
    ) -> StreamingQuery:
        writer = self.writer(self.transform(stream))
        return start_query(
            writer.option("checkpointLocation", f"{self.folder}/checkpoint"),
            poll_interval,
        )

    def run(self, stream: DataFrame, poll_interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        query = self.start(stream, poll_interval)
        try:
            # A polling query is stopped with Ctrl-C, which can cleanly interrupt a wait in Python but not in the JVM.
            while poll_interval and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class FileSinkJob(StreamJob):
    """A job that appends rows to ``<folder>/output`` exactly once using Spark's file sink."""

    schema: ClassVar[str]
    file_format: ClassVar[FileFormat] = PARQUET

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return file_writer(df, f"{self.folder}/output", self.file_format)

    def result(self) -> DataFrame:
        return self.file_format.read(self.spark, f"{self.folder}/output", self.schema)


class PerBatchJob(StreamJob):
    """A job that writes each micro-batch with ``foreachBatch``, keyed by batch ID so that replays are idempotent.

    The batch is cached for ``write_batch``, unless the job is stateless and sets ``reads_batch_once``.
    """

    output_mode: ClassVar[str] = "append"
    reads_batch_once: ClassVar[bool] = False

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Called again with the same batch if the job stopped before committing it."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self._process)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.reads_batch_once:
                self.write_batch(batch, batch_id)
                return
            with cached(batch):
                # Aggregation state advances only if the whole batch is evaluated, even on a replay.
                force_evaluation(batch)
                self.write_batch(batch, batch_id)

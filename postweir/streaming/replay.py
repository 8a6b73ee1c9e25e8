"""Replay a data folder's input tables as streams, processing all currently available data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from postweir.session import STREAM_SETTINGS, temporary_settings
from postweir.sources import files
from postweir.sources.tables import read_table

NUM_DELIVERIES = 3
_MAX_FILES_PER_BATCH = 1000
_INPUT_BYTES_PER_STATE_STORE = 128 << 20


@dataclass
class StreamReplay:
    """Replays input tables as streams. Runs with the same ``out`` resume from the checkpoint.

    A table stored as a folder is read in place, and each run processes the files added since the
    checkpoint. A single-file table cannot grow. Its rows are copied to an inbox under ``out`` in
    several chunks (deliveries), and later runs raise an error if the file has changed.
    """

    spark: SparkSession
    data_dir: str
    out: str
    _feeds: list[str] = field(default_factory=list)
    _input_bytes: int = 0

    def stream(
        self, name: str, fields: Sequence[str] = (), together: Sequence[str] = ()
    ) -> DataFrame:
        """Read an input table as a stream, optionally pruned to ``fields``.

        Rows of a single-file table arrive in arbitrary order, but rows with equal values in the
        ``together`` columns arrive in the same delivery.
        """
        source = f"{self.data_dir}/{name}.parquet"
        table = read_table(self.spark, self.data_dir, name, fields)
        reader = self.spark.readStream.schema(table.schema)
        self._input_bytes += files.total_size(self.spark, source)
        if files.is_folder(self.spark, source):
            files_per_batch = min(
                ceil(len(table.inputFiles()) / NUM_DELIVERIES), _MAX_FILES_PER_BATCH
            )
            return reader.option("maxFilesPerTrigger", max(files_per_batch, 1)).parquet(
                source
            )

        feed_dir = f"{self.out}/feeds/{name}"
        signature = files.file_signature(self.spark, source)
        if not files.exists(self.spark, f"{feed_dir}/signature"):
            delivery_id = pmod(
                xxhash64(*(together or table.columns)), lit(NUM_DELIVERIES)
            )
            writer = table.withColumn("delivery", delivery_id).write.partitionBy(
                "delivery"
            )
            writer.parquet(f"{feed_dir}/waiting", mode="overwrite")
            files.make_folder(self.spark, f"{feed_dir}/inbox")
            files.write_text_atomically(self.spark, f"{feed_dir}/signature", signature)
        elif files.read_text(self.spark, f"{feed_dir}/signature") != signature:
            raise ValueError(
                f"{source} has changed; a table that grows must be a folder of files"
            )
        self._feeds.append(feed_dir)
        return reader.parquet(f"{feed_dir}/inbox", recursiveFileLookup=True)

    def run(self, writer: DataStreamWriter) -> None:
        """Run the streaming query over all input, restarting it for each delivery."""
        # Each state store commits files in every batch, so size the partition count to the input.
        required_partitions = self._input_bytes // _INPUT_BYTES_PER_STATE_STORE
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, required_partitions
        )
        settings = STREAM_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        for delivery_id in range(NUM_DELIVERIES if self._feeds else 1):
            for feed_dir in self._feeds:
                pending_dir = f"{feed_dir}/waiting/delivery={delivery_id}"
                if files.exists(self.spark, pending_dir):
                    files.move(
                        self.spark, pending_dir, f"{feed_dir}/inbox/{delivery_id}"
                    )
            # A streaming query copies the session's settings when it starts.
            with temporary_settings(self.spark, settings):
                query = writer.trigger(availableNow=True).start()
            query.awaitTermination()

"""Stateful operators and sinks with exactly-once semantics across restarts and batch retries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from postweir.sources.scratch import scratch_scope
from postweir.sources.versioned import VersionedTable


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Spark shuffles all rows with the same key to one task before dropping duplicates, and a stream
    cannot be aggregated without state. Each input task therefore deduplicates within its Arrow
    batches first, which reduces the rows for a hot key by a factor of thousands.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def for_each_batch(
    stream: DataFrame, out: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch's new and updated rows and ID to ``write_batch``."""

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_with_cleanup)
    return writer.option("checkpointLocation", f"{out}/checkpoint")


def upsert_batches(
    stream: DataFrame,
    table: VersionedTable,
    compute_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that upserts each batch's changes into a keyed table.

    The batch ID is committed atomically with the changes, so a batch that Spark retries after a
    crash is not applied twice.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version().notes.get("batch_id", -1):
            table.upsert(compute_changes(batch_df), batch_id=batch_id)
        else:
            # The state store only commits a batch once it has been fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    return for_each_batch(stream, table.path, upsert)

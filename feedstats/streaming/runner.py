"""Starting and finishing streaming queries.

Production streams run on a processing-time trigger; backfills and tests
use ``availableNow``, which reads everything present at start in bounded
micro-batches and then stops. Progress lives in the checkpoint folder, so a
stopped query started again with the same checkpoint resumes where it left.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger_seconds: int | None) -> DataStreamWriter:
    """``trigger_seconds=None`` reads what is available now and stops."""
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query

"""Starting streams and waiting for them."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. With ``interval`` it triggers on that
    processing-time period and runs until stopped; without it, it processes
    what is available now and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; failures are raised."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_with_restarts(run, attempts: int = 5, delay_s: float = 1.0) -> None:
    """Run ``run()`` (which resumes from its checkpoint) up to ``attempts`` times,
    ``delay_s`` apart, before giving up.
    """
    import time

    last: Exception | None = None
    for i in range(attempts):
        try:
            run()
            return
        except Exception as exc:  # restart from the checkpoint
            last = exc
            if i + 1 < attempts:
                time.sleep(delay_s)
    raise RuntimeError(f"gave up after {attempts} attempts") from last

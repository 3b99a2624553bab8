"""Combining micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchSink = Callable[[DataFrame, int], None]


def fan_out(*sinks: BatchSink) -> BatchSink:
    """One ``foreachBatch`` function that sends each micro-batch to several sinks.

    The batch is persisted once so it is computed once, written to every sink
    in order, and released afterwards; a failing sink fails the batch, which
    is then replayed into every sink (each sink must be idempotent per batch id).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run

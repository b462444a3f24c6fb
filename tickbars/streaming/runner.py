"""Start, drain and inspect streaming queries.

By default a run processes what has arrived since the last one and stops, and
the checkpoint carries offsets, file lists and aggregation state to the next
run.  With another trigger, such as ``{"processingTime": "5 seconds"}``, it
keeps running until it is stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


#: Process what is there and stop.
AVAILABLE_NOW = {"availableNow": True}


@dataclass
class RunResult:
    """What one run of a stream left: its event-time watermark, if it has one."""

    watermark: str | None


def _result(query: StreamingQuery) -> RunResult:
    progress = query.recentProgress
    marks = [p.get("eventTime", {}).get("watermark") for p in progress]
    marks = [m for m in marks if m]
    return RunResult(watermark=marks[-1] if marks else None)


def _finish(query: StreamingQuery) -> RunResult:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return _result(query)


def start_to_files(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    output_mode: str = "append",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start what ``run_to_files`` describes and return while it runs."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return (writer if path is None else writer.option("path", path)).start()


def wait_until_idle(query: StreamingQuery, every_seconds: float = 0.2) -> None:
    """Wait until a running query has processed all that has arrived and given out what its watermark has closed."""
    query.processAllAvailable()
    while query.isActive and (query.lastProgress is None or query.lastProgress["numInputRows"]):
        time.sleep(every_seconds)  # the batch that follows the last rows, or an idle report, reads none


def run_to_files(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    output_mode: str = "append",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> RunResult:
    """Drain the available input into a sink of format ``fmt``.

    File sinks (``path`` given) commit each batch exactly once through their
    own log; other sinks, such as ``kafka``, take their target from ``options``.
    """
    return _finish(start_to_files(df, path, checkpoint, output_mode, fmt, options, trigger))


def run_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> RunResult:
    """Drain the available input through ``handle(batch_df, batch_id)``.

    A batch that fails is replayed with the same id and rows, so ``handle``
    should write idempotently, for example into a folder named by the id.
    """
    writer = (
        df.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return _finish(writer.start())


def run_rows(df: DataFrame, writer: object, checkpoint: str, trigger: dict | None = None) -> RunResult:
    """Drain the available input through a row callback.

    ``writer`` is a function of one row, or an object with ``open(partition_id,
    epoch_id)``, ``process(row)`` and ``close(error)``; clients such as network
    connections belong in ``open`` so that each task makes its own.
    """
    query = df.writeStream.foreach(writer).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    return _finish(query)


def run_console(df: DataFrame, checkpoint: str, rows: int = 20, output_mode: str = "append", trigger: dict | None = None) -> RunResult:
    """Print each micro-batch's rows, untruncated, for a person to watch."""
    query = (
        df.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", "false")
        .option("numRows", rows)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return _finish(query)

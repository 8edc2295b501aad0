"""Keeping a target in step with a source read as a stream.

Each micro-batch is reduced to the rows to load and anti-joined against the
target as it stands, then appended (``foreachBatch``).  Because the diff runs
against the target itself, a replayed batch -- after a restart from the
checkpoint, or a rerun of the whole stream -- appends nothing twice.  The
stream's progress lives in a checkpoint folder on shared storage.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carryover.operators.numbering import continue_numbers
from carryover.operators.reconcile import missing_keys
from carryover.session import stage
from carryover.sources.targets import Target


def sync_stream(stream: DataFrame, target: Target, keys: Sequence[str],
                prepare: Callable[[DataFrame], DataFrame], checkpoint: str,
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream that appends rows whose key the target lacks.

    ``prepare`` maps a micro-batch to candidate target rows holding ``keys``
    (one row per key).  Each batch's rows are staged as Parquet before the
    append so that re-reading the target cannot change what is written.
    """

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = prepare(batch)
        missing = missing_keys(rows, target.read(), list(keys), null_safe=True)
        staged = stage(missing, "stream_batch")
        if not staged.isEmpty():
            target.append(staged)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dedupe_stream(stream: DataFrame, sink_path: str, checkpoint: str,
                  columns: Sequence[str] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Drop repeated rows across the whole stream, keeping one copy.

    ``dropDuplicates`` keeps the keys seen so far in the state store, so a
    copy arriving in a later batch is dropped too; NULLs compare equal.  The
    kept rows are appended to a Parquet sink.  Without a watermark the state
    holds every distinct row, so on large feeds use the RocksDB state store.
    """
    deduped = stream.dropDuplicates(list(columns) if columns else None)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def queue_stream(stream: DataFrame, target: Target, key: str, time: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Give rows that arrive on a stream a number within their day.

    ``target`` keeps ``key``, ``day`` and ``oqueue``.  Each batch is numbered by
    ``time``, then ``key``, after the day's highest number there.  Rows already
    numbered are left out and a batch is appended in one commit, so a restart or
    a batch delivered again neither repeats a number nor leaves a gap.
    """

    def number_batch(batch: DataFrame, epoch_id: int) -> None:
        # one earlier write may have finished without the stream noting it
        rows = batch.select(key, time, F.to_date(time).alias("day")).dropDuplicates([key])
        numbered = target.read()
        new = missing_keys(rows, numbered, [key])
        days = numbered.join(rows.select("day").distinct(), "day", "left_semi")
        staged = stage(continue_numbers(new, days, [F.col(time).asc(), F.col(key).asc()], "day", "oqueue"), "queue")
        if not staged.isEmpty():
            target.append(staged)

    writer = stream.writeStream.foreachBatch(number_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_recipe(stream: DataFrame, table: str, recipe, source, target: Target, checkpoint: str,
                  available_now: bool = True, daily_number: tuple[str, str] | None = None) -> StreamingQuery:
    """Run a table mapping on every micro-batch of one source table.

    Each batch stands in for ``table`` (the other tables come from
    ``source``) and goes through the whole mapped load: dedupe, diff against
    the target as it stands, lookups, numbering, validation and append.
    Because every run diffs against the target, a replayed batch appends
    nothing twice.  ``daily_number`` names a column that numbers the rows of a
    day, and the day's column: such numbers go on after the day's highest in
    the target."""
    from carryover.plans.jobs import run_recipe
    from carryover.sources.tables import FrameTables

    if daily_number:
        number, day = daily_number
        finish = recipe.finish

        def go_on(missing: DataFrame, lookups) -> DataFrame:
            order = [F.col(number).asc_nulls_last(), *[F.col(k) for k in recipe.target.key]]
            return continue_numbers(finish(missing, lookups), target.read(), order, day, number)

        recipe = dataclasses.replace(recipe, finish=go_on)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        run_recipe(recipe, FrameTables({table: batch}, source), target, None, None,
                   count_source=False, count_target=False)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

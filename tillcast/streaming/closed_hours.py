"""Publish each store's hourly totals exactly once, after a grace period.

Hours are closed based on arrival time. An event-time watermark is unsuitable: a single line with a
misparsed sale date months in the future would close every earlier hour. A watermark also silently drops
late rows, which this job retains. Lines for open hours are therefore buffered in a separate state table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import cents_to_money
from tillcast.functions.dates import hour_start, add_hours, timestamp_ntz_literal
from tillcast.operators.lines import (
    CENTS,
    SALE_TIME,
    UNITS,
    with_amounts,
    with_sale_time,
)
from tillcast.schema import (
    HOUR,
    ORDER_LINES,
    SALES,
    STORE,
    TARGET,
    TOTALS,
    to_ddl,
    hourly_column_types,
)
from tillcast.sources.files import is_write_complete
from tillcast.sources.sinks import write_table
from tillcast.sources.snapshots import Batch, SnapshotTable
from tillcast.sources.workspace import cached
from tillcast.streaming.runner import Pace, StreamRun, batch_folder, read_batches

# Rows that match on all of these columns are duplicates.
_LINE_COLUMNS = {
    "line_id": "bigint",
    STORE: "bigint",
    SALE_TIME: "timestamp_ntz",
    UNITS: "bigint",
    CENTS: "bigint",
}
_HOUR_COLUMNS = hourly_column_types(STORE, HOUR, "line_count", *TOTALS)
_CLOSING = "closing"


def closed_hour_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
    grace_hours: int = 2,
    close_at_end: bool = True,
    dialect: str = "day_first",
) -> DataFrame:
    """Append each store hour to `closed_hours` once its grace period expires, deduplicating its lines.

    Lines that arrive after that, or whose hour has been published, go to `late_lines`. By default, hours
    still open when the input ends are also published, and the next run continues with all other hours. With
    `close_at_end=False` they stay open for the next run.
    """
    run = StreamRun(spark, "closed_hours", output, trigger_config)
    closer = _HourCloser(run, grace_hours, dialect)
    closer.finish_closing()
    run.each_batch(
        run.read(source, ORDER_LINES.needing("line_id", "received_at")), closer.take
    )
    if close_at_end:
        closer.close_all()
    return read_batches(spark, run.path(run.name), to_ddl(_HOUR_COLUMNS))


class _HourCloser:
    """Buffers order lines and publishes hourly totals once their deadline passes.

    The buffer is committed last, together with the arrival clock, so replaying a batch is idempotent.
    Lines of an hour that was closed early stay buffered, tagged with the `closing` batch number. They mark
    the hour as closed until the arrival clock passes its deadline.
    """

    def __init__(self, run: StreamRun, grace_hours: int, dialect: str):
        self.run, self.dialect = run, dialect
        self.waiting = SnapshotTable(
            run.spark, run.path("open_lines"), {**_LINE_COLUMNS, _CLOSING: "bigint"}
        )
        self.deadline = add_hours(hour_start(SALE_TIME), 1 + grace_hours)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        snapshot = self.waiting.snapshot()
        state_df = self.waiting.read()
        if snapshot.includes(batch):
            return
        previous_clock = snapshot.mark("clock") or datetime.min
        closed_early_df = state_df.dropna(subset=_CLOSING).select(
            STORE, hour_start(SALE_TIME).alias(HOUR), _CLOSING
        )
        is_late = F.isnotnull(_CLOSING) | (
            F.greatest("received_at", timestamp_ntz_literal(previous_clock))
            >= self.deadline
        )
        late_record = F.when(is_late, F.struct(*batch_df.columns)).alias("late")
        parsed_df = with_amounts(with_sale_time(batch_df, self.dialect)).withColumn(
            HOUR, hour_start(SALE_TIME)
        )
        parsed_df = parsed_df.join(closed_early_df.distinct(), [STORE, HOUR], "left")
        with cached(
            parsed_df.select(*_LINE_COLUMNS, "received_at", late_record)
        ) as lines_df:
            (max_received_at,) = lines_df.agg(F.max("received_at")).first()
            arrival_clock = max(previous_clock, max_received_at or previous_clock)
            late_df = lines_df.filter(F.isnotnull("late")).select("late.*")
            write_table(late_df, batch_folder(self.run.path("late_lines"), batch))
            on_time_df = lines_df.filter(F.isnull("late")).select(*_LINE_COLUMNS)
            pending_df = state_df.unionByName(on_time_df, allowMissingColumns=True)
            is_due = self.deadline <= timestamp_ntz_literal(arrival_clock)
            self._publish(pending_df.filter(is_due & F.isnull(_CLOSING)), batch)
            self.waiting.replace(
                pending_df.filter(~is_due).distinct(), batch, {"clock": arrival_clock}
            )

    def close_all(self) -> None:
        """Close all open hours, committing the closing batch first so that no later batch can republish them."""
        pending_df = self.waiting.read()
        if not pending_df.filter(F.isnull(_CLOSING)).isEmpty():
            closing_batch = Batch(_CLOSING, self.waiting.snapshot().version)
            self.waiting.replace(
                pending_df.fillna({_CLOSING: closing_batch.number}), closing_batch
            )
            self.finish_closing()

    def finish_closing(self) -> None:
        """Publish the hours of the latest closing batch unless they have already been written."""
        closing_batch = Batch(_CLOSING, self.waiting.snapshot().applied.get(_CLOSING))
        if closing_batch.number is not None and not is_write_complete(
            self.run.spark, self._folder(closing_batch)
        ):
            self._publish(
                self.waiting.read().filter(F.col(_CLOSING) == closing_batch.number),
                closing_batch,
            )

    def _publish(self, lines_df: DataFrame, batch: Batch) -> None:
        by_store_hour = lines_df.distinct().groupBy(
            STORE, hour_start(SALE_TIME).alias(HOUR)
        )
        totals_df = by_store_hour.agg(
            F.count("*").alias("line_count"),
            F.sum(UNITS).alias(TARGET),
            cents_to_money(F.sum(CENTS)).alias(SALES),
        )
        write_table(totals_df, self._folder(batch))

    def _folder(self, batch: Batch) -> str:
        return batch_folder(self.run.path(self.run.name), batch)

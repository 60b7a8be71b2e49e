"""The clean event table: declared-schema load, quarantine, one row per event, partitioned write.

A row is invalid when its date partition is null or its event name is not a
known one; invalid rows go to a quarantine with a reason.  Among valid rows,
repeated deliveries of one ``event_uuid`` collapse to the copy with the earliest
``received_time`` (a min over a struct that leads with ``received_time``; rows
are dealt out by the uuid hash, so no account is hot here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .schemas import GAME_EVENTS

COLUMNS = [f.name for f in GAME_EVENTS.fields]
PARTITION_COLUMNS = ("event_name", "event_date")


def invalid_reason():
    return (F.when(F.col("event_date").isNull(), F.lit("null event_date"))
            .when(~F.coalesce(F.col("event_name").isin(*config.EVENT_NAMES), F.lit(False)), F.lit("unknown event_name")))


def split_valid(raw: DataFrame):
    """(valid rows, quarantined rows with ``reason``)."""
    tagged = raw.withColumn("reason", invalid_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def tasks_for(log: DataFrame) -> int | None:
    """Four shuffle tasks for each part of ``log`` that is read; None where the session's own number is as high."""
    tasks = 4 * log.rdd.getNumPartitions()
    return tasks if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt_by_uuid(rows: DataFrame) -> DataFrame:
    """``rows`` with those of one event_uuid in one task, over more tasks the larger the log is.

    A min over a struct sorts its rows in memory.  Dealt out beforehand, they are sorted once, and a task
    has at most about a quarter of what a task reads from files.
    """
    tasks = tasks_for(rows)
    return rows.repartition(tasks, "event_uuid") if tasks else rows.repartition("event_uuid")


def earliest_copy(valid: DataFrame, last: str = COLUMNS[-1]) -> DataFrame:
    """One row per event_uuid: the copy with the earliest received_time, with the columns up to ``last``.

    Ties go by the columns in table order, so leaving out the last ones never changes the others' values.
    """
    columns = COLUMNS[:COLUMNS.index(last) + 1]
    rest = [c for c in columns if c not in ("event_uuid", "received_time")]
    best = _dealt_by_uuid(valid.select(*columns)).groupBy("event_uuid").agg(F.min(F.struct("received_time", *rest)).alias("_r"))
    return best.select(*[F.col("event_uuid") if c == "event_uuid" else F.col(f"_r.{c}").alias(c) for c in columns])


def clean_events(raw: DataFrame):
    """(clean events, quarantine)."""
    valid, quarantine = split_valid(raw)
    return earliest_copy(valid), quarantine


def write_clean_events(clean: DataFrame, path: str) -> None:
    """Write partitioned by event name and date; a rerun replaces only the partitions it writes."""
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def write_quarantine(quarantine: DataFrame, path: str, batch: str = "all") -> None:
    """Write set-aside rows under the name of their batch; a batch that runs again replaces its own rows."""
    (quarantine.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_clean_events(spark, path: str) -> DataFrame:
    """Read the clean table back with the declared column order."""
    return spark.read.schema(GAME_EVENTS).parquet(path).select(*COLUMNS)


def append_new_events(spark, events: DataFrame, table_path: str, batch: str) -> None:
    """Append the events whose uuid the table does not hold yet.

    Copies of an event may differ in name and date, so the uuids of each batch are also kept in a
    narrow ledger beside the table.  A batch that runs again finds the events it wrote before in the
    partitions it touches (their list is bounded by event types x dates in the batch), so it adds
    nothing twice, wherever it stopped.
    """
    import os

    from .files import exists
    ledger = table_path.rstrip("/") + "_uuids"
    if exists(spark, ledger):
        others = spark.read.schema("event_uuid string, batch string").parquet(ledger).where(F.col("batch") != batch)
        events = events.join(others.select("event_uuid"), "event_uuid", "left_anti")
    events = events.persist()
    try:
        parts = [(r[0], r[1]) for r in events.select(*PARTITION_COLUMNS).distinct().collect()]
        paths = [os.path.join(table_path, f"event_name={n}", f"event_date={d}") for n, d in parts]
        paths = [p for p in paths if exists(spark, p)]
        new = events
        if paths:
            known = spark.read.option("basePath", table_path).schema(GAME_EVENTS).parquet(*paths).select("event_uuid")
            new = events.join(known, "event_uuid", "left_anti")
        if parts:
            # One task writes all rows of a type and date, unless they are many: making files takes most of the time.
            (new.select(*COLUMNS).hint("rebalance", *PARTITION_COLUMNS).write.mode("append")
             .partitionBy(*PARTITION_COLUMNS).parquet(table_path))
            (events.select("event_uuid", F.lit(batch).alias("batch")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(ledger))
    finally:
        events.unpersist()


def reingest_dates(raw: DataFrame, first: str, last: str, table_path: str, quarantine_path: str) -> None:
    """Ingest the event dates from ``first`` to ``last`` again from the whole log, replacing only them.

    Running it again changes nothing; a date or event type without events any more is left empty.
    """
    clean, quarantine = clean_events(raw)
    inside = F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    old = read_clean_events(raw.sparkSession, table_path).where(inside).select(*PARTITION_COLUMNS).distinct()
    new = clean.where(inside).persist()
    try:
        gone = old.join(new.select(*PARTITION_COLUMNS).distinct(), list(PARTITION_COLUMNS), "left_anti").collect()
        write_clean_events(new, table_path)
        write_quarantine(quarantine.where(inside), quarantine_path, f"{first}_{last}")
    finally:
        new.unpersist()
    for name, date in gone:
        empty = raw.sparkSession.createDataFrame([], GAME_EVENTS).drop(*PARTITION_COLUMNS)
        empty.write.mode("overwrite").parquet(f"{table_path}/event_name={name}/event_date={date}")


def _add_waiting(events: DataFrame, table_path: str) -> None:
    """Append events to the partitions of their own dates, one file for each event type and date."""
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.rdd.getNumPartitions())
    (events.select(*COLUMNS).repartition(tasks, *PARTITION_COLUMNS).write.mode("append")
     .partitionBy(*PARTITION_COLUMNS).parquet(table_path))


def merge_late_events(spark, raw: DataFrame, table_path: str, quarantine_path: str, mark_path: str,
                      batch_days: int = 1) -> int:
    """Upsert raw rows into the clean table in received-time batches, resuming from the recorded mark.

    One pass over the rows received since the mark keeps the earliest copy of each event, leaves out
    events that the table holds and stores the rest by batch beside the table.  The batches are then
    added in received-time order, each reading only its own rows, and the mark moves on after each.

    Events dated outside the days of their batch, most of them late, scatter over many dates.  They wait
    in the stored batches until the last one is added and then go to their dates together, as making a
    file for each batch, type and date would take most of the time.  Until then the mark also names the
    folder where they wait.  A restart first adds those that the table lacks and goes on at the mark; events of a
    batch that was added without its mark are found in the table, so nothing is added twice or lost.
    Returns the number of batches added.

    Rows that arrive later for a day behind the mark are not seen; run the merge when a day is complete.
    """
    import datetime as dt

    from ..session import discard, scratch_path
    from .files import exists, list_dirs, read_text, write_text
    epoch = dt.date(1970, 1, 1)

    def unknown(events: DataFrame) -> DataFrame:
        if not exists(spark, table_path):
            return events
        return events.join(spark.read.schema(GAME_EVENTS).parquet(table_path).select("event_uuid"), "event_uuid", "left_anti")

    mark, *waiting = (read_text(spark, mark_path) or "").split("\n")
    if mark:
        since = F.lit(dt.datetime.fromisoformat(mark.strip())).cast("timestamp_ntz")
        if waiting:
            stopped = spark.read.schema(GAME_EVENTS).parquet(waiting[0])
            _add_waiting(unknown(stopped.where(F.col("received_time") < since)), table_path)
            write_text(spark, mark_path, mark)
        raw = raw.where(F.col("received_time") >= since)
    batch = F.floor(F.datediff(F.col("received_time"), F.lit(epoch)) / batch_days).cast("int")
    end_of = lambda first_day: dt.datetime.combine(first_day + dt.timedelta(days=batch_days), dt.time()).isoformat()
    first_day = F.date_add(F.lit(epoch), batch * batch_days)
    last = raw.agg(F.max(first_day)).first()[0]
    if last is None:
        return 0
    clean, quarantine = clean_events(raw)
    (quarantine.withColumn("batch", F.concat(F.lit("received-"), batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine_path))
    staged = scratch_path(spark, "received-batches", beside=table_path)
    unknown(clean).withColumn("first_day", first_day).hint("rebalance", "first_day").write.partitionBy("first_day").parquet(staged)
    days = sorted(dt.date.fromisoformat(name.removeprefix("first_day=")) for name in list_dirs(spark, staged) if name.startswith("first_day="))
    of_batch = lambda first: F.col("event_date").between(first, F.date_add(first, batch_days - 1))
    for day in days:
        rows = spark.read.schema(GAME_EVENTS).parquet(f"{staged}/first_day={day}").where(of_batch(F.lit(day)))
        rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table_path)
        write_text(spark, mark_path, f"{end_of(day)}\n{staged}")
    if days:
        _add_waiting(spark.read.schema(GAME_EVENTS).parquet(staged).where(~of_batch(F.col("first_day").cast("date"))), table_path)
    write_text(spark, mark_path, end_of(last))
    discard(spark, staged)
    return len(days)

"""Event-log ingestion queries: the clean event table and the late-event merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..session import scratch_path
from ..sources.events import clean_events, merge_late_events, read_clean_events, write_clean_events, write_quarantine
from ..sources.tables import read_table


def ingest_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events, one row per event_uuid (its earliest received copy), every column as landed."""
    return clean_events(read_table(spark, data_dir, "game_events"))[0]


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by the ingest, with the reason."""
    return clean_events(read_table(spark, data_dir, "game_events"))[1]


def run_ingest(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the clean table (partitioned by event name and date) and the quarantine."""
    clean, quarantine = clean_events(read_table(spark, data_dir, "game_events"))
    write_clean_events(clean, table_path)
    write_quarantine(quarantine, quarantine_path)


def merged_game_events(spark: SparkSession, data_dir: str, work_dir: str | None = None, batch_days: int = 1) -> DataFrame:
    """The clean table built by merging the raw log one received day at a time, read back.

    ``work_dir`` holds the table, quarantine and progress mark; by default a new
    folder under the session's checkpoint folder.  Calling again with the same
    folder resumes from the mark.
    """
    if work_dir is None:
        work_dir = scratch_path(spark, "event-merge")
    work_dir = work_dir.rstrip("/")
    table = f"{work_dir}/events"
    merge_late_events(spark, read_table(spark, data_dir, "game_events"), table, f"{work_dir}/quarantine",
                      f"{work_dir}/mark.txt", batch_days)
    return read_clean_events(spark, table)


# ---------------------------------------------------------------------------
# Plain-SQL definitions (DuckDB dialect).
# ---------------------------------------------------------------------------

_VALID = ("event_date IS NOT NULL AND event_name IN (" + ", ".join(f"'{n}'" for n in config.EVENT_NAMES) + ")")

INGEST_GAME_EVENTS_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY received_time, account_id NULLS FIRST, event_name NULLS FIRST, event_time NULLS FIRST, event_date NULLS FIRST, os NULLS FIRST, pay_enter_name NULLS FIRST, payment_type NULLS FIRST, net_amount NULLS FIRST, is_true NULLS FIRST, withdraw_id NULLS FIRST, amount NULLS FIRST, withdraw_fee NULLS FIRST, game_id NULLS FIRST, coin_change NULLS FIRST, bonus_change NULLS FIRST, money_change NULLS FIRST, revenue NULLS FIRST) AS rn
  FROM game_events WHERE {_VALID}
) WHERE rn = 1"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH e AS ({INGEST_GAME_EVENTS_SQL}),
l AS (SELECT event_date, epoch_us(received_time) - epoch_us(event_time) AS lag FROM e)
SELECT event_date, CASE WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN '1h_1d'
                        WHEN lag < 604800000000 THEN '1d_7d' ELSE 'over_7d' END AS band, count(*) AS events
FROM l GROUP BY ALL"""

"""Validate landed files without loading them. Each check takes a DataFrame of raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import total
from countinghouse.functions.entries import latest_date
from countinghouse.operators.cleaning import corrected_date, shift_dates
from countinghouse.operators.history import prune_history
from countinghouse.operators.joins import count_copies, lookup_join, union_by_name
from countinghouse.schemas import BASE_TABLES, LEDGER, BaseTable
from countinghouse.sources.delimited import (
    FileLayout,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from countinghouse.sources.landing import filter_lines_for_table
from countinghouse.sources.scratch import materialize


def parse_deliveries(lines: DataFrame, table: BaseTable) -> DataFrame:
    """Select the lines delivered for `table` and parse them against its schema."""
    return parse_lines(filter_lines_for_table(lines, table), FileLayout(table.schema))


def find_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation for their folder's table, with the rejection reason."""
    return union_by_name(
        get_rejected_lines(parse_deliveries(lines, table)).select(
            "file_path",
            "line_no",
            F.lit(table.name).alias("table_name"),
            "reason",
            "line_text",
        )
        for table in BASE_TABLES
    )


def late_delivery_report(
    lines: DataFrame, ledger: DataFrame, grace_days: int = 7
) -> DataFrame:
    """Count the accepted, late-arriving and redelivered rows in each ledger file.

    `known_through` is the high watermark when a file landed: the latest corrected date in the
    loaded ledger and all earlier files. A row is late if it is more than `grace_days` older.
    """
    accepted_rows = get_accepted_lines(parse_deliveries(lines, LEDGER)).select(
        "file_path", _entry_struct(), corrected_date().alias("date")
    )
    file_arrivals = (
        filter_lines_for_table(lines, LEDGER)
        .groupBy("file_path")
        .agg(F.max("arrived_at").alias("landed_at"))
    )
    delivered = materialize(
        lookup_join(
            count_copies(accepted_rows, *accepted_rows.columns),
            file_arrivals,
            ["file_path"],
        ),
        "delivered",
    )
    daily_counts = (
        _flag_redelivered(delivered, ledger)
        .groupBy("file_path", "date", "is_resent")
        .agg(F.sum("copies").alias("rows"))
    )
    is_late = F.datediff("known_through", "date") > grace_days
    return (
        daily_counts.join(
            _with_high_watermark(file_arrivals, delivered, ledger), "file_path"
        )
        .groupBy("file_path")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("known_through").alias("known_through"),
            total(F.when(is_late, F.col("rows"))).alias("late_count"),
            total(F.when(F.col("is_resent"), F.col("rows"))).alias("resent_count"),
        )
    )


def _entry_struct() -> Column:
    return F.struct(*LEDGER.columns).alias("entry")


def _flag_redelivered(delivered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `is_resent` flag for entries already in the ledger or in an earlier file."""
    pruned_ledger = prune_history(ledger, delivered.select("entry.*"), LEDGER.columns)
    first_deliveries = (
        union_by_name(
            [
                delivered.select("entry", "landed_at"),
                pruned_ledger.select(_entry_struct()),
            ]
        )
        .groupBy("entry")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.bool_or(F.col("landed_at").isNull()).alias("in_ledger"),
        )
        .filter(F.col("first_landed_at").isNotNull())
    )
    is_resent = F.col("in_ledger") | (F.col("first_landed_at") < F.col("landed_at"))
    return lookup_join(delivered, first_deliveries, ["entry"]).withColumn(
        "is_resent", is_resent
    )


def _with_high_watermark(
    file_arrivals: DataFrame, delivered: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add each file's high watermark: the latest date loaded or delivered before its `landed_at`.

    Scans an array with one first-seen timestamp per calendar day, because a running maximum would
    have to sort all files in a single task.
    """
    first_seen_by_date = (
        delivered.groupBy("date")
        .agg(F.min("landed_at").alias("moment"))
        .select(F.collect_list(F.struct("date", "moment")))
    )
    seen_days = F.filter("days", lambda day: day["moment"] < F.col("landed_at"))
    high_watermark = F.greatest(
        F.array_max(seen_days["date"]), latest_date(shift_dates(ledger))
    )
    return file_arrivals.withColumn("days", first_seen_by_date.scalar()).select(
        "file_path", high_watermark.alias("known_through")
    )

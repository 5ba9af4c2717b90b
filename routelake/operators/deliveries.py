"""Audits of delivered flight batches for duplicate, incomplete and late-arriving records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.schemas import LINE_KEY

LATE_AFTER_HOURS = 24


def is_late() -> Column:
    """Return whether a line was delivered over a day after departure; null if ``flight_ts`` is null."""
    return F.expr(f"batch_ts > flight_ts + INTERVAL {LATE_AFTER_HOURS} HOURS")


def delivery_audit(deliveries: DataFrame) -> DataFrame:
    """Count distinct lines, duplicate rows, and missing, incomplete and late lines per batch.

    Line numbers start at 1, so ``absent_lines`` counts the gaps below the highest line number.
    ``incomplete_lines`` have null stops or price, which causes an append load to reject the batch.
    """
    line_counts = deliveries.groupBy(
        *LINE_KEY,
        F.expr("stops IS NULL OR price IS NULL AS incomplete"),
        is_late().alias("late"),
    ).count()
    return line_counts.groupBy("batch_id").agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(count - 1) AS resent_rows"),
        F.expr("greatest(max(line_no), 0) - count_if(line_no > 0) AS absent_lines"),
        F.count_if("incomplete").alias("incomplete_lines"),
        F.count_if("late").alias("late_lines"),
    )


def filing_delays(deliveries: DataFrame) -> DataFrame:
    """Count lines by departure month and delivery delay in calendar days, with the cumulative share.

    Shows how long late-arriving data keeps changing a month's totals. Resent lines are deduplicated.
    """
    line_delays = deliveries.filter("flight_ts IS NOT NULL").selectExpr(
        *LINE_KEY,
        "trunc(date(flight_ts), 'month') AS month",
        "datediff(date(batch_ts), date(flight_ts)) AS days",
    )
    running_total = "sum(lines) OVER (PARTITION BY month ORDER BY days)"
    return (
        line_delays.distinct()
        .groupBy("month", "days")
        .agg(F.count("*").alias("lines"))
        .selectExpr(
            "*",
            f"{running_total} / sum(lines) OVER (PARTITION BY month) AS share_filed",
        )
    )

"""The standard reports, computed from one persisted star schema and combined into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)

from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.operators.counts import COUNT
from sleetmart.operators.keys import assign_keys
from sleetmart.operators.rows import union_all
from sleetmart.reports import olap

STANDARD_REPORTS = (
    olap.rollup_street,
    olap.rollup_neighbourhood,
    olap.rollup_city,
    olap.drill_year,
    olap.drill_month,
    olap.drill_day,
    olap.drill_hour,
    olap.slice_neighbourhood_years,
    olap.slice_weekdays,
    olap.slice_monday_hours,
    olap.dice_clear_weather,
    olap.dice_fatal_dark_humid,
    olap.top_neighbourhoods,
    olap.top_year,
    olap.bottom_neighbourhoods,
    olap.bottom_months,
)

# Name prefixes of the reports that are already sorted by count.
RANKED_REPORT_PREFIXES = ("rollup_", "top_", "bottom_")


def standard_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Run all sixteen standard reports and return one row per report and group. Raw tables are loaded once, up front.

    ``group_values`` maps each grouping column to its value as a string. ``row_no`` starts at 1 and follows the
    report's sort order, or the grouping columns if the report is unsorted.
    """
    root = open_mart(spark, folder).stored().root.path
    reports = (
        _as_pack_rows(index, job.__name__, job(spark, root))
        for index, job in enumerate(STANDARD_REPORTS)
    )
    keyed_df = checkpoint(
        assign_keys(
            checkpoint(union_all(reports)),
            "place",
            "position",
            section=col("report_no"),
        )
    )
    offsets_df = keyed_df.groupBy("report_no").agg(F.min("place").alias("first_place"))
    joined_df = keyed_df.join(broadcast(offsets_df), "report_no")
    return joined_df.selectExpr(
        "report", "place - first_place + 1 AS row_no", "group_values", COUNT
    )


def _as_pack_rows(report_no: int, report_name: str, counts_df: DataFrame) -> DataFrame:
    group_cols = [name for name in counts_df.columns if name != COUNT]
    group_values = map_from_arrays(
        lit(group_cols), array(*(col(name).cast("string") for name in group_cols))
    )
    return (
        counts_df
        if report_name.startswith(RANKED_REPORT_PREFIXES)
        else counts_df.orderBy(*group_cols)
    ).select(
        lit(report_no).alias("report_no"),
        lit(report_name).alias("report"),
        monotonically_increasing_id().alias("position"),
        group_values.alias("group_values"),
        COUNT,
    )

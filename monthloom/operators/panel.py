"""Dense entity-by-day panels and the time features computed on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.operators.calendar import DaySpan


def densify(
    daily_df: DataFrame,
    entities_df: DataFrame,
    entity_column: str,
    date_column: str,
    date_range: DaySpan,
) -> DataFrame:
    """Return one row per entity and day, filling missing measures with 0.

    ``daily_df`` has one row per entity and day with activity, so cost scales with entities and
    days rather than events. Entities are repartitioned across the cores before their dates are
    generated, which also gives the partitioning that ``with_time_features`` needs.
    """
    num_partitions = daily_df.sparkSession.sparkContext.defaultParallelism
    grid_df = entities_df.repartition(num_partitions, entity_column).withColumn(
        date_column, date_range.each_day()
    )
    measures = [
        column
        for column in daily_df.columns
        if column not in (entity_column, date_column)
    ]
    zero_filled = {measure: F.expr(f"coalesce(`{measure}`, 0)") for measure in measures}
    return grid_df.join(daily_df, [entity_column, date_column], "left").withColumns(
        zero_filled
    )


@dataclass(frozen=True)
class TimeFeatureSpec:
    """Lag offsets, rolling mean windows and lead offsets in days, with column name templates."""

    lags: tuple[int, ...] = (1, 7, 14, 28)
    means: tuple[int, ...] = (7, 28)
    leads: tuple[int, ...] = (3, 7)
    lag_name: str = "n_lag_{}"
    mean_name: str = "mean_{}d"
    lead_name: str = "n_lead_{}"


def with_time_features(
    panel_df: DataFrame,
    entity_column: str,
    date_column: str,
    value_column: str,
    spec: TimeFeatureSpec,
) -> DataFrame:
    """Add lags, rolling means and leads of ``value_column`` to a dense panel.

    Means exclude the current day and are rounded to three decimals. Features that need dates
    outside the panel are null. Each window partition is one entity, bounded by the date range.
    """
    window = f"PARTITION BY {entity_column} ORDER BY {date_column}"

    def rolling_mean_sql(days: int) -> str:
        sum_sql = f"sum({value_column}) OVER ({window} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"
        return f"IF(row_number() OVER ({window}) > {days}, round({sum_sql} / {days}, 3), NULL)"

    features = {
        **{
            spec.lag_name.format(k): f"lag({value_column}, {k}) OVER ({window})"
            for k in spec.lags
        },
        **{spec.mean_name.format(k): rolling_mean_sql(k) for k in spec.means},
        **{
            spec.lead_name.format(k): f"lead({value_column}, {k}) OVER ({window})"
            for k in spec.leads
        },
    }
    return panel_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in features.items())
    )

"""Per-city analyses for the report and charts, computed from mergeable partial aggregates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_number, round_mean
from meteospark.functions.times import day_night, is_daytime
from meteospark.session import materialize

METRICS = ("temperature", "humidity", "wind_speed")

# Means that differ by less than this are treated as a tie.
TIE_TOLERANCE = 1e-9

_GROUP_KEYS = ("city_name", "weather_condition", "day_night", "rainy_date")
_AVG_EXPRS = {
    "temperature": "nanvl(temperature, NULL)",
    "humidity": "double(humidity)",
    "wind_speed": "nanvl(wind_speed, NULL)",
    "clouds": "nanvl(clouds, NULL)",
    "spread": "nanvl(temp_max - temp_min, NULL)",
}
_SUM_EXPRS = {
    "readings": "1L",
    **{f"{name}_sum": expr for name, expr in _AVG_EXPRS.items()},
    **{
        f"{name}_count": f"bigint({expr} IS NOT NULL)"
        for name, expr in _AVG_EXPRS.items()
    },
}
_MAX_EXPRS = {
    f"max_{name}": _AVG_EXPRS[name] for name in ("temperature", "wind_speed")
} | {"max_rain": "rain"}


@dataclass(frozen=True)
class PartialAggregates:
    """Partial sums, counts and maxima of the wide table, with NaN treated as missing.

    Each analysis returns the same result before and after ``compacted``. Without compaction, an analysis reads only
    the columns it needs. Jobs that run several should compact first so that the wide table is scanned only once.

    Cities are grouped by exact name, and rows with a null name are excluded from per-city results.
    Duplicate readings and ingestion defaults such as -273.15 degrees Celsius are not filtered out.
    """

    rows: DataFrame

    @classmethod
    def of(cls, wide: DataFrame) -> PartialAggregates:
        """Create one partial aggregate per row of the wide table."""
        labelled_df = wide.withColumn(
            "day_night", day_night(is_daytime(F.hour("observation_time")))
        )
        labelled_df = labelled_df.selectExpr(
            "*", "IF(nanvl(rain, 0) > 0, date(observation_time), NULL) AS rainy_date"
        )
        return cls(
            labelled_df.selectExpr(
                *_GROUP_KEYS,
                *(
                    f"{expr} AS {name}"
                    for name, expr in (_SUM_EXPRS | _MAX_EXPRS).items()
                ),
            )
        )

    def compacted(self) -> PartialAggregates:
        """Merge partial aggregates with the same grouping keys and materialize the small result for reuse."""
        agg_exprs = [f"sum({name}) AS {name}" for name in _SUM_EXPRS] + [
            f"max({name}) AS {name}" for name in _MAX_EXPRS
        ]
        return PartialAggregates(
            materialize(self.rows.groupBy(*_GROUP_KEYS).agg(*map(F.expr, agg_exprs)))
        )

    def peaks(self) -> tuple[float | None, float | None]:
        """Return the maximum temperature and maximum wind speed across all rows."""
        return tuple(
            self.rows.selectExpr("max(max_temperature)", "max(max_wind_speed)").first()
        )

    def distinct_conditions(self) -> DataFrame:
        """Return one row with the distinct condition count, or no rows if the count is zero."""
        return self.rows.selectExpr(
            "count(DISTINCT weather_condition) AS condition_count"
        ).filter("condition_count > 0")

    def condition_counts(self) -> DataFrame:
        """Count readings per city and condition."""
        return self._grouped(
            ["city_name", "weather_condition"], count=F.sum("readings")
        )

    def most_common_condition(self) -> DataFrame:
        """Return the most frequent condition per city, including ties."""
        rank = F.dense_rank().over(
            Window.partitionBy("city_name").orderBy(F.desc("count"))
        )
        return (
            self.condition_counts()
            .withColumn("rank", rank)
            .filter("rank = 1")
            .drop("rank")
        )

    def condition_mix(self) -> DataFrame:
        """Return the count, share and dense rank of each condition per city."""
        city_window = Window.partitionBy("city_name")
        return self.condition_counts().withColumns(
            {
                "share": F.col("count") / F.sum("count").over(city_window),
                "condition_rank": F.dense_rank().over(
                    city_window.orderBy(F.desc("count"))
                ),
            }
        )

    def condition_distribution(self) -> DataFrame:
        """Return the count and percentage of each condition across all cities."""
        counts_df = self._grouped(["weather_condition"], count=F.sum("readings"))
        shares_df = counts_df.withColumn(
            "share_pct",
            100 * F.col("count") / counts_df.selectExpr("sum(count)").scalar(),
        )
        return shares_df.withColumn("share_pct", F.bround("share_pct", 1))

    def avg_temperature(self) -> DataFrame:
        """Return the mean temperature per city."""
        return self._grouped(
            ["city_name"], avg_temperature=round_mean(_mean("temperature"))
        )

    def metrics_comparison(self) -> DataFrame:
        """Return the mean temperature, humidity and wind speed per city."""
        means = {f"avg_{name}": round_mean(_mean(name)) for name in METRICS}
        return self._grouped(["city_name"], **means)

    def day_night_temperature(self) -> DataFrame:
        """Return the mean daytime and nighttime temperature per city."""
        return self._grouped(
            ["city_name", "day_night"], avg_temperature=round_mean(_mean("temperature"))
        )

    def avg_cloud_coverage(self) -> DataFrame:
        """Return the mean cloud coverage per city."""
        return self._grouped(
            ["city_name"], avg_cloud_coverage=round_mean(_mean("clouds"))
        )

    def max_wind_per_city(self) -> DataFrame:
        """Return the maximum wind speed per city."""
        return self._grouped(["city_name"], max_wind_speed=F.max("max_wind_speed"))

    def rainy_days(self) -> DataFrame:
        """Count distinct rainy dates per city, omitting cities with no rain."""
        # The rainy_date check is sufficient and excludes NaN. The max_rain filter is for Parquet predicate pushdown.
        rainy_df = self.rows.filter(
            "city_name IS NOT NULL AND max_rain > 0 AND rainy_date IS NOT NULL"
        )
        return rainy_df.groupBy("city_name").agg(
            F.countDistinct("rainy_date").alias("rainy_days")
        )

    def temp_variation(self) -> DataFrame:
        """Return the mean per-reading temperature range (``temp_max - temp_min``) for each city."""
        return self._grouped(["city_name"], temp_variation=_mean("spread"))

    def highest_temp_variation(self) -> DataFrame:
        """Return the city with the largest mean temperature range, or no rows if there is a tie."""
        sort_order = F.desc("temp_variation")
        top_two_df = (
            self.temp_variation()
            .filter(is_number(F.col("temp_variation")))
            .orderBy(sort_order)
            .limit(2)
        )
        top_city_df = top_two_df.selectExpr(
            "max_by(city_name, temp_variation) AS city_name",
            "max(temp_variation) AS temp_variation",
            f"count(*) = 1 OR nanvl(max(temp_variation) - min(temp_variation), 0) >= {TIE_TOLERANCE} AS alone",
        )
        return top_city_df.filter("alone").drop("alone")

    def _grouped(self, keys: list[str], **agg_exprs: Column) -> DataFrame:
        non_null_df = self.rows.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in keys)
        )
        return non_null_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )


def metrics_by_latest_name(records_df: DataFrame, predicate: Column) -> DataFrame:
    """Compute the metrics comparison for records matching the predicate, grouped by each city's latest name.

    The name comes from the city's last ingested record, even if that record does not match. A single aggregation by
    city ID computes both the name and the partial aggregates, avoiding a second scan and a join.
    """
    sum_exprs = {
        name: expr
        for name, expr in _SUM_EXPRS.items()
        if name == "readings" or name.startswith(METRICS)
    }
    city_totals_df = records_df.groupBy("city_id").agg(
        F.max_by("city_name", "ingest_seq").alias("city_name"),
        *(
            F.sum(F.when(predicate, F.expr(expr))).alias(name)
            for name, expr in sum_exprs.items()
        ),
    )
    return PartialAggregates(city_totals_df.filter("readings > 0")).metrics_comparison()


def _mean(metric: str) -> Column:
    return F.expr(f"try_divide(sum({metric}_sum), sum({metric}_count))")

"""Hour-by-hour analyses of the current readings.

* :func:`complete_hourly_series` - every zone's hours with short gaps filled.
* :func:`low_carbon_windows` - each zone's cleanest hours of every day.
* :func:`forecast_intensity` - carbon intensity by zone, season and hour, set beside what was measured.
* :func:`estimation_accuracy` - how far estimates lay from the values measured later.
* :func:`yearly_stats_history` - how the yearly figures read after every month of landings.
* :func:`load_shifting` - what a movable load gains between every two countries.
* :func:`unusual_readings` - readings that do not fit the days around them.

The windows run over the distinct hours of one zone, a number bounded by the
time covered, never over landed rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats.functions.measures import exact_mean, mean_from_parts, rest_sql, units_sql
from gridstats.functions.timeparse import hour_number, on_full_hour, parse_reading_time, year_month_label, year_of
from gridstats.operators.latest import latest_per_key
from gridstats.operators.summaries import REPORT_MEASURES
from gridstats.plans.curation import CURRENT_KEY, VERSION_ORDER, current_values, zones_table
from gridstats.plans.reports import readings_table

MEASURES = {"co2": "co2_intensity_direct", "cfe": "cfe_pct"}


def complete_hourly_series(readings: DataFrame, max_gap: int = 6) -> DataFrame:
    """Hourly series per zone with gaps of up to ``max_gap`` hours filled on a straight line.

    A missing or null value is filled when at most ``max_gap`` hours lie
    between the zone's nearest values on either side, and marked as filled;
    otherwise it is null.  Longer runs of missing hours stay missing.
    """
    hours = current_values(readings, *MEASURES.values()).where(on_full_hour("ts")).withColumn("hour", hour_number("ts"))
    order = Window.partitionBy("zone_id").orderBy("hour")
    # Hours are distinct, so values near enough to fill from are within this many rows.
    upto, after = order.rowsBetween(-max_gap - 1, 0), order.rowsBetween(1, max_gap + 1)
    missing = F.lead("hour").over(order) - F.col("hour") - 1
    ends = []
    for name, source in MEASURES.items():
        held = F.when(F.col(source).isNotNull(), F.struct("hour", F.col(source).alias("value")))
        ends += [F.last(held, ignorenulls=True).over(upto).alias(f"{name}_before"), F.first(held, ignorenulls=True).over(after).alias(f"{name}_after")]
    known = hours.select("*", F.when(missing <= max_gap, missing).otherwise(0).alias("missing"), *ends)
    every = known.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("missing", F.lit(0)).cast("bigint"))))

    def value(name: str) -> tuple[Column, Column]:
        own = F.when(F.col("step") == 0, F.col(MEASURES[name]))
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        apart = after["hour"] - before["hour"]
        at = (F.col("hour") + F.col("step") - before["hour"]) / apart
        line = F.when(apart - 1 <= max_gap, before["value"] + (after["value"] - before["value"]) * at)
        return F.coalesce(own, line), own.isNull() & line.isNotNull()

    (co2, co2_filled), (cfe, cfe_filled) = value("co2"), value("cfe")
    return every.select(
        "zone_id",
        F.expr("ts + make_dt_interval(0, CAST(step AS INT))").alias("ts"),
        co2.alias("co2_intensity"),
        cfe.alias("cfe_pct"),
        co2_filled.alias("co2_filled"),
        cfe_filled.alias("cfe_filled"),
    )


def run_complete_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_hourly_series(readings_table(spark, tables_dir))


def low_carbon_windows(readings: DataFrame, hours: int = 4) -> DataFrame:
    """Per zone and UTC day the ``hours`` consecutive hours of lowest mean intensity, and the highest such mean.

    A window belongs to the day of its first hour.  Of windows equal to six
    decimals the earliest counts.
    """
    known = current_values(readings, "co2_intensity_direct").where(on_full_hour("ts") & F.col("co2_intensity_direct").isNotNull())
    order = Window.partitionBy("zone_id").orderBy("hour")
    ahead = order.rowsBetween(0, hours - 1)
    windows = known.withColumn("hour", hour_number("ts")).select(
        "zone_id", "ts", F.avg("co2_intensity_direct").over(ahead).alias("mean"), (F.lead("hour", hours - 1).over(order) - F.col("hour")).alias("span")
    )
    best = F.min(F.struct(F.round("mean", 6).alias("rounded"), "ts", "mean")).alias("best")
    per_day = windows.where(F.col("span") == hours - 1).groupBy("zone_id", F.col("ts").cast("date").alias("day")).agg(best, F.max("mean").alias("highest_avg"))
    # Means equal to six decimals can differ beyond them; the highest is never below the window's own.
    return per_day.select("zone_id", "day", F.col("best.ts").alias("window_start"), F.col("best.mean").alias("lowest_avg"), "highest_avg")


def run_low_carbon_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return low_carbon_windows(readings_table(spark, tables_dir))


def forecast_intensity(readings: DataFrame, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Forecast of every zone-hour from ``cutoff`` on, learned from earlier hours only, beside the actual value.

    A forecast is the zone's own level times what all zones share: the course
    over month of the year and hour of the day, and the yearly trend.  A zone
    known for a few weeks only so still gets a whole year.  The forecast is
    null for a zone without any earlier value.
    """
    current = current_values(readings, "co2_intensity_direct").withColumnRenamed("co2_intensity_direct", "actual")
    keyed = current.select("*", F.year("ts").alias("year"), F.month("ts").alias("month"), F.hour("ts").alias("hour"))
    past = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
    learned = keyed.where(past & F.col("actual").isNotNull() & ~F.isnan("actual"))
    cells = learned.groupBy("zone_id", "year", "month", "hour").agg(F.sum("actual").alias("total"), F.count("actual").alias("n"))
    means = cells.groupBy("zone_id").agg((F.sum("total") / F.sum("n")).alias("zone_mean"))
    beside = cells.join(means, "zone_id").withColumn("plain", F.col("n") * F.col("zone_mean"))
    course = beside.groupBy("month", "hour").agg(F.try_divide(F.sum("total"), F.sum("plain")).alias("course"))
    shaped = beside.join(course, ["month", "hour"])
    years = shaped.groupBy("year").agg(F.try_divide(F.sum("total"), F.sum(F.col("plain") * F.col("course"))).alias("ratio"))
    # One number: the change of the logarithm from year to year.
    slope = years.where("ratio > 0").agg(F.regr_slope(F.ln("ratio"), F.col("year"))).first()[0] or 0.0
    trend = F.exp(F.lit(slope) * (F.col("year") - int(cutoff[:4])))
    levels = shaped.groupBy("zone_id", "zone_mean").agg(F.try_divide(F.sum("total"), F.sum(F.col("n") * F.col("course") * trend)).alias("level"))
    rows = keyed.where(~past).join(levels, "zone_id", "left").join(course, ["month", "hour"], "left")
    forecast = F.coalesce(F.col("level") * F.coalesce("course", F.lit(1.0)) * trend, "zone_mean")
    return rows.select("zone_id", "ts", "actual", F.when(F.col("zone_mean").isNotNull(), F.greatest(forecast, F.lit(0.0))).alias("forecast"))


def run_forecast_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_intensity(readings_table(spark, tables_dir))


def estimation_accuracy(readings: DataFrame) -> DataFrame:
    """Per estimation method the mean and mean absolute error of estimates that measured values replaced.

    An error is the estimate minus the current value of its zone-hour.  A
    line landed several times counts once.
    """
    line = ["source_file", "line_no"]
    timed = readings.select("zone_id", parse_reading_time("datetime_utc").alias("ts"), *line, "estimation_method", "is_estimated", *MEASURES.values())
    estimates = timed.where("ts IS NOT NULL AND is_estimated").dropDuplicates(line).alias("e")
    measured = current_values(readings, "is_estimated", *MEASURES.values()).where("NOT is_estimated").alias("m")
    same = F.col("e.zone_id").eqNullSafe(F.col("m.zone_id")) & (F.col("e.ts") == F.col("m.ts"))
    errors = [(F.col(f"e.{source}") - F.col(f"m.{source}")).alias(name) for name, source in MEASURES.items()]
    means = [mean.alias(f"{name}_{kind}_avg") for name in MEASURES for kind, mean in (("error", F.avg(name)), ("abs_error", F.avg(F.abs(name))))]
    pairs = estimates.join(measured, same).select("e.estimation_method", *errors)
    return pairs.groupBy("estimation_method").agg(F.count(F.lit(1)).alias("pairs"), *means)


def run_estimation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimation_accuracy(readings_table(spark, tables_dir))


def yearly_stats_history(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly figures per catalogue country as they stood at the end of every month with landings.

    A reading counts from the month it landed until a later month brings a
    newer version of its zone-hour.  Adding it in the one month and taking it
    away in the other gives the changes of each month; their running sums are
    the figures.  No month reads the readings again.
    """
    landed = year_month_label("ingested_at").alias("landed_month")
    timed = readings.select("zone_id", parse_reading_time("datetime_utc").alias("ts"), landed, *VERSION_ORDER, *MEASURES.values())
    versions = latest_per_key(timed.where("ts IS NOT NULL"), [*CURRENT_KEY, "landed_month"], VERSION_ORDER)
    replaced = F.lead("landed_month").over(Window.partitionBy(*CURRENT_KEY).orderBy("landed_month"))
    counted = F.filter(
        F.array(F.struct(F.col("landed_month").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign"))),
        lambda change: change["month"].isNotNull(),
    )
    changes = versions.withColumn("replaced", replaced).select("zone_id", year_of("ts").alias("year"), F.inline(counted), *MEASURES.values())
    parts = {"readings": "sign"}
    for name, source in MEASURES.items():
        parts |= {f"{name}_units": f"sign * {units_sql(source)}", f"{name}_rest": f"sign * {rest_sql(source)}", f"{name}_n": f"IF({source} IS NULL, 0, sign)"}
    sums = lambda df, keys: df.groupBy(*keys).agg(*[F.sum(part).alias(part) for part in parts])
    # Summed per zone before its country is looked up.
    per_zone = sums(changes.select("zone_id", "year", "month", *[F.expr(e).alias(part) for part, e in parts.items()]), ["zone_id", "year", "month"])
    per_country = sums(per_zone.join(zones.select("zone_id", "country"), "zone_id", "left"), ["country", "year", "month"])
    so_far = Window.partitionBy("country", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_country.select("country", "year", F.col("month").alias("landed_month"), *[F.sum(part).over(so_far).alias(part) for part in parts])
    return running.select(
        "country", "year", "landed_month", "readings", mean_from_parts("co2").alias("co2_intensity_avg"), mean_from_parts("cfe").alias("cfe_pct_avg")
    )


def run_yearly_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_stats_history(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


def load_shifting(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """What a load gains by running in the cleaner of two countries at every hour, for every two countries.

    A country's intensity at a time is the mean over its zones, as listed in
    ``zones``.  Readings are reduced to one row per country and time before
    countries meet, and each pair is summed up where it is formed.
    """
    current = current_values(readings, "co2_intensity_direct").where("co2_intensity_direct IS NOT NULL")
    by_country = current.join(zones.select("zone_id", "country"), "zone_id").groupBy("country", "ts").agg(exact_mean("co2_intensity_direct").alias("co2"))
    a, b = (by_country.select("ts", F.col("country").alias(f"country_{side}"), F.col("co2").alias(side)) for side in "ab")
    return (
        a.join(b, "ts")
        .where("country_a < country_b")
        .groupBy("country_a", "country_b")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg("a").alias("co2_avg_a"),
            F.avg("b").alias("co2_avg_b"),
            F.avg(F.least("a", "b")).alias("shifted_avg"),
            F.count_if(F.round("a", 6) < F.round("b", 6)).alias("a_cleaner_hours"),
        )
    )


def run_load_shifting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_shifting(readings_table(spark, tables_dir), zones_table(spark, tables_dir))


def medians_around(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Medians of the ``size`` values from each place ``first`` on, and the median distances of these values from them."""
    usual, spread = np.empty(len(first)), np.empty(len(first))
    for n in np.unique(size):
        places = np.flatnonzero(size == n)
        for some in np.array_split(places, -(-len(places) * n // (1 << 20))):
            near = np.sort(values[first[some, None] + np.arange(n)], axis=1)
            ranks = (n - 1) // 2, n // 2  # the two middle ones
            middle = (near[:, ranks[0]] + near[:, ranks[1]]) / 2
            usual[some], m = middle, middle[:, None]
            # In sorted values those nearest to the median stand together, so the next distance is that of the closest such run.
            runs = [np.fmin.reduce(np.maximum(m - near[:, : n - k], near[:, k:] - m), axis=1) for k in ranks]
            spread[some] = (runs[0] + runs[1]) / 2
    return usual, spread


def _far_values(rows: pa.Table, reach: int, factor: float, fewest: int) -> pa.Table:
    """The own values of a zone's span of time that lie far from the median around them."""
    found = []
    for metric, source in REPORT_MEASURES.items():
        known = rows.filter(pc.is_valid(rows[source])).sort_by("at")
        at, values = known["at"].to_numpy(), known[source].to_numpy()
        first = np.searchsorted(at, at - reach)
        size = np.searchsorted(at, at + reach, side="right") - first
        judged = np.flatnonzero(known["own"].to_numpy() & (size >= fewest))
        usual, spread = medians_around(values, first[judged], size[judged])
        far = ~(np.abs(values[judged] - usual) <= factor * spread)
        part = known.take(judged[far])
        columns = [part["zone_id"], part["ts"], pa.array([metric] * len(part), part["zone_id"].type), part[source], pa.array(usual[far]), pa.array(spread[far])]
        found.append(pa.table(columns, ["zone_id", "ts", "metric", "value", "usual", "spread"]))
    return pa.concat_tables(found)


def unusual_readings(readings: DataFrame, reach: int = 72, factor: float = 4.5, fewest: int = 24) -> DataFrame:
    """Current values far from the median of the ``reach`` hours before and after them.

    Far means by more than ``factor`` times the median distance from that
    median, which a few wrong values do not move.  Values with fewer than
    ``fewest`` values around them, their own included, are not judged.

    A zone's readings are dealt into spans of time.  Those within reach of a
    border take part in the next span, too, where they are not judged.
    """
    seconds = hour_number("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    near, span = reach * 3600, 64 * max(reach, 1) * 3600
    number = lambda at: F.floor(at / span)
    values = current_values(readings, *REPORT_MEASURES.values()).withColumn("at", seconds)
    spans = values.withColumn("span", F.explode(F.sequence(number(F.col("at") - near), number(F.col("at") + near))))
    dealt = spans.withColumn("own", F.col("span") == number(F.col("at")))
    schema = "zone_id string, ts timestamp_ntz, metric string, value double, usual double, spread double"
    far = dealt.groupBy("zone_id", "span").applyInArrow(lambda rows: _far_values(rows, near, factor, fewest), schema)
    return far.where(F.round(F.abs(F.col("value") - F.col("usual")), 6) > F.round(F.lit(factor) * F.col("spread"), 6))


def run_unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_readings(readings_table(spark, tables_dir))

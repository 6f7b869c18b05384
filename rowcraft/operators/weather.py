"""Station readings: per-station extremes, monthly maxima, daily ranges, quantiles
and a quality split.  Values are tenths of a degree Celsius for TMAX/TMIN and
tenths of a millimetre for PRCP."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.functions.formatting import report_line
from rowcraft.functions.units import tenths_celsius_to_fahrenheit as to_f


def readings_of_type(weather: DataFrame, entry_type: str) -> DataFrame:
    """[station_id, obs_date, value] of one entry type, matched exactly."""
    return weather.where(F.col("entry_type") == entry_type).select("station_id", "obs_date", "value")


def max_temperature_by_station(weather: DataFrame) -> DataFrame:
    """[station_id, max_temp_f, line]: hottest TMAX per station in Fahrenheit, by station."""
    agg = readings_of_type(weather, "TMAX").groupBy("station_id").agg(F.max("value").alias("_v"))
    f = to_f(F.col("_v"))
    line = report_line("%s max temperature: %.2f F", F.col("station_id"), f)
    return agg.select("station_id", f.alias("max_temp_f"), line.alias("line")).orderBy("station_id")


def max_precipitation_by_station(weather: DataFrame) -> DataFrame:
    """[station_id, max_prcp, line]: largest raw PRCP value per station, by station."""
    agg = readings_of_type(weather, "PRCP").groupBy("station_id").agg(F.max("value").alias("max_prcp"))
    line = report_line("%s max precipitation: %d", F.col("station_id"), F.col("max_prcp"))
    return agg.select("station_id", "max_prcp", line.alias("line")).orderBy("station_id")


def temperature_extremes(weather: DataFrame) -> DataFrame:
    """[station_id, min_temp_f, max_temp_f]: coldest TMIN and hottest TMAX per station."""
    rows = weather.where(F.col("entry_type").isin("TMIN", "TMAX"))
    agg = rows.groupBy("station_id").agg(
        F.min(F.when(F.col("entry_type") == "TMIN", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("entry_type") == "TMAX", F.col("value"))).alias("_hi"),
    )
    return agg.select("station_id", to_f(F.col("_lo")).alias("min_temp_f"), to_f(F.col("_hi")).alias("max_temp_f"))


def monthly_max(weather: DataFrame) -> DataFrame:
    """[station_id, month, max_temp_f, n_days] from TMAX rows; month is YYYYMM."""
    rows = readings_of_type(weather, "TMAX").withColumn("month", F.substring("obs_date", 1, 6))
    agg = rows.groupBy("station_id", "month").agg(
        F.max("value").alias("_v"), F.countDistinct("obs_date").alias("n_days")
    )
    return agg.select("station_id", "month", to_f(F.col("_v")).alias("max_temp_f"), "n_days")


def daily_range(weather: DataFrame) -> DataFrame:
    """[station_id, obs_date, tmax, tmin, range_c] for days with both a TMAX and a TMIN."""
    rows = weather.where(F.col("entry_type").isin("TMIN", "TMAX"))
    agg = rows.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("entry_type") == "TMAX", F.col("value"))).alias("tmax"),
        F.max(F.when(F.col("entry_type") == "TMIN", F.col("value"))).alias("tmin"),
    )
    both = agg.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.withColumn("range_c", (F.col("tmax") - F.col("tmin")).cast("double") / F.lit(10.0))


def temperature_quantiles(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """[station_id, n, p50, p90] of TMAX values; rank error at most n / accuracy."""
    agg = readings_of_type(weather, "TMAX").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("station_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def quality_split(weather: DataFrame, run: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their ``reason``); together they are all rows.

    A row with a quality flag is quarantined as 'quality_flag'.  Of equal rows
    without one, the first is clean and the others are 'duplicate'.  Equal rows are
    counted, not collected; the surplus ones are written in runs of at most ``run``
    rows, which different tasks can take.
    """
    cols, unflagged = weather.columns, F.col("q_flag").isNull()
    groups = weather.where(unflagged).groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_more"))
    flagged = weather.where(~unflagged).withColumn("reason", F.lit("quality_flag"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_more"), F.lit(run).cast("long")))
    runs = groups.where(F.col("_more") > 0).withColumn("_first", first).repartition(*cols, "_first")
    last = F.least(F.col("_first") + (run - 1), F.col("_more"))
    surplus = runs.withColumn("_n", F.explode(F.sequence("_first", last))).select(*cols, F.lit("duplicate").alias("reason"))
    return groups.select(*cols), flagged.unionByName(surplus)


def quality_counts(clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """[station_id, n_clean, n_flagged, n_duplicate] from the two split tables."""
    c = clean.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_clean"))
    q = quarantined.groupBy("station_id").agg(
        F.count_if(F.col("reason") == "quality_flag").alias("n_flagged"),
        F.count_if(F.col("reason") == "duplicate").alias("n_duplicate"),
    )
    joined = c.join(q, "station_id", "full_outer")
    return joined.select(
        "station_id",
        F.coalesce("n_clean", F.lit(0)).alias("n_clean"),
        F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged"),
        F.coalesce("n_duplicate", F.lit(0)).cast("long").alias("n_duplicate"),
    )


def weekly_precipitation(weather: DataFrame) -> DataFrame:
    """[station_id, week_start, total_prcp, n_days]: PRCP summed per station and week (weeks start Monday).

    Copies of a day's reading are collapsed first (one value per station and
    day), so re-delivered rows do not inflate the totals.
    """
    daily = readings_of_type(weather, "PRCP").groupBy("station_id", "obs_date").agg(F.max("value").alias("_v"))
    week = F.date_trunc("week", F.to_date("obs_date", "yyyyMMdd")).cast("date")
    return daily.groupBy("station_id", week.alias("week_start")).agg(
        F.sum("_v").cast("long").alias("total_prcp"), F.count(F.lit(1)).alias("n_days")
    )


def heat_waves(weather: DataFrame, min_value: int = 300, min_days: int = 3) -> DataFrame:
    """[station_id, start_date, end_date, n_days, max_temp_f]: unbroken runs of days with a TMAX of ``min_value`` or more.

    Readings that failed a quality check and days that are not in the calendar do not
    count.  Consecutive days have equal differences between date and row number.
    """
    day = F.when(F.col("obs_date").rlike(r"^\d{8}$"), F.try_to_date("obs_date", "yyyyMMdd")).alias("day")
    tmax = weather.where((F.col("entry_type") == "TMAX") & F.col("q_flag").isNull() & (F.col("value") >= min_value))
    hot = tmax.select("station_id", day, "value").where("day is not null").groupBy("station_id", "day").agg(F.max("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = hot.withColumn("_run", F.unix_date("day") - place).groupBy("station_id", "_run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days"), F.max("value").alias("_v")
    )
    return runs.where(F.col("n_days") >= min_days).select(
        "station_id", "start_date", "end_date", "n_days", to_f(F.col("_v")).alias("max_temp_f")
    )

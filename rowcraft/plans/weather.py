"""Jobs over station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.operators import weather as W
from rowcraft.session import work_path
from rowcraft.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


F_OF = "round(CAST({v} AS DOUBLE) * 0.1 * 9.0 / 5.0 + 32.0, 2)"


def max_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest TMAX per station in Fahrenheit, with a report line."""
    return W.max_temperature_by_station(_readings(spark, data_dir))


MAX_TEMPERATURE_BY_STATION_SQL = f"""
WITH m AS (SELECT station_id, {F_OF.format(v="max(value)")} AS max_temp_f FROM readings
           WHERE entry_type = 'TMAX' GROUP BY station_id)
SELECT station_id, max_temp_f, station_id || ' max temperature: ' || printf('%.2f', max_temp_f) || ' F' AS line
FROM m ORDER BY station_id
"""


def max_precipitation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest raw PRCP reading per station, with a report line."""
    return W.max_precipitation_by_station(_readings(spark, data_dir))


MAX_PRECIPITATION_BY_STATION_SQL = """
SELECT station_id, max(value) AS max_prcp, station_id || ' max precipitation: ' || CAST(max(value) AS VARCHAR) AS line
FROM readings WHERE entry_type = 'PRCP' GROUP BY station_id ORDER BY station_id
"""


def station_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest TMIN and hottest TMAX per station in Fahrenheit."""
    return W.temperature_extremes(_readings(spark, data_dir))


STATION_TEMPERATURE_EXTREMES_SQL = f"""
SELECT station_id,
       {F_OF.format(v="min(value) FILTER (WHERE entry_type = 'TMIN')")} AS min_temp_f,
       {F_OF.format(v="max(value) FILTER (WHERE entry_type = 'TMAX')")} AS max_temp_f
FROM readings WHERE entry_type IN ('TMIN', 'TMAX') GROUP BY station_id
"""


def station_monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest TMAX per station and month, with the number of days reporting."""
    return W.monthly_max(_readings(spark, data_dir))


STATION_MONTHLY_MAX_SQL = f"""
SELECT station_id, substr(obs_date, 1, 6) AS month, {F_OF.format(v="max(value)")} AS max_temp_f,
       count(DISTINCT obs_date) AS n_days
FROM readings WHERE entry_type = 'TMAX' GROUP BY 1, 2
"""


def station_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMAX minus TMIN per station and day, in degrees Celsius."""
    return W.daily_range(_readings(spark, data_dir))


STATION_DAILY_RANGE_SQL = """
WITH d AS (SELECT station_id, obs_date, max(value) FILTER (WHERE entry_type = 'TMAX') AS tmax,
                  max(value) FILTER (WHERE entry_type = 'TMIN') AS tmin
           FROM readings WHERE entry_type IN ('TMIN', 'TMAX') GROUP BY 1, 2)
SELECT station_id, obs_date, tmax, tmin, CAST(tmax - tmin AS DOUBLE) / 10.0 AS range_c
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def station_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of TMAX per station."""
    return W.temperature_quantiles(_readings(spark, data_dir))


def readings_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined readings to two tables; count both per station.

    Quarantined rows carry their reason: 'quality_flag' or 'duplicate'.
    """
    clean, quarantined = W.quality_split(_readings(spark, data_dir))
    out = work_path(spark, "readings_quality_split")
    clean.write.parquet(f"{out}/clean")
    quarantined.write.parquet(f"{out}/quarantined")
    return W.quality_counts(spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantined"))


READINGS_QUALITY_SPLIT_SQL = """
WITH g AS (SELECT station_id, q_flag, count(*) AS c FROM readings
           GROUP BY station_id, obs_date, entry_type, value, m_flag, q_flag, s_flag, obs_time)
SELECT station_id,
       count(*) FILTER (WHERE q_flag IS NULL) AS n_clean,
       coalesce(sum(c) FILTER (WHERE q_flag IS NOT NULL), 0) AS n_flagged,
       coalesce(sum(c - 1) FILTER (WHERE q_flag IS NULL), 0) AS n_duplicate
FROM g GROUP BY station_id
"""


def station_weekly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per station and week, each day counted once."""
    return W.weekly_precipitation(_readings(spark, data_dir))


STATION_WEEKLY_PRECIPITATION_SQL = """
WITH daily AS (SELECT station_id, obs_date, max(value) AS v FROM readings WHERE entry_type = 'PRCP' GROUP BY 1, 2)
SELECT station_id, CAST(date_trunc('week', strptime(obs_date, '%Y%m%d')) AS DATE) AS week_start,
       CAST(sum(v) AS BIGINT) AS total_prcp, count(*) AS n_days
FROM daily GROUP BY 1, 2
"""


def station_heat_waves(spark: SparkSession, data_dir: str, min_value: int = 300, min_days: int = 3) -> DataFrame:
    """Each station's heat waves: runs of at least ``min_days`` hot days, with their length and peak."""
    return W.heat_waves(read_table(spark, data_dir, "readings"), min_value, min_days)


STATION_HEAT_WAVES_SQL = """
WITH hot AS (SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day, max(value) AS value FROM readings
             WHERE entry_type = 'TMAX' AND q_flag IS NULL AND value >= 300 AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
             GROUP BY 1, 2),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM hot)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       round(CAST(max(value) AS DOUBLE) * 0.1 * 9 / 5 + 32, 2) AS max_temp_f
FROM runs GROUP BY station_id, run HAVING count(*) >= 3
"""

"""Daily air quality index of cities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.functions.timecols import shift_seconds, utc_date

# PM2.5 in µg/m³, the index there, and the category up to there.
SCALE = [
    (0.0, 0.0, None),
    (9.0, 50.0, "good"),
    (35.4, 100.0, "moderate"),
    (55.4, 150.0, "sensitive"),
    (125.4, 200.0, "unhealthy"),
    (225.4, 300.0, "very_unhealthy"),
    (325.4, 500.0, "hazardous"),
]


def index_of(pm25: Column) -> Column:
    """The index, linear between the points of the scale and constant above the last."""
    found = F.lit(SCALE[-1][1])
    for (low, at, _), (high, to, _) in reversed(list(zip(SCALE, SCALE[1:], strict=False))):
        found = F.when(pm25 <= high, F.lit(at) + (pm25 - low) * ((to - at) / (high - low))).otherwise(found)
    return F.when(pm25.isNotNull(), found)


def category_of(pm25: Column) -> Column:
    steps = reversed(SCALE[1:-1])
    return F.when(pm25.isNotNull(), reduce(lambda rest, s: F.when(pm25 <= s[0], s[2]).otherwise(rest), steps, F.lit(SCALE[-1][2])))


def offset_seconds(tz_offset: Column) -> Column:
    """Seconds of an offset such as ``+07:00``; zero for any other text."""
    part = [F.regexp_extract(tz_offset, r"^([+-])(\d\d):(\d\d)$", i) for i in (1, 2, 3)]
    seconds = part[1].try_cast("int") * 3600 + part[2].try_cast("int") * 60
    return F.coalesce(F.when(part[0] == "-", -seconds).otherwise(seconds), F.lit(0))


def city_index(series: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per city and local day, from the regular PM2.5 series of its stations.

    A city is its country code and its name, whatever the case and surrounding white space.  Each station
    counts once, with the mean of its day.
    """
    city = F.lower(F.regexp_replace("city", r"^\s+|\s+$", ""))
    places = stations.select("station_id", "country_code", city.alias("city"), offset_seconds(F.col("tz_offset")).alias("offset"))
    day = utc_date(shift_seconds("ts", F.col("offset")))
    per_station = series.join(places, "station_id").groupBy("country_code", "city", "station_id", day.alias("day")).agg(F.avg("pm25").alias("pm25"))
    # The first rounding removes the noise of summing in any order, which could tip a tie.
    mean = F.round(F.round(F.avg("pm25"), 10), 6)
    daily = per_station.groupBy("country_code", "city", "day").agg(F.count(F.lit(1)).alias("n_stations"), mean.alias("pm25"))
    return daily.select("*", index_of(F.col("pm25")).alias("aqi"), category_of(F.col("pm25")).alias("category"))

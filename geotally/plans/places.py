"""Reports on places and the ways between them, over the typed check-in history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import places
from geotally.session import new_work_dir, use_utc
from geotally.sinks.tables import numbered_folders, read_latest_version, write_new_version
from geotally.tables import read_table


def _checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "checkin_events")


def nearby_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of places within five kilometres of each other, with their distance"""
    return places.nearby_pairs(places.place_positions(_checkins(spark, tables_dir)))


_MAPPED = """
kept AS (
  SELECT * FROM checkin_events
  WHERE location_id <> '0' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""
_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEARBY_PLACES_SQL = f"""
WITH {_MAPPED},
p AS (SELECT location_id, median(latitude) AS latitude, median(longitude) AS longitude FROM kept GROUP BY ALL)
SELECT * FROM (
  SELECT a.location_id AS location_a, b.location_id AS location_b, {_KM} AS distance_km
  FROM p a JOIN p b ON a.location_id < b.location_id AND abs(a.latitude - b.latitude) < 0.05)
WHERE distance_km <= 5
"""


def add_scores(checkins: DataFrame, store: str) -> None:
    """Merge new check-ins into the stored scores of places, as the store's next version."""
    scores = places.place_scores(checkins)
    if numbered_folders(checkins.sparkSession, store, "version"):
        scores = scores.unionByName(read_latest_version(checkins.sparkSession, store))
    write_new_version(places.merge_scores(scores), store)


def trending_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place scored by its check-ins, which count half as much for every week that passes"""
    store = new_work_dir(spark, "trends")
    add_scores(_checkins(spark, tables_dir), store)
    return read_latest_version(spark, store).select("location_id", "score", "num_visits")


TRENDING_PLACES_SQL = """
WITH kept AS (
  SELECT location_id, check_in_time FROM checkin_events WHERE location_id <> '0' AND check_in_time IS NOT NULL)
SELECT location_id,
       sum(pow(2.0, -(epoch_us((SELECT max(check_in_time) FROM kept)) - epoch_us(check_in_time)) / (7 * 86400e6))) AS score,
       count(*) AS num_visits
FROM kept GROUP BY ALL
"""


def impossible_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive check-ins of a user that would need a speed above 1000 km/h"""
    return places.impossible_moves(_checkins(spark, tables_dir))


IMPOSSIBLE_MOVES_SQL = f"""
WITH {_MAPPED},
visits AS (SELECT DISTINCT user_id, check_in_time, location_id, latitude, longitude FROM kept WHERE check_in_time IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY check_in_time, location_id, latitude, longitude) AS i FROM visits),
moves AS (
  SELECT a.user_id, a.check_in_time AS from_time, a.location_id AS from_location, b.check_in_time AS to_time,
         b.location_id AS to_location, {_KM} AS distance_km,
         (epoch_us(b.check_in_time) - epoch_us(a.check_in_time)) / 3600e6 AS hours
  FROM placed a JOIN placed b ON b.user_id = a.user_id AND b.i = a.i + 1)
SELECT * EXCLUDE (hours), CASE WHEN hours > 0 THEN distance_km / hours END AS speed_kmh
FROM moves WHERE distance_km > 1 AND (hours = 0 OR distance_km / hours > 1000)
"""


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists of places that at least five percent of the users visit in the same order"""
    return places.frequent_routes(_checkins(spark, tables_dir))

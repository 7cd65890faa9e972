"""Places on the map and over time: neighbours, trends, impossible moves and routes."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.filters import drop_missing_location

EARTH_KM = 6371.0
HALF_LIFE_DAYS = 7.0


def on_the_map(checkins: DataFrame) -> DataFrame:
    """Check-ins with a location and valid coordinates."""
    return drop_missing_location(checkins).where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of points given in degrees, exact for close ones too."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


# --- neighbours -------------------------------------------------------------------

def place_positions(checkins: DataFrame) -> DataFrame:
    """Each place at the median latitude and the median longitude of its check-ins.

    Equal positions are counted before they are sorted, so a place with very
    many check-ins needs no more than its different positions.  One sort
    serves both sums, which halves the memory of a task.
    """
    counts = on_the_map(checkins).groupBy("location_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    values = counts.select("location_id", "n", F.posexplode(F.array("latitude", "longitude")).alias("axis", "value"))
    rising = Window.partitionBy("location_id", "axis").orderBy("value")
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    places = values.select("location_id", "axis", "value", "n", F.sum("n").over(rising.rowsBetween(start, end)).alias("total"),
                           F.sum("n").over(rising.rowsBetween(start, Window.currentRow)).alias("upto"))

    def holds(position: Column) -> Column:
        return ((F.col("upto") >= position) & (F.col("upto") - F.col("n") < position)).cast("int")

    # the two middle positions; the same one twice when the number is odd
    middle = (holds(F.floor((F.col("total") + 1) / 2)) + holds(F.floor(F.col("total") / 2) + 1)) / 2
    return places.groupBy("location_id").agg(*[
        F.sum(F.when(F.col("axis") == i, F.col("value") * middle)).alias(a) for i, a in enumerate(("latitude", "longitude"))])


def nearby_pairs(places: DataFrame, limit_km: float = 5.0) -> DataFrame:
    """``location_a, location_b, distance_km`` of all places at most ``limit_km`` apart.

    The map is cut into bands of latitude as high as the limit, and each band into
    cells at least as wide.  A place is in one cell and looks into all cells
    that its circle touches, across the 180th meridian and the poles too.
    """
    angle = limit_km * 1.000001 / EARTH_KM
    band_degrees = math.degrees(angle)

    def band_of(latitude: Column) -> Column:
        return F.floor((latitude + 90) / band_degrees).cast("int")

    def columns_in(band: Column) -> Column:
        """Cells of a band: fewer towards the poles."""
        edge = F.least(F.greatest(F.abs(band * band_degrees - 90), F.abs((band + 1) * band_degrees - 90)), F.lit(90.0))
        return F.greatest(F.floor(2 * math.pi * F.cos(F.radians(edge)) / angle), F.lit(1)).cast("int")

    def cell_at(longitude: Column, band: Column) -> Column:
        return F.floor((longitude + 180) / 360 * columns_in(band)).cast("int")

    own_band = band_of(F.col("latitude"))
    cells = places.select(F.col("location_id").alias("location_b"), F.col("latitude").alias("lat_b"),
                          F.col("longitude").alias("lon_b"), own_band.alias("band"),
                          F.pmod(cell_at(F.col("longitude"), own_band), columns_in(own_band)).alias("cell"))
    # how far the circle reaches to the east and west; all around near a pole
    reach = F.when(F.radians(F.abs("latitude")) + angle < math.pi / 2,
                   F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("latitude"))))).otherwise(180.0)
    looked = places.select(F.col("location_id").alias("location_a"), F.col("latitude").alias("lat_a"),
                           F.col("longitude").alias("lon_a"), reach.alias("reach"),
                           F.explode(F.sequence(own_band - 1, own_band + 1)).alias("band"))
    band = F.col("band")
    touched = F.sequence(cell_at(F.col("lon_a") - F.col("reach"), band), cell_at(F.col("lon_a") + F.col("reach"), band))
    looked = looked.select("location_a", "lat_a", "lon_a", "band", F.explode(F.array_distinct(
        F.transform(touched, lambda c: F.pmod(c, columns_in(band))))).alias("cell"))
    pairs = looked.join(cells, ["band", "cell"]).where("location_a < location_b")
    distance = distance_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("location_a", "location_b", distance.alias("distance_km")).where(F.col("distance_km") <= limit_km)


# --- trends -----------------------------------------------------------------------

def place_scores(checkins: DataFrame) -> DataFrame:
    """``location_id, as_of, score, num_visits``: scores that can be merged.

    A check-in weighs 1 at ``as_of``, its own time here.
    """
    return drop_missing_location(checkins).where("check_in_time is not null").select(
        "location_id", F.col("check_in_time").alias("as_of"), F.lit(1.0).alias("score"), F.lit(1).cast("long").alias("num_visits"))


def merge_scores(scores: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """One row per place, all as of the latest ``as_of`` in ``scores``.

    Scores halve with every half-life that passes.  Merging merged scores gives
    the same as merging all at once.
    """
    newest = scores.agg(F.max("as_of")).first()[0]
    if newest is None:
        return scores
    half_lives = (F.unix_micros(F.lit(newest)) - F.unix_micros("as_of")) / (half_life_days * 86_400e6)
    return scores.groupBy("location_id").agg(
        F.sum(F.col("score") * F.pow(F.lit(2.0), -half_lives)).alias("score"), F.sum("num_visits").alias("num_visits")).select(
        "location_id", F.lit(newest).alias("as_of"), "score", "num_visits")


# --- moves and routes -------------------------------------------------------------

def impossible_moves(checkins: DataFrame, over_km: float = 1.0, over_kmh: float = 1000.0) -> DataFrame:
    """Each user's consecutive check-ins that are too far apart for the time between them."""
    visit = ["check_in_time", "location_id", "latitude", "longitude"]
    visits = on_the_map(checkins).where("check_in_time is not null").select("user_id", *visit).distinct()
    following = Window.partitionBy("user_id").orderBy(*visit)
    moves = visits.select("user_id", F.struct(*visit).alias("a"), F.lead(F.struct(*visit)).over(following).alias("b"))
    hours = (F.unix_micros("b.check_in_time") - F.unix_micros("a.check_in_time")) / 3600e6
    distance = distance_km(*[F.col(f"{v}.{c}") for v in "ab" for c in ("latitude", "longitude")])
    moves = moves.where("b is not null").select("user_id", "a", "b", distance.alias("distance_km"), hours.alias("hours"))
    speed = F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours"))
    return moves.where(F.col("distance_km") > over_km).select(
        "user_id", F.col("a.check_in_time").alias("from_time"), F.col("a.location_id").alias("from_location"),
        F.col("b.check_in_time").alias("to_time"), F.col("b.location_id").alias("to_location"),
        "distance_km", speed.alias("speed_kmh")).where(F.col("speed_kmh").isNull() | (F.col("speed_kmh") > over_kmh))


def frequent_routes(checkins: DataFrame, percent: int = 5) -> DataFrame:
    """``route, users``: lists of different places that at least ``percent`` % of the users visit in that order.

    Every place on a frequent route is frequent itself, so visits to other
    places are left out before the routes are mined.
    """
    visits = drop_missing_location(checkins).where("check_in_time is not null and user_id is not null").select(
        "user_id", "check_in_time", "location_id").distinct()
    total = visits.select("user_id").distinct().count()
    least = max(1, -(-total * percent // 100))
    visitors = visits.select("location_id", "user_id").distinct().groupBy("location_id").agg(F.count(F.lit(1)).alias("visitors"))
    visits = visits.join(visitors.where(F.col("visitors") >= least), "location_id")
    stops = visits.groupBy("user_id", "check_in_time").agg(F.sort_array(F.collect_set("location_id")).alias("places"))
    days = stops.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("check_in_time", "places"))).alias("stops"))
    sequences = days.select(F.col("stops.places").alias("sequence"))
    found_from = sequences.count()
    # half a user less than needed, as the share is rounded; exact below
    span = PrefixSpan(minSupport=max(0.0, (least - 0.5) / max(found_from, 1)), maxPatternLength=2 ** 31 - 1)
    patterns = span.findFrequentSequentialPatterns(sequences)
    route = F.flatten("sequence")
    return patterns.select(route.alias("route"), F.size("sequence").alias("steps"), F.col("freq").alias("users")).where(
        (F.col("steps") > 1) & (F.size("route") == F.col("steps")) & (F.size(F.array_distinct("route")) == F.col("steps"))
        & (F.col("users") >= least)).select("route", "users")

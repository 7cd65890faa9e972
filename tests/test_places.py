"""Reports on places against SQL and plain Python."""

import itertools
import math
import random
import statistics

import pyarrow.parquet as pq
import pytest

from geotally.operators import places
from geotally.plans import places as plans
from tests.helpers import assert_frames_equal, duckdb_frame


@pytest.mark.parametrize("query,sql", [
    (plans.nearby_places, plans.NEARBY_PLACES_SQL), (plans.trending_places, plans.TRENDING_PLACES_SQL),
    (plans.impossible_moves, plans.IMPOSSIBLE_MOVES_SQL)], ids=lambda f: getattr(f, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, query, sql):
    tables = request.getfixturevalue(scale)
    assert_frames_equal(query(spark, tables).toPandas(), duckdb_frame(sql, tables), rel=1e-7)


def km(a, b):
    """Distance through the angle between unit vectors."""
    x, y = ([math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)),
             math.sin(math.radians(lat))] for lat, lon in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.mark.parametrize("limit", [5.0, 120.0])
def test_neighbours_across_cells_poles_and_the_date_line(spark, limit):
    rng = random.Random(1)
    # made-up places in tight groups where the grid is hardest
    points = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0)]
    for lat, lon in [(0, 0), (0, 180), (89.97, 50), (-89.97, -120), (60, -180), (45, 7), (-33, 151)]:
        for _ in range(25):
            lat_, lon_ = lat + rng.uniform(-1, 1) * limit / 90, lon + rng.uniform(-1, 1) * limit / 60 / max(0.02, math.cos(math.radians(lat)))
            points.append((max(-90.0, min(90.0, lat_)), (lon_ + 180) % 360 - 180))
    table = spark.createDataFrame([(f"p{i:03d}", *p) for i, p in enumerate(points)], "location_id string, latitude double, longitude double")
    rows = places.nearby_pairs(table, limit).collect()
    got = {(r["location_a"], r["location_b"]): r["distance_km"] for r in rows}
    want = {(f"p{i:03d}", f"p{j:03d}"): d for (i, a), (j, b) in itertools.combinations(enumerate(points), 2) if (d := km(a, b)) <= limit}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-3 for k in want)


def test_places_lie_at_the_medians_after_one_sort(spark):
    rng = random.Random(2)
    # made-up check-ins on few coordinates, so that values repeat with different partners
    rows = [(f"p{rng.randrange(9)}", float(rng.randrange(4)), float(rng.randrange(-3, 3))) for _ in range(200)]
    found = places.place_positions(spark.createDataFrame(rows, "location_id string, latitude double, longitude double"))
    assert {tuple(r) for r in found.collect()} == {
        (p, *(statistics.median(r[i] for r in rows if r[0] == p) for i in (1, 2))) for p in {r[0] for r in rows}}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_scores_do_not_depend_on_how_checkins_are_split(spark, sf001, tmp_path):
    checkins = spark.read.parquet(f"{sf001}/checkin_events.parquet")
    for third in range(3):
        plans.add_scores(checkins.where(f"user_id % 3 = {third}"), str(tmp_path))
    stored = plans.read_latest_version(spark, str(tmp_path)).drop("as_of")
    assert_frames_equal(stored.toPandas(), plans.trending_places(spark, sf001).toPandas())


def followed(visits, route):
    """Whether the route's places are visited in order, at rising times."""
    after = None
    for place in route:
        times = [t for t, p in visits if p == place and (after is None or t > after)]
        if not times:
            return False
        after = min(times)
    return True


def expected_routes(users, least):
    """All frequent routes, grown place by place."""
    stops = sorted({p for visits in users.values() for _, p in visits})
    found, grown = {}, [(p,) for p in stops]
    while grown:
        counts = {r: sum(followed(v, r) for v in users.values()) for r in grown}
        kept = [r for r, n in counts.items() if n >= least]
        found |= {r: counts[r] for r in kept if len(r) > 1}
        grown = [(*r, p) for r in kept for p in stops if p not in r]
    return found


def test_routes_match_plain_python(spark):
    rng = random.Random(3)
    # made-up visits, with repeats, round trips and two places at one time
    users = {u: [(rng.randrange(8), rng.choice("ABCDE0")) for _ in range(rng.randrange(1, 9))] for u in range(40)}
    rows = [(u, t, p) for u, visits in users.items() for t, p in visits] * 2 + [(99, None, "A"), (99, 1, None)]
    visits = spark.createDataFrame(rows, "user_id long, t int, location_id string").selectExpr("*", "timestamp_seconds(t) as check_in_time")
    users = {u: kept for u, v in users.items() if (kept := [x for x in v if x[1] != "0"])}
    for percent in (5, 20):
        got = {tuple(r["route"]): r["users"] for r in places.frequent_routes(visits, percent).collect()}
        assert got == expected_routes(users, math.ceil(len(users) * percent / 100)) and got
    assert places.frequent_routes(visits.limit(0)).count() == 0


def test_every_route_is_followed_by_enough_users(spark, sf001):
    rows = pq.read_table(f"{sf001}/checkin_events.parquet", columns=["user_id", "check_in_time", "location_id"]).to_pylist()
    users = {}
    for r in rows:
        if r["check_in_time"] is not None and r["location_id"] not in (None, "0"):
            users.setdefault(r["user_id"], set()).add((r["check_in_time"], r["location_id"]))
    got = plans.frequent_routes(spark, sf001).collect()
    for r in got[:20]:
        assert r["users"] == sum(followed(v, r["route"]) for v in users.values()) >= len(users) / 20

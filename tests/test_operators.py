import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerframe.functions.geo import vincenty
from ledgerframe.operators.keys import assign_keys
from ledgerframe.operators.spatial import closest_pair, grid_cells, in_cells
from ledgerframe.operators.windows import blocked_lead


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60)), min_size=1, max_size=60, unique=True),
       st.integers(1, 7))
def test_blocked_lead_equals_lead(spark, rows, parts):
    df = spark.createDataFrame([(k, dt.date(2023, 1, 1) + dt.timedelta(days=d)) for k, d in rows],
                               "k int, d date").repartition(parts)
    want = df.withColumn("n", F.lead("d").over(Window.partitionBy("k").orderBy("d")))
    got = blocked_lead(df, ["k"], ["d"], "d", F.floor(F.datediff("d", F.lit("2023-01-01").cast("date")) / 7), "n")
    assert sorted(map(tuple, got.select("k", "d", "n").collect())) == sorted(map(tuple, want.collect()))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcé ", max_size=4), min_size=1, max_size=80, unique=True), st.integers(1, 9))
def test_assign_keys_is_rank_in_key_order(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
    got = {r.name: r.id for r in assign_keys(df, ["name"], partitions=parts).collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode()))}


def test_assign_keys_continues_after_a_maximum(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    top = spark.createDataFrame([(41,)], "m long")
    assert sorted((r.x, r.id) for r in assign_keys(df, ["x"], after=top).collect()) == [(1, 42), (2, 43), (3, 44)]


def _brute(points):
    best = None
    for i, (g1, l1, x1, y1) in enumerate(points):
        for g2, l2, x2, y2 in points[i + 1:]:
            if g1 != g2 or l1 == l2:
                continue
            d = float(vincenty([x1], [y1], [x2], [y2])[0])
            a, b = min(l1, l2), max(l1, l2)
            key = (d, a, b)
            if best is None or key < best[0]:
                best = (key, g1)
    return best


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000))
def test_closest_pair_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    places = [(37.3 + rnd.random() * 0.6, 55.5 + rnd.random() * 0.4) for _ in range(12)]
    points = [(rnd.choice("ab"), rnd.choice("pqrstu"), *rnd.choice(places)) for _ in range(30)]
    df = spark.createDataFrame(points, "grp string, lbl string, lon double, lat double")
    got = closest_pair(df, "grp", "lbl").collect()
    want = _brute(points)
    if want is None:
        assert got == []
    else:
        (d, a, b), g = want
        assert (got[0].label1, got[0].label2) == (a, b) and math.isclose(got[0].distance, d, abs_tol=1e-6)


def test_grid_containment_is_strict(spark):
    cells = grid_cells("D", "37.35", "55.55", "0.1", "0.08", 5, 5, spark)
    pts = spark.createDataFrame([(37.35, 55.60), (37.351, 55.551), (37.45, 55.6), (37.449999, 55.62), (37.85, 55.9), (37.40, 55.63)],
                                "lon double, lat double")
    got = sorted((r.lon, r.cell_name) for r in in_cells(pts, cells, "37.35", "55.55", "0.1", "0.08").collect())
    assert got == [(37.351, "D00"), (37.449999, "D00")]

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import median

from pyspark.sql import functions as F

from crashlens.functions.dates import parse_date
from crashlens.functions.text import fold_street
from crashlens.plans import records
from crashlens.plans.etl import final_collisions
from crashlens.plans.quality import latest_versions
from crashlens.sources.crash_reports import load_crash_reports


def apart(a, b):
    la, lb = math.radians(a[2]), math.radians(b[2])
    turn = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(turn, 1)))


def test_followed_collisions_equal_brute_force(spark):
    draw = random.Random(3)
    start = datetime(2023, 12, 31, 22, 0)
    places = [(40.7, -74.0), (40.7, 179.9999), (40.7, -179.9999), (89.999, 10.0), (0.0, 5.0)]
    rows = []
    for i in range(700):
        lat, lon = draw.choice(places)
        moved = (round(lat + draw.uniform(-1, 1) * 0.0125, 4), round(lon + draw.uniform(-1, 1) * 0.0125, 4)) if draw.random() < 0.8 and lat < 80 else (lat, lon)
        rows.append((i, start + timedelta(minutes=draw.randint(0, 900)), *moved))
    found = records.followed_collisions(spark.createDataFrame(rows, "collision_id long, crash_at timestamp_ntz, latitude double, longitude double")).collect()
    want = {}
    for b in rows:
        near = [(-(a[1].timestamp()), a[0], apart(a, b)) for a in rows if timedelta(minutes=1) <= b[1] - a[1] <= timedelta(minutes=120) and apart(a, b) <= 1000]
        if near:
            when, first, metres = min(near)
            want[b[0]] = (len(near), first, round((b[1].timestamp() + when) / 60), round(metres, 3))
    assert {r.collision_id: (r.preceding, r.primary_id, r.minutes_after, round(r.metres, 3)) for r in found} == want
    assert len(want) > 100


def test_secondary_collisions_work_out_the_latest_versions_once(spark, odd):
    found = records.secondary_collisions(spark, odd)
    assert not [f for f in found.inputFiles() if "crash_reports" in f]


def test_history_gives_the_versions_of_any_time(spark, odd):
    landed = load_crash_reports(spark, odd).cache()
    history = records.collision_version_history(spark, odd).cache()
    times = [r[0] for r in landed.select("ingested_at").sample(0.01, 3).distinct().orderBy("ingested_at").collect()]
    for t in [times[0], times[len(times) // 2], None]:
        moment = F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") if t else None
        valid = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))) if t else history.where("is_current")
        latest = latest_versions(landed.where(F.col("ingested_at") <= moment) if t else landed)
        columns = [c for c in latest.columns if c != "ingested_at"]
        assert Counter(map(repr, valid.select(*columns).collect())) == Counter(map(repr, latest.select(*columns).collect()))


def test_history_names_changed_columns(spark):
    at = lambda day: datetime(2024, 1, day)
    rows = [(1, at(1), "a", None), (1, at(1), "a", None), (1, at(3), "b", 0.0), (1, at(2), "a", None), (2, at(5), None, None)]
    found = records.version_history(spark.createDataFrame(rows, "collision_id long, ingested_at timestamp_ntz, x string, y double")).orderBy("collision_id", "version").collect()
    assert [(r.collision_id, r.version, r.valid_from, r.valid_to, r.is_current, r.changed_columns) for r in found] == [
        (1, 1, at(1), at(2), False, None), (1, 2, at(2), at(3), False, []), (1, 3, at(3), None, True, ["x", "y"]), (2, 1, at(5), None, True, None),
    ]


def test_recovered_positions(spark, odd):
    landed = latest_versions(load_crash_reports(spark, odd))
    other = {"on_street_name": "cross_street_name", "cross_street_name": "on_street_name"}
    swapped = landed.toDF(*(other.get(c, c) for c in landed.columns))
    found = sorted(map(tuple, records.recover_missing_positions(spark, odd).collect()))
    assert found == sorted(map(tuple, records.recover_positions(swapped).collect()))
    there, missing = {}, []
    for r in landed.select("collision_id", "latitude", "longitude", fold_street("on_street_name").alias("a"), fold_street("cross_street_name").alias("b")).collect():
        if r.a is not None and r.b is not None:
            pair = tuple(sorted((r.a, r.b)))
            if r.latitude is None or r.longitude is None or (r.latitude, r.longitude) == (0, 0):
                missing.append((r.collision_id, *pair))
            else:
                there.setdefault(pair, []).append((r.latitude, r.longitude))
    middle = lambda pair: tuple(median(x) for x in zip(*there[pair], strict=True)) if pair in there else (None, None)
    want = [(i, a, b, len(there.get((a, b), [])), *middle((a, b))) for i, a, b in missing]
    key = lambda rows: sorted((i, a, b, n, lat and round(lat, 12), lon and round(lon, 12)) for i, a, b, n, lat, lon in rows)
    assert key(found) == key(want) and any(n for _, _, _, n, _, _ in found)


def test_every_record_is_kept_or_dropped(spark, odd):
    version = lambda df: Counter(map(tuple, df.select("collision_id", "ingested_at").collect()))
    landed, dropped, final = version(load_crash_reports(spark, odd)), version(records.dropped_collisions(spark, odd)), version(final_collisions(spark, odd))
    assert set(landed) == set(dropped) | set(final) and not set(dropped) & set(final)
    assert all(landed[v] == n for v, n in dropped.items())


def test_figure_revisions_equal_a_month_by_month_count(spark, odd):
    landed = load_crash_reports(spark, odd)
    months = lambda c: F.date_format(c, "yyyy-MM")
    columns = ["collision_id", "ingested_at", months(parse_date("crash_date")), "number_of_persons_injured", "number_of_persons_killed"]
    rows = sorted({tuple(r) for r in landed.select(*columns).collect()}, key=lambda r: r[1])
    want, known, shown = {}, {}, {}
    for month in sorted({r[1].strftime("%Y-%m") for r in rows}):
        known |= {r[0]: r for r in rows if r[1].strftime("%Y-%m") == month}
        figures = {}
        for _, _, crash, injured, killed in known.values():
            if crash:
                n, i, k = figures.get(crash, (0, 0, 0))
                figures[crash] = (n + 1, i + (injured or 0), k + (killed or 0))
        for crash in figures.keys() | shown.keys():
            if figures.get(crash, (0, 0, 0)) != shown.get(crash, (0, 0, 0)):
                want.setdefault(crash, []).append((month, *figures.get(crash, (0, 0, 0))))
        shown = figures
    found = records.monthly_figure_revisions(spark, odd).orderBy("crash_month", "revision").collect()
    got = {}
    for r in found:
        got.setdefault(r.crash_month.strftime("%Y-%m"), []).append((r.landing_month.strftime("%Y-%m"), r.collisions, r.injured, r.killed))
        last = want[r.crash_month.strftime("%Y-%m")][-1][1]
        assert r.completeness == (r.collisions / last if last else None)
    assert got == want and any(len(v) > 2 for v in want.values())


def test_a_correction_moves_a_collision_between_months(spark):
    at = lambda month, day: datetime(2024, month, day)
    rows = [
        (1, at(2, 1), "01/05/2024", 1, 0), (1, at(2, 9), "01/05/2024", 2, None), (1, at(4, 1), "02/05/2024", 2, 1),
        (2, at(3, 1), "00/00/0000", 5, 5), (3, at(3, 2), "02/07/2024", 0, 0), (3, at(5, 2), "02/07/2024", 0, 0),
    ]
    schema = "collision_id long, ingested_at timestamp_ntz, crash_date string, number_of_persons_injured long, number_of_persons_killed long"
    found = records.figure_revisions(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.crash_month.month, r.landing_month.month, r.revision, r.collisions, r.injured, r.killed, r.completeness) for r in found) == [
        (1, 2, 1, 1, 2, 0, None), (1, 4, 2, 0, 0, 0, None), (2, 3, 1, 1, 0, 0, 0.5), (2, 4, 2, 2, 2, 1, 1.0),
    ]

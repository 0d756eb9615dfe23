from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from crashlens.plans import reports
from crashlens.plans.etl import final_collisions

FACTORS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
VEHICLES = [f"vehicle_type_code_{i}" for i in range(1, 6)]


@pytest.fixture(scope="module")
def final(spark, odd):
    df = final_collisions(spark, odd, start_year=2015).cache()
    return df


@pytest.fixture(scope="module")
def rows(final):
    return [r.asDict() for r in final.collect()]


def canon(values):
    out = []
    for v in values:
        if isinstance(v, float):
            out.append(round(v, 9))
        else:
            out.append(v)
    return tuple(out)


def same(df, expected):
    got = sorted((canon(r) for r in df.collect()), key=repr)
    exp = sorted((canon(e) for e in expected), key=repr)
    assert got == exp


def fold(s, upper=True):
    if s is None:
        return None
    t = " ".join(s.split())
    t = t.upper() if upper else t.lower()
    return t or None


def test_final_has_rows(rows):
    assert len(rows) > 500
    assert all(r["BoroName"] and r["longitude"] is not None and r["location"] for r in rows)


def test_simple_counts(final, rows):
    same(reports.count_by_borough.report(final), Counter(r["BoroName"] for r in rows).items())
    same(reports.count_by_year.report(final), Counter(r["crash_year"] for r in rows).items())
    same(reports.count_by_severity.report(final), Counter(r["severity"] for r in rows).items())
    acc = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        a = acc[(r["BoroName"], r["location_type"])]
        a[0] += 1
        a[1] += r["total_injured"]
        a[2] += r["total_killed"]
    same(reports.count_by_location_type.report(final), [k + tuple(v) for k, v in acc.items()])
    trend = defaultdict(lambda: [0, 0])
    for r in rows:
        trend[r["crash_year"]][0] += r["number_of_persons_injured"]
        trend[r["crash_year"]][1] += r["number_of_persons_killed"]
    same(reports.casualty_trend.report(final), [(k, *v) for k, v in trend.items()])


def test_holiday_reports(final, rows):
    hol = [r for r in rows if r["holiday_name"] is not None]
    counts = Counter(r["holiday_name"] for r in hol)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    same(reports.count_by_holiday.report(final), [(k, v, i + 1) for i, (k, v) in enumerate(order)])
    per_year = Counter((r["holiday_name"], r["crash_year"]) for r in hol)
    same(reports.count_by_holiday_year.report(final), [(k[0], k[1], v) for k, v in per_year.items()])
    means = defaultdict(list)
    for (name, _), v in per_year.items():
        means[name].append(v)
    avg = sorted(((n, sum(v) / len(v)) for n, v in means.items()), key=lambda kv: (-kv[1], kv[0]))
    same(reports.avg_by_holiday.report(final), [(n, v, i + 1) for i, (n, v) in enumerate(avg)])


def test_monthly_pivot(final, rows):
    months = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
              "October", "November", "December"]
    grid = defaultdict(lambda: [0] * 12)
    for r in rows:
        g = grid[r["crash_year"]]
        if r["collision_id"] is not None:
            g[months.index(r["crash_month"])] += 1
    df = reports.monthly_pivot.report(final)
    assert df.columns == ["crash_year"] + months
    same(df, [(y, *v) for y, v in grid.items()])


def test_shares_and_profiles(final, rows):
    zy = Counter((r["BoroName"], r["crash_year"]) for r in rows)
    zys = Counter((r["BoroName"], r["crash_year"], r["severity"]) for r in rows)
    same(reports.severity_by_zone_year.report(final), [(*k, v, v / zy[k[:2]]) for k, v in zys.items()])
    flag = Counter(r["is_public_holiday"] for r in rows)
    fs = Counter((r["is_public_holiday"], r["severity"]) for r in rows)
    same(reports.holiday_severity_mix.report(final), [(*k, v, v / flag[k[0]]) for k, v in fs.items()])
    hw = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["crash_hour"] is None:
            continue
        a = hw[(r["crash_day"], r["crash_hour"])]
        a[0] += 1
        a[1] += r["total_injured"]
        a[2] += r["total_killed"]
    same(reports.hourly_weekday_profile.report(final), [(*k, *v) for k, v in hw.items()])
    vc = defaultdict(list)
    for r in rows:
        vc[r["Number_of_involved_Vehicles"]].append(r)
    same(
        reports.vehicle_count_casualties.report(final),
        [
            (k, len(v), sum(x["total_injured"] for x in v) / len(v), sum(x["severity"] == "Fatal" for x in v) / len(v))
            for k, v in vc.items()
        ],
    )


def test_density_grid(final, rows):
    cs = 0.005
    cells = Counter((math.floor(r["longitude"] / cs), math.floor(r["latitude"] / cs)) for r in rows)
    same(reports.density_grid.report(final), [(x, y, n, x * cs, y * cs) for (x, y), n in cells.items()])


def test_street_and_intersection_hotspots(final, rows):
    per = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        s = fold(r["on_street_name"])
        if s is None:
            continue
        a = per[(r["BoroName"], s)]
        a[0] += 1
        a[1] += r["total_injured"]
        a[2] += r["total_killed"]
    expected = []
    for zone in {k[0] for k in per}:
        items = sorted(((k[1], v) for k, v in per.items() if k[0] == zone), key=lambda kv: (-kv[1][0], kv[0]))
        expected += [(zone, s, *v, i + 1) for i, (s, v) in enumerate(items[:10])]
    same(reports.street_hotspots.report(final), expected)

    pairs = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["location_type"] != "intersection":
            continue
        a, b = fold(r["on_street_name"]), fold(r["cross_street_name"])
        if a is None or b is None:
            continue
        p = pairs[(r["BoroName"], min(a, b), max(a, b))]
        p[0] += 1
        p[1] += r["severity"] != "No Casualty"
        p[2] += r["total_injured"]
    top = sorted(pairs.items(), key=lambda kv: (-kv[1][1], -kv[1][0], kv[0]))[:25]
    same(reports.intersection_hotspots.report(final), [(*k, *v, i + 1) for i, (k, v) in enumerate(top)])


def test_factor_and_vehicle_frequencies(final, rows):
    ff = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        cited = [r[c] for c in FACTORS if r[c] is not None]
        for f, m in Counter(cited).items():
            a = ff[(r["BoroName"], f)]
            a[0] += m
            a[1] += 1
            a[2] += r["total_injured"]
    same(reports.factor_frequency.report(final), [(*k, *v) for k, v in ff.items()])

    vf = defaultdict(lambda: [0, 0, 0])
    pc = defaultdict(lambda: [0, 0])
    for r in rows:
        types = [fold(r[c], upper=False) for c in VEHICLES]
        for t, m in Counter(t for t in types if t).items():
            a = vf[t]
            a[0] += m
            a[1] += 1
            a[2] += r["total_killed"]
        slot_pairs = [
            (min(a, b), max(a, b)) for a, b in combinations(types, 2) if a is not None and b is not None
        ]
        for p, m in Counter(slot_pairs).items():
            pc[p][0] += m
            pc[p][1] += 1
    same(reports.vehicle_type_frequency.report(final), [(k, *v) for k, v in vf.items()])
    same(reports.vehicle_pair_counts.report(final), [(*k, *v) for k, v in pc.items()])

    harm = [r["severity"] != "No Casualty" for r in rows]
    overall = sum(harm) / len(rows)
    lift = defaultdict(list)
    for r, h in zip(rows, harm):
        for f in {r[c] for c in FACTORS if r[c] is not None}:
            lift[f].append(h)
    same(
        reports.factor_severity_lift.report(final),
        [(f, len(v), sum(v) / len(v), (sum(v) / len(v)) / overall) for f, v in lift.items() if len(v) >= 30],
    )


def test_end_year_bounds_collisions(spark, odd):
    from crashlens.plans.reports import count_by_year

    years = {r.crash_year for r in count_by_year(spark, odd, start_year=2016, end_year=2018).collect()}
    assert years and min(years) >= 2016 and max(years) <= 2018


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_hotspot_cell_clusters(final, rows):
    from crashlens.plans.networks import hotspot_cell_clusters

    cs, dense_at = 0.005, 3
    cells = Counter((math.floor(r["longitude"] / cs), math.floor(r["latitude"] / cs)) for r in rows)
    dense = {c for c, n in cells.items() if n >= dense_at}
    edges = [
        (c, (c[0] + dx, c[1] + dy))
        for c in dense
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        if (dx, dy) != (0, 0) and (c[0] + dx, c[1] + dy) in dense
    ]
    comp = _components(dense, edges)
    members = defaultdict(list)
    for c, root in comp.items():
        members[root].append(c)
    expected = [
        (x, y, root[0] * 1000003 + root[1], len(members[root]), sum(cells[m] for m in members[root]))
        for (x, y), root in comp.items()
    ]
    assert len(dense) > 10
    same(hotspot_cell_clusters.report(final, min_collisions=dense_at), expected)


def test_street_network_components(final, rows):
    from crashlens.plans.networks import street_network_components

    nodes, links = set(), set()
    for r in rows:
        if r["location_type"] != "intersection":
            continue
        a, b = fold(r["on_street_name"]), fold(r["cross_street_name"])
        nodes |= {s for s in (a, b) if s}
        if a and b and a != b:
            links.add((min(a, b), max(a, b)))
    comp = _components(nodes, links)
    size = Counter(comp.values())
    touching = Counter(s for link in links for s in link)
    expected = [(s, comp[s], size[comp[s]], touching.get(s, 0)) for s in nodes]
    same(street_network_components.report(final), expected)

from __future__ import annotations

import os

import duckdb
import pytest

from crashlens.plans import etl, holidays as holiday_plans, quality, reports, star
from crashlens.plans.reference import reference_names, reference_sql
from crashlens.sources import crash_reports, holidays

QUERIES = {
    "load_crash_reports": crash_reports.load_crash_reports,
    "load_holiday_responses": holidays.load_holiday_responses,
    "validate_crash_reports": quality.validate_crash_reports,
    "quality_scorecard": quality.quality_scorecard,
    "null_numeric_columns": quality.null_numeric_columns,
    "factor_cleanup_audit": quality.factor_cleanup_audit,
    "duplicate_dates": holiday_plans.duplicate_dates,
    "null_correlation": quality.null_correlation,
    "profile_nulls": quality.profile_nulls,
    "profile_table": quality.profile_table,
    "preview": reports.preview,
    "holiday_feed_coverage": holidays.holiday_feed_coverage,
    "holiday_calendar": holiday_plans.holiday_calendar,
    "region_rejects": holiday_plans.region_rejects,
    "collision_holiday_etl": etl.final_collisions,
    "earliest_date": holiday_plans.earliest_date,
    "late_arrival_report": quality.late_arrival_report,
    "latest_crash_versions": quality.latest_crash_versions,
    "duplicate_collision_audit": quality.duplicate_collision_audit,
    "count_by_borough": reports.count_by_borough,
    "count_by_year": reports.count_by_year,
    "count_by_severity": reports.count_by_severity,
    "count_by_location_type": reports.count_by_location_type,
    "count_by_holiday": reports.count_by_holiday,
    "count_by_holiday_year": reports.count_by_holiday_year,
    "avg_by_holiday": reports.avg_by_holiday,
    "monthly_pivot": reports.monthly_pivot,
    "casualty_trend": reports.casualty_trend,
    "severity_by_zone_year": reports.severity_by_zone_year,
    "hourly_weekday_profile": reports.hourly_weekday_profile,
    "holiday_severity_mix": reports.holiday_severity_mix,
    "vehicle_count_casualties": reports.vehicle_count_casualties,
    "density_grid": reports.density_grid,
    "zone_collision_density": reports.zone_collision_density,
    "street_hotspots": reports.street_hotspots,
    "intersection_hotspots": reports.intersection_hotspots,
    "factor_frequency": reports.factor_frequency,
    "vehicle_type_frequency": reports.vehicle_type_frequency,
    "vehicle_pair_counts": reports.vehicle_pair_counts,
    "factor_severity_lift": reports.factor_severity_lift,
    "road_user_casualties": reports.road_user_casualties,
    "factor_trend": reports.factor_trend,
    "dim_factors": star.dim_factors,
    "dim_severity": star.dim_severity,
    "dim_location_type": star.dim_location_type,
    "dim_vehicle_types": star.dim_vehicle_types,
    "dim_boroughs": star.dim_boroughs,
    "dim_holidays": star.dim_holidays,
}

DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
    "STRUCT(x DOUBLE, y DOUBLE)": "struct<x:double,y:double>",
    "STRUCT(x DOUBLE, y DOUBLE)[]": "array<struct<x:double,y:double>>",
}


def norm(v):
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    for t in ("crash_reports", "holiday_responses", "zone_boundaries"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(odd, t)}.parquet'")
    return con


def test_zone_vertices_agree_with_sql(spark, duck, odd):
    from crashlens.sources.zones import load_zone_boundaries

    ctes = (reference_sql("load_crash_reports").split("\nSELECT * FROM raw")[0])
    sql_vertices = duck.sql(
        ctes + "\nSELECT zone_id, part_no, ring_no, vertex_no, x, y FROM vertices"
    ).fetchall()
    expected = {(z, p, r, v): (x, y) for z, p, r, v, x, y in sql_vertices}
    got = {}
    for zone in load_zone_boundaries(spark, odd).collect():
        for p, part in enumerate(zone.polygons, 1):
            for r, ring in enumerate(part, 1):
                for v, vertex in enumerate(ring, 1):
                    got[(zone.zone_id, p, r, v)] = (vertex.x, vertex.y)
    assert got.keys() == expected.keys()
    assert max(max(abs(a - c), abs(b - d)) for (a, b), (c, d) in ((got[k], expected[k]) for k in got)) < 1e-9

from __future__ import annotations

import json
from datetime import datetime

import pytest

from crashlens.sources.crash_reports import CRASH_REPORTS_SCHEMA
from crashlens.sources.files import land_crash_csv, load_crash_csv, read_crash_csv, read_holiday_json, read_zone_geojson
from crashlens.sources.holidays import feed_coverage, holidays_from_coverage


def test_csv_headers_quotes_and_types(spark, tmp_path):
    # Made-up export rows for the test, with a quoted field holding doubled quotes.
    text = (
        'COLLISION_ID,CRASH DATE,ON STREET NAME,LATITUDE,NUMBER OF PERSONS INJURED,Extra Note\n'
        '7,07/04/2023,"x ""y"", z",40.7,2,\n'
        '8,,MAIN ST,not-a-number,,kept\n'
    )
    path = tmp_path / "crashes.csv"
    path.write_text(text)
    rows = read_crash_csv(spark, str(path)).collect()
    assert rows[0].collision_id == 7 and rows[0].on_street_name == 'x "y", z'
    assert rows[0].latitude == 40.7 and rows[0].number_of_persons_injured == 2.0
    assert rows[1].crash_date is None and rows[1].latitude is None and rows[1].extra_note == "kept"


def test_csv_header_collision_is_rejected(spark, tmp_path):
    path = tmp_path / "dup.csv"
    path.write_text("A B,a_b\n1,2\n")
    with pytest.raises(ValueError, match="a_b"):
        read_crash_csv(spark, str(path))


def test_holiday_json_files_walk(spark, tmp_path):
    # Made-up feed documents for the test: 2024 is cut off, so only 2025 is used.
    (tmp_path / "year=2025").mkdir()
    (tmp_path / "year=2024").mkdir()
    (tmp_path / "year=2025" / "h.json").write_text(json.dumps([{"date": "2025-07-04", "localName": "Summer Day", "global": True}]))
    (tmp_path / "year=2024" / "h.json").write_text('[{"date": "2024-07-04"')
    cov = feed_coverage(read_holiday_json(spark, str(tmp_path)), 2025, 2)
    got = {r.year: (r.status, r.used) for r in cov.collect()}
    assert got == {2025: ("ok", True), 2024: ("malformed", False), 2023: ("missing", False)}
    assert [r.localName for r in holidays_from_coverage(cov).collect()] == ["Summer Day"]


def test_geojson_polygon_and_multipolygon(spark, tmp_path):
    square = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    hole = [[0.5, 0.5], [1.0, 0.5], [1.0, 1.0], [0.5, 0.5]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"BoroName": "One", "id": 5, "area": 4.0},
             "geometry": {"type": "Polygon", "coordinates": [square, hole]}},
            {"type": "Feature", "properties": {"BoroName": "Two", "id": 6, "area": 8.0},
             "geometry": {"type": "MultiPolygon", "coordinates": [[square], [square]]}},
        ],
    }
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps(doc))
    zones = {r.zone_name: r for r in read_zone_geojson(spark, str(path), id_property="id", area_property="area").collect()}
    assert zones["One"].zone_id == 5 and len(zones["One"].polygons) == 1 and len(zones["One"].polygons[0]) == 2
    assert zones["One"].polygons[0][1][1].x == 1.0 and zones["One"].polygons[0][1][1].y == 0.5
    assert len(zones["Two"].polygons) == 2 and zones["Two"].shape_area_sqft == 8.0


def test_csv_loaded_with_token_rules(spark, tmp_path):
    # Made-up export rows for the test.
    path = tmp_path / "c.csv"
    path.write_text("COLLISION_ID,BOROUGH,NUMBER OF PERSONS KILLED\n1,N/A,0\n2,  ,1.5\n")
    with pytest.raises(Exception, match="number_of_persons_killed"):
        load_crash_csv(spark, str(path)).collect()
    rows = load_crash_csv(spark, str(path), strict=False).collect()
    assert rows[0].borough is None and rows[1].borough == "  "


def test_export_is_landed_exactly(spark, tmp_path):
    # Made-up export rows for the test: line breaks and spaces in text, whole numbers with a point.
    others = [f.name for f in CRASH_REPORTS_SCHEMA if f.name not in ("collision_id", "crash_date", "on_street_name", "number_of_cyclist_injured", "ingested_at")]
    header = ["COLLISION ID", "CRASH DATE", "ON STREET NAME", "NUMBER OF CYCLIST INJURED", *(c.upper().replace("_", " ") for c in others)]
    line = lambda *first: ",".join([*first, *([""] * len(others))]) + "\n"
    path = tmp_path / "export.csv"
    path.write_text(",".join(header) + "\n" + line("9007199254740993", " x ", '"A, ""B""\r\nC  "', "2.0") + line("4", "", '""', ""), newline="")
    moment = datetime(2024, 5, 6, 7, 8, 9, 10)
    land_crash_csv(spark, str(path), str(tmp_path / "landed"), moment)
    found = spark.read.parquet(str(tmp_path / "landed"))
    assert found.schema.names == CRASH_REPORTS_SCHEMA.names and [f.dataType for f in found.schema] == [f.dataType for f in CRASH_REPORTS_SCHEMA]
    rows = found.select("collision_id", "crash_date", "on_street_name", "number_of_cyclist_injured", "ingested_at").collect()
    assert {tuple(r) for r in rows} == {(9007199254740993, " x ", 'A, "B"\r\nC  ', 2, moment), (4, None, "", None, moment)}
    for wrong in ("two", "1.5"):
        path.write_text(",".join(header) + "\n" + line("1", "", "", wrong))
        with pytest.raises(Exception, match="number_of_cyclist_injured"):
            land_crash_csv(spark, str(path), str(tmp_path / f"landed-{wrong}"))

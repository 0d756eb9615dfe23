from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from crashlens.plans import star_tables
from crashlens.plans.etl import final_collisions
from crashlens.plans.star import STAR_DIMENSIONS, star_schema
from crashlens.sources import staged


@pytest.fixture(scope="module")
def final(spark, odd):
    return staged(final_collisions(spark, odd, start_year=2021).withColumn("note", F.lit("kept")), "final")


def cells(final):
    """Uses of every stripped value, by dimension."""
    rows = final.collect()
    return {s.name: Counter(r[c].strip() for r in rows for c in s.columns if r[c] is not None) for s in STAR_DIMENSIONS}


def test_published_set(spark, final, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    star_tables.publish(star_schema(final), root)
    read = star_tables.read_published(spark, root)
    assert "note" in read.fact.columns and read.fact.count() == final.count()
    used = star_tables.entry_uses(read).collect()
    want = cells(final)
    assert {(r.dimension, r.description): r.uses for r in used} == {(d, v): n for d, c in want.items() for v, n in c.items()}

    # a second run that stops before its last table leaves the first set readable
    small = star_schema(final.limit(5))
    broken = small.fact.selectExpr("*", "raise_error('stopped') as _stop")
    with pytest.raises(Exception, match="stopped"):
        star_tables.publish(star_tables.StarSchema(broken, small.dimensions), root)
    assert star_tables.read_published(spark, root).fact.count() == final.count()
    star_tables.publish(small, root)
    assert star_tables.read_published(spark, root).fact.count() == 5


def test_loads_keep_ids(spark, final, tmp_path):
    root = str(tmp_path / "loads")
    rows = star_tables.grow_by_year(final, root).collect()
    values: dict[str, dict[str, tuple[int, int]]] = {s.name: {} for s in STAR_DIMENSIONS}
    landed = final.collect()
    for year in sorted({r.ingested_at.year for r in landed}):
        for spec in STAR_DIMENSIONS:
            own = {r[c].strip() for r in landed if r.ingested_at.year == year for c in spec.columns if r[c] is not None}
            known = values[spec.name]
            for value in sorted(own - set(known), key=lambda v: v.encode()):
                known[value] = (len(known) + 1, year)
    uses = cells(final)
    want = {(d, i, v, year, uses[d][v]) for d, known in values.items() for v, (i, year) in known.items()}
    assert {tuple(r) for r in rows} == want
    # loading everything again adds nothing
    assert {tuple(r) for r in star_tables.grow_by_year(final, root).collect()} == want

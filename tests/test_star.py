from __future__ import annotations


from crashlens.operators.dimensions import build_dimension
from crashlens.plans.etl import final_collisions
from crashlens.plans.star import STAR_DIMENSIONS, star_schema


def test_vehicle_dimension_example(spark):
    df = spark.createDataFrame([(" Sedan ",), ("Sedan",), ("SEDAN",), ("bike",), (None,)], "v string")
    dim = build_dimension(df, ["v"], "Vehicle_type_id", "Vehicle_type_description").collect()
    assert [(r[0], r[1]) for r in dim] == [(1, "SEDAN"), (2, "Sedan"), (3, "bike")]


def test_staged_numbering_matches_single_task(spark):
    values = [f"v{i:05d}" for i in range(2500)] + ["Z", "a", "", "é", "  pad  "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    single = {r.desc: r.id for r in build_dimension(df, ["v"], "id", "desc").collect()}
    staged = {r.desc: r.id for r in build_dimension(df, ["v"], "id", "desc", max_single_task=10).collect()}
    assert single == staged
    assert sorted(single.values()) == list(range(1, len(single) + 1))
    assert sorted(single, key=lambda s: s.encode("utf-8")) == sorted(single, key=single.get)


def test_fact_round_trip(spark, odd):
    final = final_collisions(spark, odd, start_year=2015).cache()
    star = star_schema(final)
    fact = star.fact.cache()
    assert fact.count() == final.count()
    for spec in STAR_DIMENSIONS:
        dim = star.dimensions[spec.name]
        ids = [r[0] for r in dim.select(spec.id_col).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))
    # Joining every id back to its dimension restores the stripped text.
    spec = STAR_DIMENSIONS[1]
    dim = star.dimensions[spec.name]
    for column in spec.columns:
        back = fact.join(dim, fact[f"{column}_id"] == dim[spec.id_col], "left").select(spec.desc_col)
        orig = [r[0] for r in final.select(column).collect()]
        expected = [v.strip() if v is not None else None for v in orig]
        assert sorted(map(repr, (r[0] for r in back.collect()))) == sorted(map(repr, expected))


def test_star_schema_staged_numbering_matches(spark, odd):
    final = final_collisions(spark, odd, start_year=2015).cache()
    small = star_schema(final)
    staged = star_schema(final, max_single_task=3)
    for spec in STAR_DIMENSIONS:
        a = sorted(map(tuple, small.dimensions[spec.name].collect()))
        b = sorted(map(tuple, staged.dimensions[spec.name].collect()))
        assert a == b
    assert sorted(map(repr, small.fact.collect())) == sorted(map(repr, staged.fact.collect()))

from __future__ import annotations

from crashlens.llm.exact_dedup import exact_duplicates
from crashlens.llm.filters import likely_among, without


def test_filter_loses_no_wanted_row_and_settles_the_rest(spark, tmp_path):
    rows = spark.range(0, 60000).selectExpr("id", "repeat('x', cast(id % 7 as int)) as place", "true as gone")
    path = str(tmp_path / "wanted")
    spark.range(0, 60000, 3).write.parquet(path)
    wanted = spark.read.parquet(path)
    likely = {r.id for r in likely_among(rows, wanted, "id").select("id").collect()}
    assert likely >= set(range(0, 60000, 3)) and len(likely) < 21000
    rest = without(rows, wanted, "id")
    assert rest.columns == rows.columns
    assert sorted(r.id for r in rest.select("id").collect()) == [i for i in range(60000) if i % 3]
    nothing = wanted.where("id < 0")
    assert without(rows, nothing, "id").count() == 60000 and likely_among(rows, nothing, "id").isEmpty()


def test_equal_texts_are_filtered_before_they_are_shuffled(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = exact_duplicates(docs)._jdf.queryExecution().optimizedPlan().toString()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = plan.splitlines()
    bitmap = next(i for i, line in enumerate(lines) if "Join" in line and "word" in line)
    suspects = next(i for i, line in enumerate(lines) if "Join" in line and "suspect" in line)
    assert suspects < bitmap and depth(lines[suspects]) < depth(lines[bitmap])

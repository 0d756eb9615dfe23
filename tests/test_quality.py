from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd

from crashlens.plans import quality
from crashlens.sources.crash_reports import load_crash_reports


def test_null_correlation_matches_pandas(spark, odd):
    df = load_crash_reports(spark, odd)
    pdf = df.toPandas()
    ind = pdf.isna().astype(int)
    got = {(r.col_a, r.col_b): r.r for r in quality.null_correlation(spark, odd).collect()}
    assert len(got) == len(pdf.columns) ** 2
    for a in pdf.columns:
        for b in pdf.columns:
            sa, sb = ind[a].std(ddof=0), ind[b].std(ddof=0)
            if sa == 0 or sb == 0:
                assert got[(a, b)] is None
            else:
                exp = ((ind[a] - ind[a].mean()) * (ind[b] - ind[b].mean())).mean() / (sa * sb)
                assert abs(got[(a, b)] - exp) < 1e-9


def test_profile_nulls_ranks(spark, odd):
    prof = quality.profile_nulls(spark, odd).where("stage = 'raw'").collect()
    pdf = load_crash_reports(spark, odd).toPandas()
    exp = (pdf.isna().mean() * 100).to_dict()
    assert {r.column_name: round(r.null_pct, 9) for r in prof} == {k: round(v, 9) for k, v in exp.items()}
    order = sorted(exp.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [r.column_name for r in sorted(prof, key=lambda r: r.rank)] == [k for k, _ in order]


def test_latest_versions_and_duplicate_audit(spark, odd):
    pdf = load_crash_reports(spark, odd).toPandas()
    latest = quality.latest_crash_versions(spark, odd).toPandas()
    assert latest["collision_id"].is_unique
    assert len(latest) == pdf["collision_id"].nunique()
    maxes = pdf.groupby("collision_id")["ingested_at"].max()
    assert (latest.set_index("collision_id")["ingested_at"] == maxes.loc[latest["collision_id"]].values).all()
    audit = {r.collision_id: r for r in quality.duplicate_collision_audit(spark, odd).collect()}
    others = [c for c in pdf.columns if c not in ("collision_id", "ingested_at")]
    for cid, g in pdf.groupby("collision_id"):
        if len(g) < 2:
            assert cid not in audit
            continue
        r = audit[cid]
        assert r.landings == len(g) and r.versions == g["ingested_at"].nunique()
        changed = len(g[others].astype(object).where(g[others].notna(), "<null>").drop_duplicates()) > 1
        assert r.changed == changed


def test_validation_rules(spark, odd):
    broken = quality.validate_crash_reports(spark, odd).toPandas()
    pdf = load_crash_reports(spark, odd, strict=False).toPandas()
    assert set(broken["rule"]) <= set(quality.RULES)
    assert (broken["rule"] == "null_date").sum() == pdf["crash_date"].isna().sum()
    assert (broken["rule"] == "zero_location").sum() == (pdf["location"] == "(0.0, 0.0)").sum()
    incomplete = pdf["vehicle_type_code_1"].isna() | pdf["number_of_persons_injured"].isna() | pdf["number_of_persons_killed"].isna()
    assert (broken["rule"] == "incomplete").sum() == incomplete.sum()
    card = quality.quality_scorecard(spark, odd).toPandas()
    months = pd.to_datetime(pdf["ingested_at"]).dt.to_period("M")
    assert card.groupby("landing_month")["rows_landed"].first().sum() == len(pdf)
    assert len(card) == months.nunique() * len(quality.RULES)
    per_rule = card.groupby("rule")["rows_broken"].sum().to_dict()
    counted = defaultdict(int, broken.groupby("rule").size().to_dict())
    assert all(per_rule[k] == counted[k] for k in quality.RULES)
    late = quality.late_arrival_report(spark, odd).toPandas()
    assert late["rows_landed"].sum() == len(pdf)
    assert not math.isnan(late["max_lag_days"].max())

"""Physical plans: no Python evaluation, no cross product, pruned and pushed scans."""

from __future__ import annotations

import pytest

from ecolake.plans import enrolment, index, quality, schools

REPORTS = [
    schools.ips_stats_by_academy,
    schools.primary_school_join,
    schools.star_join,
    schools.fact_aggregated,
    quality.validate_tables,
    quality.join_fanout_report,
    index.ips_percent_rank,
    index.top_ips_schools_by_department,
    index.headcount_rollup,
    enrolment.class_size_by_ips_decile,
    enrolment.school_registry,
    enrolment.class_size_by_band,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_or_cross_product(spark, sf001, report):
    df = report(spark, sf001)
    df.collect()
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _read_schemas(plan: str) -> list[set[str]]:
    out = []
    for line in plan.splitlines():
        if "ReadSchema: struct<" in line:
            body = line.split("ReadSchema: struct<", 1)[1].rsplit(">", 1)[0]
            out.append({f.split(":")[0] for f in body.split(",")})
    return out


def test_enrolment_scan_reads_only_join_keys(spark, sf001):
    schemas = _read_schemas(_plan(schools.ips_stats_by_academy(spark, sf001)))
    assert {"denomination", "department", "patronym"} in schemas
    assert {"department", "patronym"} in schemas


def test_area_filter_reaches_the_scan(spark, sf001):
    plan = schools.filter_areas(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "In(dept_code" in plan


def test_top_five_limits_before_the_shuffle(spark, sf001):
    plan = index.top_ips_schools_by_department(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan

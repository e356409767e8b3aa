"""Each report at sf0.01 against the SQL beside it, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ecolake.plans import classes, enrolment, equity, feed, index, profile, quality, registry, schools
from ecolake.testing import bag_difference

CASES = [
    (feed.enrolment_history, feed.ENROLMENT_HISTORY_SQL),
    (feed.enrolment_known_by_month, feed.ENROLMENT_KNOWN_BY_MONTH_SQL),
    (equity.social_gap_breakdown, equity.SOCIAL_GAP_BREAKDOWN_SQL),
    (equity.class_size_cap, equity.CLASS_SIZE_CAP_SQL),
    (profile.school_year_profile, profile.SCHOOL_YEAR_PROFILE_SQL),
    (schools.bronze_ingest, schools.BRONZE_INGEST_SQL),
    (schools.silver_conform, schools.SILVER_SQL),
    (schools.gold_publish, schools.GOLD_BANDED_SQL),
    (schools.full_refresh, schools.FULL_REFRESH_SQL),
    (schools.primary_school_join, schools.PRIMARY_JOIN_SQL),
    (schools.middle_school_join, schools.MIDDLE_JOIN_SQL),
    (schools.ips_stats_by_academy, schools.IPS_STATS_BY_ACADEMY_SQL),
    (schools.headcount_by_academy, schools.HEADCOUNT_BY_ACADEMY_SQL),
    (schools.dim_school, schools.DIM_SCHOOL_SQL),
    (schools.dim_index, schools.DIM_INDEX_SQL),
    (schools.dim_geo, schools.DIM_GEO_SQL),
    (schools.dim_date, schools.DIM_DATE_SQL),
    (schools.fact_headcount, schools.FACT_HEADCOUNT_SQL),
    (schools.fact_aggregated, schools.FACT_AGGREGATED_SQL),
    (schools.star_join, schools.STAR_JOIN_SQL),
    (schools.headcount_by_level, schools.HEADCOUNT_BY_LEVEL_SQL),
    (schools.filter_areas, schools.FILTER_AREAS_SQL),
    (schools.deduplicate_silver, schools.DEDUPLICATE_SILVER_SQL),
    (schools.ips_stats_by_academy_dedup, schools.IPS_STATS_BY_ACADEMY_DEDUP_SQL),
    (schools.headcount_trend, schools.HEADCOUNT_TREND_SQL),
    (schools.clustered_write, schools.SILVER_SQL),
    (schools.table_overwrite, schools.TABLE_OVERWRITE_SQL),
    (schools.table_preview, schools.TABLE_PREVIEW_SQL),
    (quality.validate_tables, quality.VALIDATE_TABLES_SQL),
    (quality.duplicate_source_rows, quality.DUPLICATE_SOURCE_ROWS_SQL),
    (quality.unmatched_enrolment, quality.UNMATCHED_ENROLMENT_SQL),
    (quality.join_fanout_report, quality.JOIN_FANOUT_REPORT_SQL),
    (index.index_rows, index.INDEX_ROWS_SQL),
    (index.index_for_lookups, index.INDEX_ROWS_SQL),
    (index.school_year_index, index.SCHOOL_YEAR_INDEX_SQL),
    (index.invalid_index_values, index.INVALID_INDEX_VALUES_SQL),
    (index.conflicting_index_rows, index.CONFLICTING_INDEX_ROWS_SQL),
    (index.top_ips_schools_by_department, index.TOP_IPS_SCHOOLS_BY_DEPARTMENT_SQL),
    (index.ips_percent_rank, index.IPS_PERCENT_RANK_SQL),
    (index.ips_stats_by_academy_year, index.IPS_STATS_BY_ACADEMY_YEAR_SQL),
    (index.ips_stats_by_department, index.IPS_STATS_BY_DEPARTMENT_SQL),
    (index.band_counts_by_academy, index.BAND_COUNTS_BY_ACADEMY_SQL),
    (index.band_mix_by_sector, index.BAND_MIX_BY_SECTOR_SQL),
    (index.sector_gap_by_academy, index.SECTOR_GAP_BY_ACADEMY_SQL),
    (index.ips_distribution, index.IPS_DISTRIBUTION_SQL),
    (index.ips_year_over_year, index.IPS_YEAR_OVER_YEAR_SQL),
    (index.school_ips_history, index.SCHOOL_IPS_HISTORY_SQL),
    (index.headcount_rollup, index.HEADCOUNT_ROLLUP_SQL),
    (index.band_pivot_by_academy, index.BAND_PIVOT_BY_ACADEMY_SQL),
    (index.ips_trend_by_department, index.IPS_TREND_BY_DEPARTMENT_SQL),
    (index.ips_band_transitions, index.IPS_BAND_TRANSITIONS_SQL),
    (enrolment.enrolment_school_year, enrolment.ENROLMENT_SCHOOL_YEAR_SQL),
    (enrolment.enrolment_by_grade, enrolment.ENROLMENT_BY_GRADE_SQL),
    (enrolment.enrolment_totals_by_year, enrolment.ENROLMENT_TOTALS_BY_YEAR_SQL),
    (enrolment.class_size_by_school, enrolment.CLASS_SIZE_BY_SCHOOL_SQL),
    (enrolment.class_size_by_band, enrolment.CLASS_SIZE_BY_BAND_SQL),
    (enrolment.class_size_by_band_year, enrolment.CLASS_SIZE_BY_BAND_YEAR_SQL),
    (enrolment.class_size_by_ips_decile, enrolment.CLASS_SIZE_BY_IPS_DECILE_SQL),
    (enrolment.index_coverage_by_academy, enrolment.INDEX_COVERAGE_BY_ACADEMY_SQL),
    (enrolment.headcount_reconciliation, enrolment.HEADCOUNT_RECONCILIATION_SQL),
    (enrolment.enrolment_total_check, enrolment.ENROLMENT_TOTAL_CHECK_SQL),
    (enrolment.school_registry, enrolment.SCHOOL_REGISTRY_SQL),
    (enrolment.grade_cohort_flow, enrolment.GRADE_COHORT_FLOW_SQL),
    (classes.class_size_by_grade, classes.CLASS_SIZE_BY_GRADE_SQL),
    (classes.class_size_vs_peers, classes.CLASS_SIZE_VS_PEERS_SQL),
    (registry.dim_school_history, registry.DIM_SCHOOL_HISTORY_SQL),
    (registry.school_link_by_name, registry.SCHOOL_LINK_BY_NAME_SQL),
    (feed.current_enrolment, feed.CURRENT_ENROLMENT_SQL),
    (feed.json_feed_scan, feed.JSON_FEED_SCAN_SQL),
    (feed.feed_late_arrivals, feed.FEED_LATE_ARRIVALS_SQL),
    (feed.feed_orphan_messages, feed.FEED_ORPHAN_MESSAGES_SQL),
    (feed.feed_stream_ingest, feed.FEED_STREAM_INGEST_SQL),
    (feed.feed_stream_dedup, feed.FEED_STREAM_DEDUP_SQL),
    (feed.feed_upsert_enrolment, feed.FEED_UPSERT_ENROLMENT_SQL),
    (feed.feed_pupils_by_academy, feed.FEED_PUPILS_BY_ACADEMY_SQL),
    (feed.feed_class_size_by_band, feed.FEED_CLASS_SIZE_BY_BAND_SQL),
    (feed.feed_hourly_counts, feed.FEED_HOURLY_COUNTS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, duck_sf001, report, sql):
    actual = report(spark, sf001).toPandas()
    expected = duck_sf001.execute(sql).df()
    assert bag_difference(actual, expected) is None


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ips_ecole", "ips_college", "effectifs_ecole", "effectifs_college", "classes_par_niveau", "enrolment_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, report, sql):
    """The same on tables with nulls, repeated rows and repeated keys."""
    actual = report(spark, odd_dir).toPandas()
    expected = duck_odd.execute(sql).df()
    assert bag_difference(actual, expected) is None

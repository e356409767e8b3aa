"""The command-line entry point."""

from __future__ import annotations

from ecolake.__main__ import jobs, main


def test_jobs_are_documented_report_functions():
    found = jobs()
    for name in ("full_refresh", "silver_conform", "school_year_index", "class_size_by_band", "feed_upsert_enrolment"):
        assert name in found
    assert all(fn.__doc__ for fn in found.values())


def test_list_prints_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(jobs())

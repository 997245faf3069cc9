"""Test that audits and summaries include trips after the published history unless their window excludes them."""

import pytest

from tests.build import FIRST_LOAD_TIME, create_df, raw, staged, trip
from tripmill.analytics.refunds import match_refunds
from tripmill.quality import monitors, revisions
from tripmill.schemas import REPORT_SCHEMA
from tripmill.sketches import distinct, membership, overlap
from tripmill.sources.lookups import build_default_lookup
from tripmill.windows import HISTORY_WINDOW


@pytest.fixture
def rows(spark):
    overrides = ({}, {"load": 1, "tip_amount": 1.0}, {"fare_amount": -10.0})
    return raw(spark, [trip("2026-03-01", **override) for override in overrides])


@pytest.mark.parametrize(
    "job",
    [
        revisions.conflicting_copies,
        revisions.version_history,
        revisions.completeness,
        distinct.sketch_loads,
        overlap.sign_loads,
        match_refunds,
    ],
)
def test_raw_table_job_respects_date_window(rows, job):
    assert not job(rows).isEmpty() and job(rows, HISTORY_WINDOW).isEmpty()


def test_multi_table_jobs_include_trips_after_history_window(spark, warehouse, rows):
    assert (
        revisions.find_restatements(rows, build_default_lookup(spark), FIRST_LOAD_TIME)
        .first()
        .change_kind
        == "appeared"
    )
    assert (
        monitors.reconcile(rows, staged(spark, []), create_df(spark, REPORT_SCHEMA, []))
        .first()
        .rejected_rows
        == 1
    )
    membership.build_key_filter(warehouse, rows)
    assert membership.probe_key_filter(warehouse, rows).first().maybe_seen

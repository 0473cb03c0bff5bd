"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cabmetrics.plans import cleaning_jobs, delivery_jobs, kpi_jobs, movement_jobs, reference_sql, report_jobs, source_jobs, step_jobs
from cabmetrics.plans.movement_sql import MOVEMENT_SQL
from compare import duck_connection, frames_equal

REFERENCE_SQL = reference_sql.REFERENCE_SQL | MOVEMENT_SQL
MODULES = (cleaning_jobs, delivery_jobs, kpi_jobs, movement_jobs, report_jobs, source_jobs, step_jobs,)
# Step jobs whose plain name is taken by the column function they apply.
RENAMED = {"pickup_hour": step_jobs.pickup_hour_step, "percent_removed": step_jobs.percent_removed_step}
JOBS = {
    name: getattr(module, name)
    for module in MODULES
    for name in REFERENCE_SQL
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}
JOBS.update(RENAMED)

# The odd tables (nulls, repeated rows, repeated keys) exercise the core rules.
ODD_CASES = [
    "trusted_trips",
    "refined_trips",
    "iqr_fences",
    "zone_efficiency",
    "demand_by_day_band",
    "quality_impact",
    "duplicate_trip_records",
    "text_feed_typed_trips",
    "file_layout_trusted_trips",
    *MOVEMENT_SQL,
]


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


STEPS = sorted(n for n in REFERENCE_SQL if JOBS[n].__module__ == step_jobs.__name__)
MAIN = sorted(n for n in REFERENCE_SQL if n not in STEPS)


def check(spark, tables: str, name: str) -> None:
    expected = duck_connection(tables).sql(REFERENCE_SQL[name]).df()
    diff = frames_equal(JOBS[name](spark, tables), expected)
    assert diff is None, diff


@pytest.mark.parametrize("name", MAIN)
def test_matches_reference_sf001(spark, data_root, name):
    check(spark, f"{data_root}/sf0.01", name)


# Single steps are plain filters and projections: the smallest tables suffice.
@pytest.mark.parametrize("name", STEPS)
def test_step_matches_reference_sf0001(spark, data_root, name):
    check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_odd_tables(spark, data_root, name):
    check(spark, f"{data_root}/odd", name)

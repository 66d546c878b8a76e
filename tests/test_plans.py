"""Plan shape: no nested-loop or cartesian joins, and no Python evaluation in batch plans."""

import pytest

from sprayguard.plans import jobs

BATCH_JOBS = [
    "treatment_rows", "governing_treatment", "rain_since", "overview_cells", "report_order",
    "application_exposure", "interval_compliance", "export_snapshot_diff", "weather_page_rows",
]


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_nested_loops_or_python(spark, small_dir, name):
    text = _plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_parquet_scan_prunes_columns(spark, small_dir):
    df = jobs.last_application(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "bemerkung" not in text
    assert "menge" not in text

"""Physical-plan checks: pruning, pushdown, partial aggregation and no per-row Python."""

from __future__ import annotations

import pytest

from vitalspark.plans import preparation, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_means_prune_columns_and_push_the_key_filter(spark, data_dir):
    plan = _plan(preparation.patient_vital_means(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(No)]" in plan
    assert "taken_at" not in plan and "received_at" not in plan
    # Partial aggregation on the map side, then the final one after the shuffle.
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning(No" in plan


@pytest.mark.parametrize("job", [preparation.patient_vital_means, preparation.category_codes,
                                 preparation.encode_cohort_attributes, profiling.repeated_readings,
                                 profiling.approx_vital_quantiles, profiling.roster_coverage])
def test_no_row_at_a_time_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "PythonUDF" not in plan

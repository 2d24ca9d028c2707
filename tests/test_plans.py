"""Plan checks: no Python on executors outside page and workbook parsing,
and no window without partitioning."""

import re

import pytest

from gridcast.plans import evaluation, feed, runs

JOBS = [feed.upsert_game_results, feed.late_results, feed.latest_week, feed.score_corrections,
        feed.quarantine_results, feed.approx_distinct_pairings, evaluation.accuracy_by_split,
        evaluation.class_report, evaluation.best_model_per_league, evaluation.model_scoreboard,
        evaluation.pair_scoreboard, evaluation.orphan_predictions, evaluation.approx_probability_quantiles,
        runs.run_summary, runs.epoch_curves, runs.early_stop_point, runs.search_summary]
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line

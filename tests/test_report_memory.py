"""Reports with a group for nearly every verdict hold a bounded number of rows in a task."""

import pytest

from vigil.operators import reports, sizing
from vigil.session import stored
from vigil.sources.store import VERDICT_COLUMNS


def verdicts(spark):
    # Made-up verdicts: 500 records, each judged twice in every run, with other outcomes.
    return stored(spark.range(2000).selectExpr(
        "concat('run', id % 2) validation_id", "'CRM_CUSTOMER' table_name", "'PHONE' column_name", "'R004' rule_code",
        "cast(id div 4 as string) record_id", "id % 3 = 0 is_valid", "cast(null as string) error_message",
        "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, 0, 0, id) validation_timestamp",
    ).select(*VERDICT_COLUMNS))


@pytest.mark.parametrize(
    "report", ["duplicate_verdicts", "run_over_run_regressions", "failure_episodes", "customer_quality_flags", "without_copies"]
)
def test_rows_are_combined_after_the_shuffle(spark, monkeypatch, report):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    df = getattr(reports, report)(verdicts(spark))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert df.count() > 0 and df.rdd.getNumPartitions() == 40

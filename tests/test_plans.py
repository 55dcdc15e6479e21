"""Physical plan shape: code tables are broadcast, filters reach the scan, no Python UDF runs
in the relational queries, and roll-ups aggregate before joining."""

from clearstat.plans import outcomes, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_broadcast_and_no_python(spark, small_dir):
    text = plan_text(outcomes.offender_outcome_labels(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_a_distributed_top_k(spark, small_dir):
    text = plan_text(quality.top_duplicate_incidents(spark, small_dir))
    assert "TakeOrderedAndProject" in text

"""The physical plans have the shape the jobs were written for."""

import os

from roadstats.jobs import detection, violations


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_is_pruned_and_filtered(spark, data_root):
    df = violations.count_by_location(spark, os.path.join(data_root, "sf0.001"))
    explain = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [In(Violation_Type" in explain
    assert "ReadSchema: struct<Location:string,Violation_Type:string>" in explain


def test_rules_use_no_pairwise_or_python_operators(spark, data_root):
    df = detection.detect_violations(spark, os.path.join(data_root, "sf0.001"))
    text = _plan(df)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "MapInPandas"):
        assert banned not in text


def test_reports_scan_the_feed_once(spark, data_root):
    from roadstats.plans.reports import core_report_rows, count_cube

    combined = violations.combined(spark, os.path.join(data_root, "sf0.001"))
    final = count_cube(combined)._jdf.queryExecution().executedPlan().toString()
    assert final.count("violation_feed.parquet") == 1
    text = _plan(core_report_rows(combined))
    assert "PythonUDF" not in text and "violation_feed" not in text  # the reports read the saved counts


def test_rule_plans_never_read_pixels_again(spark, data_root):
    # Pixels are read once, while the first red lights are found and saved.
    for job in (detection.detect_violations, detection.violation_annotations, detection.detection_summary):
        text = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "data:binary" not in text


def test_report_branches_share_one_aggregate(spark, data_root):
    from roadstats.plans.dashboard import dashboard_tables

    df = dashboard_tables(violations.combined(spark, os.path.join(data_root, "sf0.001")))
    assert "violation_feed" not in _plan(df)  # branches read the saved aggregate

"""Physical plans: native evaluation, pruned scans and one shuffle on the alert path."""

from __future__ import annotations

import logsift.plans.access as access
import logsift.plans.kafka as kafka
from compare import data_dir


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_plan_is_native_with_one_hash_shuffle(spark):
    physical = _physical(access.error_alerts_readme_threshold(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in physical and "EvalPython" not in physical
    assert physical.count("Exchange hashpartitioning") == 1
    assert "Generate inline" in physical


def test_scans_read_only_needed_columns(spark):
    physical = _physical(access.window_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:string>" in physical
    physical = _physical(kafka.kafka_event_time_alerts(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,logs)]" in physical
    assert "ReadSchema: struct<value:binary,topic:string>" in physical


def test_bursts_use_no_window_function(spark):
    physical = _physical(access.error_bursts(spark, data_dir("sf0.01")))
    assert "WindowExec" not in physical and "RunningWindowFunction" not in physical
    assert physical.count("Exchange hashpartitioning") == 1


def test_frequency_aggregates_before_the_shuffle(spark):
    physical = _physical(access.error_frequency_ip(spark, data_dir("sf0.01")))
    assert physical.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in physical


def test_spread_deals_out_only_scans_with_few_splits(spark):
    from logsift.sources import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many

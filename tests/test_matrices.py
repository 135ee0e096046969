"""Tests for distributing array computations across tasks."""

from rostrum.operators.matrices import choose_task_count


def test_task_count_scales_with_workload_even_on_few_cores(spark):
    assert (
        choose_task_count(spark, 0, 10, 100)
        == choose_task_count(spark, 10, 10, 100)
        == 1
    )
    assert (
        choose_task_count(spark, 10**6, 1, 10**6)
        == spark.sparkContext.defaultParallelism
    )
    assert choose_task_count(spark, 10**9, 10, 100) == 10**7

"""Tests that steps run in parallel, within the concurrency limit, as part of the caller's job."""

import time
from threading import Barrier

import pytest

from geoherald.jobs.steps import Step, run_steps


def test_run_steps_limits_concurrency_propagates_local_properties_and_runs_exclusive_steps_last(
    spark,
):
    barrier = Barrier(2, timeout=60)
    running = []
    observed = []
    sc = spark.sparkContext

    def make_step(is_exclusive):
        def run():
            running.append(run)
            if not is_exclusive:
                barrier.wait()
            observed.append((is_exclusive, len(running), sc.getLocalProperty("owner")))
            if not is_exclusive:
                barrier.wait()
            running.remove(run)
            return []

        return Step(run, is_exclusive)

    sc.setLocalProperty("owner", "caller")
    run_steps(
        spark,
        Step(
            lambda: [
                make_step(is_exclusive)
                for is_exclusive in (True, False, False, True, False, False)
            ]
        ),
        2,
    )
    sc.setLocalProperty("owner", None)
    assert observed == [(False, 2, "caller")] * 4 + [(True, 1, "caller")] * 2


def test_failure_waits_for_running_steps_and_skips_pending_steps(spark):
    completed = []

    def fail():
        raise OSError("made up for the test")

    def run_slow_step():
        time.sleep(1)
        completed.append("slow")
        return [Step(run_slow_step)]

    with pytest.raises(OSError, match="made up"):
        run_steps(
            spark,
            Step(lambda: [Step(fail), Step(run_slow_step), Step(run_slow_step)]),
            2,
        )
    assert completed == ["slow"]


def test_interrupting_caller_thread_aborts_run(spark):
    def interrupt():
        spark._jvm.Thread.currentThread().interrupt()
        return [Step(pytest.fail)]

    with pytest.raises(Exception, match="InterruptedException"):
        run_steps(spark, Step(interrupt), 2)

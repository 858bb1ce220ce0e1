"""Submit independent Spark jobs from a small thread pool when each alone would leave most cores idle."""

from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Keep concurrency low because each step may hold a broadcast in driver memory.
MAX_CONCURRENT_STEPS = 4


@dataclass(frozen=True)
class Step:
    """A group of Spark jobs. ``run`` returns the downstream steps. A step with ``is_lone`` set runs exclusively."""

    run: Callable[[], Sequence["Step"]]
    is_lone: bool = False


def run_steps(spark: SparkSession, root_step: Step, max_concurrency: int) -> None:
    """Run a step and all downstream steps, exclusive ones last. They inherit the caller's job group and scratch space.

    After an error no new step is started, and the error is raised once the running steps have finished.
    """
    pending = deque()
    exclusive = deque()
    running = set()
    next_steps = root_step.run()
    with ThreadPoolExecutor(max_concurrency) as pool:
        while next_steps or pending or running or exclusive:
            for step in next_steps:
                (exclusive if step.is_lone else pending).append(step)
            # Stopping a stream interrupts the caller's JVM thread, which only detects this when it sleeps or waits.
            spark._jvm.Thread.sleep(0)
            while pending and len(running) < max_concurrency:
                running.add(
                    pool.submit(
                        copy_context().run,
                        inheritable_thread_target(spark)(pending.popleft().run),
                    )
                )
            if running:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                next_steps = [step for future in done for step in future.result()]
            else:
                next_steps = exclusive.popleft().run()

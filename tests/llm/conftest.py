import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.llm import corpora


@pytest.fixture
def corpus_folder(tmp_path_factory):
    """Return a function that writes a ``documents`` table to a new folder, split round-robin across three files."""

    def write_corpus(docs):
        folder = tmp_path_factory.mktemp("corpus")
        (folder / "documents.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                corpora.as_arrow(docs[part::3]),
                folder / "documents.parquet" / f"{part}.parquet",
            )
        return str(folder)

    return write_corpus


@pytest.fixture
def documents(spark, corpus_folder):
    return lambda docs: spark.read.parquet(
        f"{corpus_folder(list(docs))}/documents.parquet"
    )


@pytest.fixture
def unreliable():
    """Make each task that reads the documents fail on its first attempt, after emitting all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    return lambda docs: docs.select("doc_id", "text").mapInArrow(
        fail_first_attempt, "doc_id long, text string"
    )


@pytest.fixture
def with_lost_shuffles(spark):
    """Run a callable while repeatedly unregistering all completed shuffle output to simulate executor loss.

    The interval between losses grows exponentially so that the job can still finish on a slow machine.
    """
    spark_env = spark.sparkContext._jsc.sc().env()

    def run_with_shuffle_loss(action):
        with ThreadPoolExecutor(1) as pool:
            future, interval_seconds = pool.submit(action), 0.6
            while not wait([future], interval_seconds).done:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                interval_seconds *= 1.15
            return future.result()

    return run_with_shuffle_loss


@pytest.fixture
def as_on_large_input(settings):
    """Simulate large input by forcing salted shuffle joins and small Arrow batches."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.geoherald.join.rows_per_salt": "20",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_folder):
    table = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=corpora.SCHEMA.names
    )
    return [corpora.Doc(**row) for row in table.to_pylist()]

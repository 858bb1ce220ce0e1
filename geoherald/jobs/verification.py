"""Reconcile a deployment's notices with its stored results, and redeliver lost results.

The checks don't modify the deployment, so they can run alongside a live service. Notices are read before
results, the reverse of the write order. In-progress work may therefore be reported as
unfinished, but never as lost.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geoherald.deployment import Deployment
from geoherald.jobs.compare import compare_isolated
from geoherald.jobs.ingest import landed_files
from geoherald.jobs.outbox import Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.jobs.redrive import get_pending_dead_letters
from geoherald.operators.notices import explode_source_files
from geoherald.operators.skew import look_up
from geoherald.session import materialize
from geoherald.sources import commits
from geoherald.sources.tile_stores import TileStore

_IS_INVALID_EXPR = "state IN ('missing', 'lost', 'damaged', 'stray')"
_STATE_EXPR = """CASE WHEN fault IS NOT NULL THEN fault.state
    WHEN successes > 0 AND NOT is_committed THEN 'missing'
    WHEN successes > 1 THEN 'doubled' WHEN successes = 1 THEN 'delivered'
    WHEN is_committed THEN 'unannounced' WHEN is_begun THEN 'unfinished' ELSE 'failed' END"""


def _reconcile_batches(outbox: Outbox, status: DataFrame) -> DataFrame:
    files = commits.verify_committed(
        outbox.spark, outbox.deployment.results
    ).withColumnRenamed("key", "batch_key")
    notices = status.selectExpr("batch_key", "status", "size(source_files) AS named")
    batches = files.unionByName(notices, allowMissingColumns=True).groupBy("batch_key")
    batches = batches.agg(
        expr("count_if(status = 'succeeded') AS successes"),
        expr("count_if(state != 'uncommitted') > 0 AS is_committed"),
        expr("count(state) > 0 AS is_begun"),
        expr(f"min(struct(state, file)) FILTER (WHERE {_IS_INVALID_EXPR}) AS fault"),
        expr("coalesce(sum(named), 0) AS named_files"),
        expr("coalesce(sum(row_count), 0) AS result_rows"),
    )
    columns = (
        "batch_key",
        f"{_STATE_EXPR} AS state",
        "named_files",
        "result_rows",
        "fault.file AS faulty_file",
    )
    return materialize(batches.selectExpr(*columns))


def reconcile_results(outbox: Outbox) -> DataFrame:
    """Return the ``state``, the ``named_files`` in notices and the readable ``result_rows`` per ``batch_key``.

    A batch is 'delivered' if it has one success notice and a valid result, and 'failed' if it has only
    a failure notice. It is 'unfinished' until its result is committed, then 'unannounced' until the notice
    is sent. Any other state is an error: 'doubled' for duplicate notices, 'missing' for an absent result,
    or 'lost', 'damaged' or 'stray' for a result with a ``faulty_file``.
    """
    return _reconcile_batches(outbox, outbox.status.read())


def _find_files_to_restore(status: DataFrame, batch_states: DataFrame) -> DataFrame:
    """Return each ``source_file`` whose latest result is invalid, with that result's ``batch_key``."""
    latest = expr("max(struct(sent_at, batch_key)).batch_key AS batch_key")
    files = materialize(
        explode_source_files(status.filter("status = 'succeeded'"))
        .groupBy("source_file")
        .agg(latest)
    )
    return look_up(
        files,
        batch_states.filter(_IS_INVALID_EXPR).select("batch_key"),
        "batch_key",
        "left_semi",
    )


def verify_deployment(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return each ``finding`` with its ``subject``, ``detail`` and ``needs_action`` flag, or no rows if healthy.

    A batch that is neither delivered nor failed yields '<state>_result'. It needs action if it has duplicate
    notices, or if it is invalid and still the latest for some file. A pending 'dead_letter' always needs action. An
    'unreported_file' has had no notice since it landed; like unfinished results, it only needs a running service.
    """
    outbox = Outbox(spark, deployment)
    status = outbox.status.read()
    batch_states = _reconcile_batches(outbox, status)
    restore_counts = (
        _find_files_to_restore(status, batch_states).groupBy("batch_key").count()
    )
    batches = batch_states.filter("state NOT IN ('delivered', 'failed')").join(
        restore_counts, "batch_key", "left"
    )
    last_notified = (
        explode_source_files(status)
        .groupBy("source_file")
        .agg(F.max("sent_at").alias("sent_at"))
    )
    files = landed_files(spark, deployment).join(last_notified, "source_file", "left")
    findings = [
        batches.selectExpr(
            "concat(state, '_result') AS finding",
            "batch_key AS subject",
            "faulty_file AS detail",
            "count IS NOT NULL OR state = 'doubled' AS needs_action",
        ),
        files.filter("sent_at IS NULL OR sent_at < landed_at").selectExpr(
            "'unreported_file'", "source_file", "concat('landed ', landed_at)", "false"
        ),
        get_pending_dead_letters(outbox).selectExpr(
            "'dead_letter'", "source_file", "error", "true"
        ),
    ]
    return materialize(reduce(DataFrame.union, findings))


def restore_results(
    spark: SparkSession, deployment: Deployment, store: TileStore
) -> DataFrame:
    """Reprocess the files whose latest result is invalid, using :func:`geoherald.jobs.compare.compare_isolated`.

    The current files and subscriptions are used. Each file gets a new result and notice, and the invalid
    result directories are left untouched. A second call picks up only the files that couldn't be restored.
    """
    outbox = Outbox.open(spark, deployment)
    status = outbox.status.read()
    files = _find_files_to_restore(
        status, _reconcile_batches(outbox, status)
    ).selectExpr("source_file", "batch_key AS version")
    return compare_isolated(
        deployment, materialize(files), store, CurrentSubscriptions(spark, deployment)()
    )

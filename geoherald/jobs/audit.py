"""Audit a load: reconcile submitted files against notices and summarize run metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoherald.operators import deliveries, notices, traffic
from geoherald.session import materialize
from geoherald.sources import folders


def load_notices(
    raw_notices: DataFrame, status_path: str, quarantine_path: str
) -> DataFrame:
    """Decode notices, write the valid ones to a status table and quarantine the rest with their raw bodies."""
    decoded = materialize(
        notices.decode_notices(raw_notices).withColumn(
            "body", expr("if(is_valid, NULL, body)")
        )
    )
    folders.write_once(decoded.filter("is_valid").drop("is_valid", "body"), status_path)
    folders.write_once(
        decoded.filter("NOT is_valid").select("message_id", "body", "sent_at"),
        quarantine_path,
    )
    return decoded.drop("body")


def audit_deliveries(
    submitted: DataFrame,
    status: DataFrame,
    messages: DataFrame,
    invocations: DataFrame,
    report_path: str,
) -> DataFrame:
    """Write a report of every ``finding``, and return one row of totals.

    ``passed`` is true if every file was reported and no message exhausted its delivery attempts.
    Failed notices are listed but don't fail the audit.
    """
    status = materialize(status)
    findings = [
        deliveries.unreported_files(submitted, status).selectExpr(
            "'unreported_file' AS finding",
            "source_file AS subject",
            "concat('uploaded ', last_uploaded_at) AS detail",
        ),
        status.filter("status = 'failed'").selectExpr(
            "'notice_error'", "message_id", "error"
        ),
        traffic.exhausted_messages(messages).selectExpr(
            "'exhausted_message'", "message_id", "body"
        ),
    ]
    report = folders.write_table(reduce(DataFrame.union, findings), report_path)

    items = report.selectExpr("finding AS item").union(status.select("status"))
    items = items.union(
        deliveries.submitted_files(submitted).selectExpr("'submitted_file'")
    )
    run_summary = traffic.run_summary(traffic.run_metrics(invocations))
    totals = items.unionByName(run_summary, allowMissingColumns=True).selectExpr(
        "count_if(item = 'submitted_file') AS submitted_files",
        "count_if(item = 'unreported_file') AS unreported_files",
        "count_if(item = 'succeeded') AS succeeded_notices",
        "count_if(item = 'failed') AS failed_notices",
        "count_if(item = 'exhausted_message') AS exhausted_messages",
        "coalesce(sum(errors), 0) AS errors",
        "coalesce(sum(total_duration_ms), 0D) AS total_duration_ms",
        "min(first_window) AS first_window",
        "max(last_window) AS last_window",
    )
    return totals.withColumn(
        "passed", expr("unreported_files = 0 AND exhausted_messages = 0")
    )

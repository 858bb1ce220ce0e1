"""Status notices: build them, serialize them as messages, and parse them in the format consumers receive.

A status table has ``message_id``, ``sent_at``, ``status``, ``source_files``, ``output_path`` and ``error``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from geoherald.functions.strict_json import (
    allow_repeated_members,
    let,
    parse_array,
    parse_object,
    get_string,
)


def render_notice() -> Column:
    """Serialize a status row as a JSON message with the source files, status, and output path or error."""

    def string_attribute(value: str) -> str:
        return f"named_struct('DataType', 'String', 'StringValue', {value})"

    attributes = f"""map(
        'source_files', {string_attribute("to_json(source_files)")},
        'status', {string_attribute("status")},
        if(status = 'succeeded', 's3_output_path', 'error'), {string_attribute("coalesce(error, output_path)")})"""
    return expr(
        f"to_json(named_struct('Message', status, 'MessageAttributes', {attributes}))"
    )


def decode_notices(notices: DataFrame) -> DataFrame:
    """Parse one notice per ``message_id``, adding ``is_valid`` and the status columns (null if invalid)."""
    allow_repeated_members(notices.sparkSession)
    decoded = let(
        f"""named_struct(
            'is_valid', valid,
            'status', if(valid, outcome, NULL),
            'source_files', if(valid, files, NULL),
            'output_path', if(valid, {get_string("attributes", "$.s3_output_path.Value")}, NULL),
            'error', if(valid, {get_string("attributes", "$.error.Value")}, NULL))""",
        attributes=f"{parse_object('body', 'MessageAttributes')}.MessageAttributes",
        outcome=get_string("attributes", "$.status.Value"),
        listing=get_string("attributes", "$.source_files.Value"),
        files=f"transform({parse_array('listing')}, file -> {get_string('file')})",
        valid="coalesce(outcome IN ('succeeded', 'failed') AND forall(files, file -> file IS NOT NULL), false)",
    )
    return notices.dropDuplicates(["message_id"]).selectExpr(
        "*", f"inline(array({decoded}))"
    )


def status_table(notices: DataFrame) -> DataFrame:
    """Return the valid notices, deduplicated by ``message_id``."""
    return decode_notices(notices).filter("is_valid").drop("is_valid", "body")


def explode_source_files(status: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Explode ``source_files`` into one row per notice and ``source_file``."""
    files_expr = "source_files" if keep_duplicates else "array_distinct(source_files)"
    return status.selectExpr("*", f"explode({files_expr}) AS source_file").drop(
        "source_files"
    )


def split_outcomes(files: DataFrame) -> DataFrame:
    """Group each ``batch_key`` into one outcome for its usable files and one for its failed files and their errors."""
    return files.groupBy("batch_key", isnull("error").alias("is_usable")).agg(
        expr("sort_array(collect_list(source_file)) AS source_files"),
        expr(r"nullif(array_join(sort_array(collect_set(error)), '\n'), '') AS error"),
    )

"""Parse S3 event notifications from queue messages.

A message's ``body`` is a JSON object whose ``Message`` field holds the storage event as a
JSON-encoded string. Only built-in Spark functions are used, and both streaming and batch input work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, size

from geoherald.functions import paths
from geoherald.functions.strict_json import (
    allow_repeated_members,
    let,
    parse_object,
    get_string,
)
from geoherald.session import repartition_if_small

# S3 event names.
TEST_EVENT = "s3:TestEvent"
CREATED_EVENT_PREFIX = "ObjectCreated:"
REMOVED_EVENT_PREFIXES = ("ObjectRemoved:", "LifecycleExpiration:")

_RECORD_EXPR = f"""named_struct(
    'record_pos', place,
    'event_name', {get_string("record", "$.eventName")},
    'bucket', {get_string("record", "$.s3.bucket.name")},
    'object_key', {get_string("record", "$.s3.object.key")},
    'size_bytes', try_variant_get(record, '$.s3.object.size', 'bigint'),
    'etag', try_variant_get(record, '$.s3.object.eTag', 'string'),
    'sequencer', try_variant_get(record, '$.s3.object.sequencer', 'string'))"""

_REASON_EXPR = f"""CASE
    WHEN envelope IS NULL THEN 'bad_body'
    WHEN event IS NULL THEN 'bad_message'
    WHEN {get_string("event.Event")} = '{TEST_EVENT}' THEN 'test'
    WHEN listed IS NULL THEN 'no_records'
    WHEN exists(listed, record -> record.bucket IS NULL OR record.object_key IS NULL) THEN 'bad_record' END"""

_CLASSIFICATION_EXPR = """named_struct(
    'kind', CASE WHEN finding IS NULL THEN 'event' WHEN finding = 'test' THEN 'test' ELSE 'malformed' END,
    'reason', if(finding = 'test', NULL, finding),
    'records', if(finding IS NULL, listed, array()))"""


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``kind`` (event, test or malformed), the ``reason`` a message is malformed, and ``records``.

    Only event messages have records: one invalid record marks the whole message as malformed.
    """
    allow_repeated_members(messages.sparkSession)
    classification = let(
        _CLASSIFICATION_EXPR,
        envelope=parse_object("body", "Message"),
        inner_text=get_string("envelope.Message"),
        event=parse_object("inner_text", "Event", "Records"),
        listed=f"transform(try_variant_get(event.Records, '$', 'array<variant>'), (record, place) -> {_RECORD_EXPR})",
        finding=_REASON_EXPR,
    )
    # The generator blocks predicate pushdown, so each body is parsed only once.
    return repartition_if_small(messages, "body").selectExpr(
        "*", f"inline(array({classification}))"
    )


def drop_test_events(messages: DataFrame) -> DataFrame:
    """Drop test and malformed messages, and add ``record_count``."""
    events = classify_messages(messages).filter("kind = 'event'")
    return events.withColumn("record_count", size("records")).drop(
        "kind", "reason", "records"
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that can't be parsed, with the ``reason``."""
    return (
        classify_messages(messages).filter("kind = 'malformed'").drop("kind", "records")
    )


def explode_storage_records(
    classified: DataFrame, keep_messages_without: bool = False
) -> DataFrame:
    """Explode classified messages into one row per record, with its undecoded ``object_path``."""
    records = classified.selectExpr(
        "*", f"{'inline_outer' if keep_messages_without else 'inline'}(records)"
    )
    return records.drop("records").withColumn(
        "object_path", expr("concat('s3://', bucket, '/', object_key)")
    )


def filter_arrivals(classified: DataFrame, prefix: str) -> DataFrame:
    """Filter ``records`` to those that trigger matching: objects created in the deployment's landing folder."""
    folder = f"{prefix}/compare/"
    arrivals = F.filter(
        "records",
        lambda r: r.event_name.startswith(CREATED_EVENT_PREFIX)
        & r.object_key.startswith(folder),
    )
    return classified.withColumn("records", arrivals)


def arrivals(messages: DataFrame, prefix: str) -> DataFrame:
    """Return one row per tile file creation record, keeping redeliveries and duplicates."""
    return explode_storage_records(filter_arrivals(classify_messages(messages), prefix))


def with_decoded_path(records: DataFrame) -> DataFrame:
    """Add ``decoded_path``, the object's actual location, since keys in events are form-encoded."""
    path = concat(lit("s3://"), "bucket", lit("/"), paths.decode_key("object_key"))
    return records.withColumn("decoded_path", path)


def with_source_files(messages: DataFrame, prefix: str) -> DataFrame:
    """Add ``kind``, ``reason`` and ``source_files``, the paths of a message's new tile files in record order."""
    source_files = expr(
        "transform(records, r -> concat('s3://', r.bucket, '/', r.object_key))"
    )
    return (
        filter_arrivals(classify_messages(messages), prefix)
        .withColumn("source_files", source_files)
        .drop("records")
    )


def batch_source_files(
    messages: DataFrame, stop_at_malformed: bool = False
) -> DataFrame:
    """Aggregate :func:`with_source_files` output per batch into ``message_count``, ``source_files`` and ``error``.

    Files are listed in message order. The error identifies the batch's first malformed message, if any.
    """
    batches = messages.groupBy("batch_id").agg(
        expr("count(*) AS message_count"),
        expr(
            "collect_list(struct(batch_pos, source_files)) FILTER (WHERE size(source_files) > 0) AS listed"
        ),
        expr(
            "min(struct(batch_pos, reason)) FILTER (WHERE kind = 'malformed') AS malformed"
        ),
    )
    if stop_at_malformed:
        before_malformed = expr(
            "filter(listed, m -> malformed IS NULL OR m.batch_pos < malformed.batch_pos)"
        )
        batches = batches.withColumn("listed", before_malformed)
    return batches.selectExpr(
        "batch_id",
        "message_count",
        "flatten(sort_array(listed).source_files) AS source_files",
        "concat('MalformedMessage: ', malformed.reason, ' at position ', malformed.batch_pos) AS error",
    )

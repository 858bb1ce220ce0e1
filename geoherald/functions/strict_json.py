"""SQL expression builders for strict JSON parsing.

``from_json`` on its own accepts trailing text and single quotes, and coerces numbers and objects to
strings. Messages must be validated as a consumer's JSON parser would validate them. So values are read
as variants, which keep their type, and each input is parsed as the first of two array elements. The
second holds the input's checksum, and trailing text prevents the parser from finding it there.
"""

from pyspark.sql import SparkSession

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def allow_repeated_members(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value as other parsers do. Spark only has a session setting for this."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: str, *keys: str) -> str:
    """Parse ``text`` into a struct of the given keys, or null unless it is exactly one JSON object."""
    fields = ",".join(f"{name}:variant" for name in (*keys, "checksum"))
    return _parse_strict(
        text, f"struct<{fields}>", '{"checksum":', "}", "get(pair, 1).checksum"
    )


def parse_array(text: str) -> str:
    """Parse ``text`` into an array of variants, or null unless it is exactly one JSON array."""
    return _parse_strict(text, "array<variant>", "[", "]", "get(get(pair, 1), 0)")


def _parse_strict(
    text: str, data_type: str, prefix: str, suffix: str, checksum_expr: str
) -> str:
    wrapped = f"concat('[', {text}, ',{prefix}', xxhash64({text}), '{suffix}]')"
    return let(
        f"if(try_variant_get({checksum_expr}, '$', 'bigint') = xxhash64({text}), get(pair, 0), NULL)",
        pair=f"from_json({wrapped}, 'array<{data_type}>', {_OPTIONS})",
    )


def get_string(variant: str, path: str = "$") -> str:
    """Extract the string at ``path``, or null if the value is missing or not a string."""
    value_type = f"schema_of_variant(variant_get({variant}, '{path}'))"
    return (
        f"if({value_type} = 'STRING', variant_get({variant}, '{path}', 'string'), NULL)"
    )


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body

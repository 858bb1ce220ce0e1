"""Column expressions for object paths and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def decode_key(key: str) -> Column:
    """URL-decode a form-encoded object key once, leaving malformed keys unchanged."""
    # Spark decodes invalid UTF-8 to U+FFFD, so mask existing U+FFFD characters before checking the result for it.
    masked_key = f"regexp_replace({key}, '(?i)%EF%BF%BD|\\uFFFD', '-')"
    is_valid = f"NOT {key} RLIKE '%(?![0-9A-Fa-f]{{2}})' AND NOT contains(try_url_decode({masked_key}), '\\uFFFD')"
    return expr(f"if({is_valid}, try_url_decode({key}), {key})")


def from_file_uri(uri: str) -> Column:
    """Convert the percent-encoded file URI that Spark reports to a plain path."""
    return expr(
        f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^file:(//)?', '')"
    )

"""Feed response validation and schema drift detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.operators.sizing import checkpoint
from tarebook.sources.feed import (
    ACCEPTED,
    KEY_PREFIX,
    check_responses,
    feed_keys,
    explode_record_entries,
    with_records,
)
from tarebook.sources.layout import REJECTED_RESPONSES
from tarebook.sources.store import Store

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Matches a string value after a colon, split just after its opening quote, or any other string.
_JSON_STRING_PATTERN = rf'(:\s*+")({_REST_OF_STRING})|("{_REST_OF_STRING}?)'

_JSON_TYPE = """
    CASE WHEN text IS NULL THEN 'null'
         WHEN startswith(text, ' ') THEN 'string'
         WHEN startswith(text, '[') THEN 'array'
         WHEN startswith(text, '{') THEN 'object'
         WHEN text IN ('true', 'false') THEN 'boolean'
         ELSE 'number' END"""


def validate_and_quarantine_responses(
    responses: DataFrame, store: Store, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Return each response's validation result and quarantine rejected ones with their bodies."""
    validated_df = checkpoint(
        check_responses(responses, key_prefix).selectExpr(
            "response_id",
            "verdict",
            "record_count",
            "missing_keys",
            f"if(verdict = '{ACCEPTED}', NULL, body) AS body",
        )
    )
    with store.commit() as commit:
        commit.replace(
            REJECTED_RESPONSES, validated_df.where(f"verdict <> '{ACCEPTED}'")
        )
    return validated_df.drop("body")


def schema_drift(responses: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Count occurrences per top-level key and JSON type, with the first response containing each."""
    # Parsing values as strings would make 12 and "12" indistinguishable, so string values are
    # first prefixed with a space. For other strings the space is inserted outside the quotes.
    tagged_body_sql = f"regexp_replace(body, r'{_JSON_STRING_PATTERN}', '$1 $2$3')"
    return (
        explode_record_entries(
            with_records(responses, tagged_body_sql).select("response_id", "records")
        )
        .groupBy("json_key", F.expr(f"{_JSON_TYPE} AS json_type"))
        .agg(
            F.col("json_key")
            .isin(*feed_keys(key_prefix).values())
            .alias("is_expected"),
            *exprs(
                "count(*) AS records",
                "count(DISTINCT response_id) AS responses",
                "min(response_id) AS first_response_id",
            ),
        )
    )

"""Validating and decoding the JSON responses of the shipment feed.

Spark's JSON file reader would turn a renamed weigh-in key into nulls, making every truck appear
to be waiting. Bodies are therefore parsed into one map per record, which preserves the keys
actually sent, and only accepted responses are projected onto the shipment schema.
"""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarebook.functions.columns import compute_once
from tarebook.functions.numbers import coerce_numeric
from tarebook.operators.sizing import checkpoint
from tarebook.schema import FIELDS, QUANTITY_FIELDS

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"

KEY_PREFIX = "shp_"

_RECORDS_SCHEMA = "ARRAY<MAP<STRING, STRING>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'fault')"
)
# Sentinels inserted into a body are derived from its hash, so the body cannot spoof them.
_NUMBER_SENTINEL = "concat('#', substr(_hash, 1, 20))"
_BOUNDARY_SENTINEL = "substr(_hash, 21)"
# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def feed_keys(prefix: str = KEY_PREFIX) -> dict[str, str]:
    """Map each shipment field to its feed key. `createdon` and `modifiedon` are not prefixed."""
    if not re.fullmatch(r"[\w.:@$-]*", prefix):
        raise ValueError(f"{prefix!r} is not a usable key prefix")
    return {f: f if f in ("createdon", "modifiedon") else prefix + f for f in FIELDS}


FEED_KEYS = feed_keys()


def with_records(responses: DataFrame, json_sql: str) -> DataFrame:
    """Parse `json_sql` into `records` maps, or null unless it is one valid JSON array of objects.

    `json_sql` is a SQL expression over `body` and its `_hash`, which is also added as a column.
    """
    hashed_df = compute_once(responses, "_hash", F.expr("sha2(body, 256)"))
    parsed_df = compute_once(
        hashed_df, "_parsed", _parse_with_sentinels(json_sql, _RECORDS_SCHEMA)
    )
    records_sql = f"if({_is_single_json_value('_parsed')}, _parsed.enclosed[1], NULL)"
    valid_records_sql = f"if(size(array_compact({records_sql})) = size({records_sql}), {records_sql}, NULL)"
    return parsed_df.withColumn("records", F.expr(valid_records_sql)).drop("_parsed")


def explode_record_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode `records` into `(json_key, text)` rows, keeping the last value of a duplicate key."""
    return (
        parsed_df.selectExpr("* EXCEPT (records)", "explode(records) AS _record")
        .selectExpr("*", "reverse(map_keys(_record)) AS _keys")
        .selectExpr("*", "posexplode(_record) AS (_position, json_key, text)")
        .where("_position = size(_keys) - array_position(_keys, json_key)")
        .drop("_record", "_keys", "_position")
    )


def check_responses(responses: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Validate each body, adding `verdict`, `record_count`, `missing_keys` and parsed `records`.

    The verdict is the first match among `no_body`, `not_json`, `not_records` (not an array
    of objects), `missing_keys` (an expected key is absent from every object) and `accepted`.
    """
    # Unquoted numbers would be parsed as floating point. Quote and prefix them with a sentinel
    # before parsing, then restore the original literals, including within nested values.
    quoted_body_sql = f"""regexp_replace(body, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', {_NUMBER_SENTINEL}, '$2"'))"""
    restore_numbers_sql = f"""
        CASE WHEN NOT contains(text, '#') THEN text
             WHEN startswith(text, {_NUMBER_SENTINEL}) THEN replace(text, {_NUMBER_SENTINEL})
             ELSE regexp_replace(text, concat('"', {_NUMBER_SENTINEL}, '([^"]*)"'), '$1') END"""
    expected_keys_sql = _string_array_sql(sorted(feed_keys(key_prefix).values()))
    missing_keys_sql = f"array_except({expected_keys_sql}, flatten(transform(records, r -> map_keys(r))))"
    parsed_df = compute_once(
        with_records(responses, quoted_body_sql),
        "missing_keys",
        F.expr(f"if(size(records) > 0, array_join({missing_keys_sql}, ','), '')"),
    )
    unparsed_body_sql = "if(records IS NULL, body, NULL)"
    parsed_df = compute_once(
        parsed_df, "_any_json", _parse_with_sentinels(unparsed_body_sql, "STRING")
    )
    verdict_sql = rf"""
        CASE WHEN records IS NOT NULL THEN if(missing_keys = '', '{ACCEPTED}', 'missing_keys')
             WHEN body IS NULL OR body NOT RLIKE r'(?U)\S' THEN 'no_body'
             WHEN {_is_single_json_value("_any_json")} THEN 'not_records'
             ELSE 'not_json' END"""
    return parsed_df.selectExpr(
        *responses.columns,
        f"{verdict_sql} AS verdict",
        "bigint(array_size(records)) AS record_count",
        "nullif(missing_keys, '') AS missing_keys",
        f"transform(records, r -> transform_values(r, (_, text) -> {restore_numbers_sql})) AS records",
    )


def feed_records(responses: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Return `response_id`, `record_no` and the 26 typed fields for each accepted record."""
    return _filter_accepted_records(decode_responses(responses, key_prefix))


def split_responses(
    responses: DataFrame, key_prefix: str = KEY_PREFIX
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the `feed_records` and the rejected responses with their verdicts."""
    # Each task returns its own copy of every observed metric, so observe only this count.
    observation = Observation()
    rejected_count = F.count("rejection").alias("rejected")
    decoded_df = checkpoint(
        decode_responses(responses, key_prefix).observe(observation, rejected_count)
    )
    if observation.get["rejected"]:
        logger.warning("%d feed responses were rejected", observation.get["rejected"])
    return _filter_accepted_records(decoded_df), decoded_df.where(
        "rejection IS NOT NULL"
    ).select("rejection.*")


def decode_responses(
    responses: DataFrame,
    key_prefix: str = KEY_PREFIX,
    passthrough_columns: Sequence[str] = ("response_id",),
) -> DataFrame:
    """Return one row per accepted record, or one with a null `record_no` if a response has none.

    Rows include the response's `passthrough_columns`, and its `rejection` if it was rejected.
    """
    rejection_sql = (
        f"struct({', '.join(responses.columns)}, verdict, record_count, missing_keys)"
    )
    expected_keys_sql = _string_array_sql(feed_keys(key_prefix).values())
    # Fast path: most records have exactly the expected keys in order and need no lookup. The
    # rest are searched in reverse, so that a duplicate key resolves to its last value.
    last_index_sql = (
        "size(record) - int(array_position(reverse(map_keys(record)), key))"
    )
    values_sql = f"""
        if(map_keys(record) = {expected_keys_sql}, map_values(record),
           transform({expected_keys_sql}, key -> get(map_values(record), {last_index_sql})))"""
    typed_columns = [
        (
            coerce_numeric(f"texts[{i}]").alias(field)
            if field in QUANTITY_FIELDS
            else F.expr(f"texts[{i}] AS {field}")
        )
        for i, field in enumerate(FIELDS)
    ]
    return (
        check_responses(responses, key_prefix)
        .selectExpr(
            *passthrough_columns,
            f"if(verdict <> '{ACCEPTED}', {rejection_sql}, NULL) AS rejection",
            f"if(verdict = '{ACCEPTED}', records, NULL) AS records",
        )
        .selectExpr(
            *passthrough_columns,
            "rejection",
            "posexplode_outer(records) AS (position, record)",
        )
        .selectExpr(
            *passthrough_columns,
            "rejection",
            "position + 1 AS record_no",
            f"{values_sql} AS texts",
        )
        .select(*passthrough_columns, "record_no", *typed_columns, "rejection")
    )


def _string_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(repr(value) for value in values)})"


def _filter_accepted_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("record_no IS NOT NULL").drop("rejection")


def _parse_with_sentinels(json_sql: str, data_type: str) -> Column:
    """Parse JSON between two sentinels, since `from_json` ignores content after the first value."""
    sentinel_sql = f"""concat('[{{"', {_BOUNDARY_SENTINEL}, '":1}}]')"""
    envelope_sql = f"""concat('{{"enclosed":[', {sentinel_sql}, ',', {json_sql}, ',', {sentinel_sql}, ']}}')"""
    schema = f"enclosed ARRAY<{data_type}>, fault STRING"
    return F.expr(f"from_json({envelope_sql}, '{schema}', {_STRICT_JSON_OPTIONS})")


def _is_single_json_value(column: str) -> str:
    sentinel_checks = (
        f"contains(string(get({column}.enclosed, {i})), {_BOUNDARY_SENTINEL})"
        for i in (0, 2)
    )
    return " AND ".join(
        [f"{column}.fault IS NULL", f"size({column}.enclosed) = 3", *sentinel_checks]
    )

"""Parser for landed JSON responses from the price API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    right,
    size,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from fundspark.functions.parsing import day_first_to_day, to_number
from fundspark.operators.rows import evaluate_once, repartition_if_small

NO_DATA_ARRAY = "no_data_array"

_FIRST_HTTP_ERROR = 400
_MAX_EXCERPT_LENGTH = 60
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _parse_json_object(payload: Column, *fields: str) -> Column:
    """Parse `fields` from the payload, or return null unless it is exactly one valid JSON object.

    Spark stops after the first JSON value and ignores trailing content. To detect that, the payload
    is wrapped in an array between two sentinels. They hold its own hash, which it can't contain.
    """
    payload_hash = F.hex(xxhash64(payload))
    sentinel = concat(lit('{"seal":"'), payload_hash, lit('"}'))
    wrapped = concat(
        lit('{"body":['), concat_ws(",", sentinel, payload, sentinel), lit("]}")
    )
    schema = (
        f"body array<struct<{', '.join(['seal: string', *fields])}>>, malformed string"
    )

    def unwrap(envelope: Column) -> Column:
        opening, content, closing = (get(envelope["body"], i) for i in range(3))
        is_well_formed = envelope["malformed"].isNull() & (size(envelope["body"]) == 3)
        return when(
            is_well_formed
            & (opening["seal"] == payload_hash)
            & (closing["seal"] == payload_hash),
            content,
        )

    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def _parse_body(payload: Column) -> Column:
    """Parse a valid JSON object into a struct whose `data` is null unless it is an array."""

    # VARIANT rejects duplicate keys, so such records fall back to just `date` and `nav`.
    def parse_record(text: Column) -> Column:
        known_fields = from_json(text, "date string, nav string")
        return coalesce(try_parse_json(text), to_variant_object(known_fields))

    fallback_records = transform(
        _parse_json_object(payload, "data: array<string>")["data"], parse_record
    )
    fallback_body = _parse_json_object(payload).withField("data", fallback_records)
    return coalesce(_parse_json_object(payload, "data: array<variant>"), fallback_body)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each `payload` with its parsed `records` or a failure `reason`.

    `records` is the raw `data` array of the single JSON object returned by a successful request.
    Each failure reason comes with a human-readable `detail`.
    """
    status = col("http_status")
    payload = col("payload")
    length = F.length("payload")
    parsed_df = evaluate_once(
        repartition_if_small(responses_df),
        body=when((status < _FIRST_HTTP_ERROR) & (length > 0), _parse_body(payload)),
    )
    payload_tail = right(payload, lit(_MAX_EXCERPT_LENGTH))
    failure_rules = {
        "timeout": (status.isNull(), lit("No answer came")),
        "http_error": (
            status >= _FIRST_HTTP_ERROR,
            format_string("HTTP status %d", status),
        ),
        "empty_payload": (zeroifnull(length) == 0, lit("The answer has no content")),
        "malformed_payload": (
            col("body").isNull(),
            format_string(
                "No JSON object: %d characters that end with %s", length, payload_tail
            ),
        ),
        NO_DATA_ARRAY: (
            col("body.data").isNull(),
            lit("The object has no array named data"),
        ),
    }
    failure = coalesce(
        *(
            when(condition, struct(lit(reason).alias("reason"), detail.alias("detail")))
            for reason, (condition, detail) in failure_rules.items()
        )
    )
    result_cols = {
        "records": col("body.data"),
        "reason": failure.reason,
        "detail": failure.detail,
    }
    return parsed_df.withColumns(result_cols).drop("payload", "body")


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Explode valid responses to one row per record. An invalid or missing date or NAV is null."""
    records_df = parse_responses(responses_df).select(
        "fetch_id",
        "amfi_code",
        "fetched_at",
        posexplode("records").alias("position", "record"),
    )
    typed_df = evaluate_once(
        records_df,
        nav_date=day_first_to_day(try_variant_get("record", "$.date", "string")),
        nav=to_number(try_variant_get("record", "$.nav", "string")),
    )
    return typed_df.withColumn("position", col("position") + 1).drop("record")


def get_latest_quotes(responses_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest valid NAV quote per key. Also supports streaming DataFrames.

    Quotes are ranked by latest NAV date, then latest request, then first position in the response.
    """
    quotes_df = flatten_responses(responses_df).filter(
        col("nav_date").isNotNull() & (col("nav") > 0)
    )
    sort_key = struct(
        "nav_date",
        "fetched_at",
        "fetch_id",
        (-col("position")).alias("earliness"),
        "nav",
    )
    latest_df = quotes_df.groupBy(*key_cols).agg(F.max(sort_key).alias("quote"))
    return latest_df.select("amfi_code", "quote.*").drop("earliness")

"""Parse logged JSON pages from the live feed into typed rows. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from rainshed.functions.clock import parse_timestamp_ntz
from rainshed.functions.values import with_sql_columns

# Maps each supported endpoint to the variable it returns.
ENDPOINT_VARIABLES = {
    "wind-speed": "wind_speed",
    "air-temperature": "air_temperature",
    "wind-direction": "wind_direction",
    "relative-humidity": "humidity",
    "rainfall": "rainfall",
}

# JSON parsers stop after the first value. Wrapping the body in an envelope makes trailing text an error too.
_ENVELOPE_SQL = (
    """if(http_status = 200, '{"body":[' || body_text || '],"end":true}', NULL)"""
)
_ENVELOPE_SCHEMA = """
    body: array<struct<data: struct<
        readings: array<struct<timestamp: string, data: array<struct<stationId: string, value: {value}>>>>,
        paginationToken: string
    >>>,
    end: boolean
"""
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit'
)"""
_VALID_PAGE_CONDITION = "failure IS NULL AND reading_type IS NOT NULL"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each response body into `entries` and `next_token`, or record the error in `failure`.

    `reading_type` is null for an unsupported endpoint. The few bodies that do not match the declared
    schema are reparsed as variants. This distinguishes invalid JSON from a type mismatch,
    which nulls only the affected field.
    """
    typed_schema = f"struct<{_ENVELOPE_SCHEMA.format(value='double')}, misfit: string>"
    typed_sql = f"from_json({_ENVELOPE_SQL}, '{typed_schema}', {_STRICT_JSON_OPTIONS})"
    variant_sql = f"try_cast(try_parse_json(_typed.misfit) AS struct<{_ENVELOPE_SCHEMA.format(value='variant')}>)"
    # Generators block predicate pushdown, which would otherwise rerun the parsers for each downstream filter.
    envelopes_df = with_sql_columns(
        with_sql_columns(pages_df, _typed=f"explode(array({typed_sql}))"),
        _loose=f"explode(array({variant_sql}))",
    )

    value_sql = "if(schema_of_variant(i.value) IN ('STRING', 'BOOLEAN'), NULL, try_cast(i.value AS DOUBLE))"
    items_sql = f"transform(e.data, i -> struct(i.stationId AS stationId, {value_sql} AS value))"
    readings_sql = f"transform(_loose.body[0].data.readings, e -> struct(e.timestamp AS timestamp, {items_sql} AS data))"
    body_sql = f"""CASE
        WHEN _typed.misfit IS NULL AND _typed.end AND size(_typed.body) = 1
        THEN struct(_typed.body[0].data.readings, _typed.body[0].data.paginationToken)
        WHEN _loose.end AND size(_loose.body) = 1
        THEN struct({readings_sql} AS readings, _loose.body[0].data.paginationToken)
    END"""
    endpoint_pairs_sql = ", ".join(
        f"'{endpoint}', '{variable}'"
        for endpoint, variable in ENDPOINT_VARIABLES.items()
    )
    parsed_df = with_sql_columns(
        with_sql_columns(envelopes_df, _body=body_sql),
        reading_type=f"try_element_at(map({endpoint_pairs_sql}), endpoint)",
        failure="""CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status != 200 THEN 'http_error'
                        WHEN _body IS NULL THEN 'invalid_json' END""",
        entries="_body.readings",
        next_token="nullif(_body.paginationToken, '')",
    )
    return parsed_df.drop("_typed", "_loose", "_body", "body_text")


def get_rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the failed and unsupported pages with their rejection `reason`."""
    reason_sql = "coalesce(failure, 'unsupported_endpoint') AS reason"
    return parsed_df.filter(f"NOT ({_VALID_PAGE_CONDITION})").selectExpr(
        "page_id", "fetch_id", "network_id", "endpoint", reason_sql
    )


def with_entry_means(parsed_df: DataFrame) -> DataFrame:
    """Reduce each entry of the parsed pages to its timestamp and the mean `reading_value` across stations."""
    values_sql = "array_compact(e.data.value)"
    mean_sql = f"try_divide(aggregate({values_sql}, 0D, (sum, v) -> sum + v), array_size({values_sql}))"
    return with_sql_columns(
        parsed_df,
        entries=f"transform(entries, e -> struct(e.timestamp AS timestamp, {mean_sql} AS reading_value))",
    )


def explode_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry, with its `entry_no`, fields and wall-clock `ts` (null if invalid)."""
    entries_df = parsed_df.filter(_VALID_PAGE_CONDITION).selectExpr(
        "*", "posexplode(entries) AS (_index, _entry)"
    )
    flattened_df = entries_df.selectExpr(
        "* EXCEPT (entries, _index, _entry)", "_index + 1 AS entry_no", "_entry.*"
    )
    return flattened_df.withColumn("ts", parse_timestamp_ntz("timestamp"))


def station_readings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid entries with a non-null `ts` into one row per station reading, with its position on the page."""
    items_df = (
        explode_valid_entries(parsed_df)
        .filter("ts IS NOT NULL")
        .selectExpr("*", "posexplode(data) AS (index, item)")
    )
    return items_df.selectExpr(
        "page_id",
        "entry_no",
        "index + 1 AS item_no",
        "network_id",
        "reading_type",
        "ts",
        "item.stationId AS station_code",
        "item.value AS reading_value",
        "fetched_at",
    )

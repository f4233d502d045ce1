"""Parse and validate lines from text exports of the behaviour log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buycast.functions.behavior import BEHAVIORS
from buycast.sources.schemas import BEHAVIOR_LOG

VALID = "valid"

_FIELDS = list(BEHAVIOR_LOG.columns)
_PADDING = " \r"
# Unlike $, \z rejects a trailing newline. Year 0000 is not a valid calendar year.
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_HOUR_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])\z"
_HEADER_PATTERN = r"\A(?i)user_id\z"


def _strip_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation `outcome` to each line and parse valid lines into the six typed log fields.

    The outcome is the first failed check, or `valid`. Malformed lines never fail the job.
    """
    # Limit the split so concatenated lines do not produce thousands of fields.
    split_lines = lines.withColumn("pieces", F.split("raw_line", ",", len(_FIELDS) + 1))
    raw_fields = split_lines.withColumns(
        {
            name: _strip_padding(F.get("pieces", position))
            for position, name in enumerate(_FIELDS)
        }
    )
    event_time = F.concat("event_time", F.lit(":00:00")).try_cast("timestamp_ntz")
    valid_user, valid_item, valid_category = (
        F.col(c).rlike(_ID_PATTERN) for c in ("user_id", "item_id", "item_category")
    )
    outcome = (
        F.when(
            F.col("raw_line").isNull() | (_strip_padding(F.col("raw_line")) == ""),
            "blank",
        )
        .when(F.size("pieces") != len(_FIELDS), "field_count")
        .when(F.col("user_id").rlike(_HEADER_PATTERN), "header")
        .when(~(valid_user & valid_item & valid_category), "bad_id")
        .when(
            ~F.col("behavior_type").isin(*map(str, BEHAVIORS.values())), "bad_behavior"
        )
        .when(
            ~F.col("event_time").rlike(_HOUR_PATTERN) | event_time.isNull(), "bad_time"
        )
        .otherwise(VALID)
    )
    typed_columns = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in BEHAVIOR_LOG.columns.items()
    }
    typed_columns |= {
        "user_geohash": F.nullif("user_geohash", F.lit("")),
        "event_time": event_time,
    }
    validated = raw_fields.withColumn("outcome", outcome).drop("pieces")
    is_valid = F.col("outcome") == VALID
    return validated.withColumns(
        {name: F.when(is_valid, value) for name, value in typed_columns.items()}
    )


def select_valid_events(parsed_lines: DataFrame) -> DataFrame:
    """Return valid lines as typed events with `line_id` and `event_day`."""
    events = parsed_lines.where(F.col("outcome") == VALID)
    return events.selectExpr("line_id", *_FIELDS, "DATE(event_time) AS event_day")


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its rejection `reason`."""
    rejected = parsed_lines.where(F.col("outcome") != VALID)
    return rejected.selectExpr("line_id", "file_name", "raw_line", "outcome AS reason")

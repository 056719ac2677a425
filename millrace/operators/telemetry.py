"""Parse aircraft state vectors from polled payloads and queued messages into typed rows and tracks.

The row-level transformations support both batch and streaming input; `build_tracks` is batch-only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    struct,
    translate,
    when,
    zip_with,
)

from millrace.functions import text
from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.json_text import with_parsed_json
from millrace.functions.times import epoch_timestamp, period_start
from millrace.operators.ordering import add_row_numbers

# Fields of a polled state vector, in the order the tracking service sends them.
STATE_FIELDS = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "heading": "double",
    "vertical_rate": "double",
    "sensors": "string",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "bigint",
}

# Schema of a live message.
LIVE_SCHEMA = """
    icao24 string, callsign string, origin_country string, time_position bigint,
    last_contact bigint, longitude double, latitude double, baro_altitude double,
    geo_altitude double, on_ground boolean, velocity double, heading double, vertical_rate double,
    squawk string, spi boolean, position_source bigint, sensor_timestamp timestamp"""

STATE_KEY = ("poll_id", "state_index")
VELOCITY_FEATURES = ("altitude", "vertical_rate", "heading")
GROUND_FEATURES = ("altitude", "velocity")
TRACK_FIELDS = (
    "longitude",
    "latitude",
    "geo_altitude",
    "velocity",
    "heading",
    "vertical_rate",
)


@dataclass(frozen=True)
class BoundingBox:
    """A geographic area with inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not -90 <= self.south <= self.north <= 90:
            raise ValueError(
                f"latitudes must rise within -90 to 90: {self.south}, {self.north}"
            )
        if not -180 <= self.west <= self.east <= 180:
            raise ValueError(
                f"longitudes must rise within -180 to 180: {self.west}, {self.east}"
            )

    def contains_position(self) -> Column:
        in_latitude_range = col("latitude").between(self.south, self.north)
        return in_latitude_range & col("longitude").between(self.west, self.east)


def _parse_state_boolean(index: int) -> Column:
    """Parse the JSON boolean at `index`, returning null for any other type.

    In a string array, true and "true" are identical, so entries with quoted booleans are reparsed.
    """
    entry = col("entry")
    quoted_bool_pattern = '"(true|false)"'
    reparsed = from_json(
        regexp_replace(entry, quoted_bool_pattern, '"$1?"'), "array<string>"
    )
    has_quoted_bool = entry.contains('"true"') | entry.contains('"false"')
    raw_value = get(when(has_quoted_bool, reparsed).otherwise(col("cells")), index)
    return when(raw_value.isin("true", "false"), get("cells", index) == "true")


def _parse_state_field(index: int, type_name: str) -> Column:
    if type_name == "boolean":
        return _parse_state_boolean(index)
    raw_value = get("cells", index)
    parsers = {"bigint": text.parse_truncated_long, "double": text.parse_double}
    return parsers[type_name](raw_value) if type_name in parsers else raw_value


def _extract_state_entries() -> Column:
    """Return a parsed payload's entries as JSON text, nulling out strings that look like arrays.

    When parsed as text, an array and a string containing one are indistinguishable. A payload is
    reparsed to check the types only if it has a string starting with a bracket or an escape.
    """
    entries = col("parsed.states")
    variant_entries = from_json("payload", "states array<variant>")["states"]

    def null_if_string(entry: Column, variant: Column) -> Column:
        return when(~schema_of_variant(variant).eqNullSafe("STRING"), entry)

    validated_entries = zip_with(
        entries, coalesce(variant_entries, array()), null_if_string
    )
    return when(col("payload").rlike(r'" *+[\[\\]'), validated_entries).otherwise(
        entries
    )


def explode_states(polls: DataFrame) -> DataFrame:
    """Explode each payload's `states` array into typed rows with a zero-based `state_index`.

    Numeric strings are accepted, and unparseable or missing elements become null. In string fields,
    strings are left unchanged and other types are kept as JSON text. Malformed payloads and
    non-array entries are dropped.
    """
    parsed_df = with_parsed_json(
        polls, "parsed", "payload", "states array<string>", allow_nan=True
    )
    entries_df = parsed_df.select(
        "poll_id",
        "query_time",
        posexplode(_extract_state_entries()).alias("state_index", "entry"),
    )
    states = with_column_evaluated_once(
        entries_df, "cells", from_json("entry", "array<string>")
    )
    typed_columns = (
        _parse_state_field(index, type_name).alias(name)
        for index, (name, type_name) in enumerate(STATE_FIELDS.items())
    )
    return states.filter(col("cells").isNotNull()).select(
        "poll_id", col("state_index").cast("long"), "query_time", *typed_columns
    )


def normalize_batch(states: DataFrame) -> DataFrame:
    """Map `explode_states` rows to the states table schema, with trimmed text and UTC timestamps."""
    sensor_list = when(
        col("sensors").startswith("["), translate("sensors", " \t\r\n", "")
    )
    return states.select(
        *STATE_KEY,
        text.strip("icao24").alias("icao24"),
        text.strip("callsign").alias("callsign"),
        text.strip("origin_country").alias("origin"),
        "time_position",
        col("last_contact").alias("contact"),
        "longitude",
        "latitude",
        col("geo_altitude").alias("altitude"),
        "on_ground",
        "velocity",
        "heading",
        "vertical_rate",
        sensor_list.alias("sensors"),
        "baro_altitude",
        text.parse_truncated_long(col("squawk")).alias("squawk"),
        "spi",
        "position_source",
        epoch_timestamp("time_position").alias("time_bq"),
        epoch_timestamp("last_contact").alias("contact_bq"),
        period_start("query_time", 1).alias("query_time_bq"),
    )


def normalize_live(states: DataFrame) -> DataFrame:
    """Map `explode_states` rows to the live message schema, using the poll time as the timestamp.

    An empty callsign or country becomes null. Other values are trimmed, so whitespace-only values
    become empty strings.
    """
    cleaned_columns = {
        name: text.strip(text.blank_to_null(name))
        for name in ("callsign", "origin_country")
    }
    renamed_df = states.withColumnRenamed("query_time", "sensor_timestamp")
    return renamed_df.withColumns(cleaned_columns).drop("sensors")


def is_publishable() -> Column:
    """Check that a live state has the velocity and altitude that downstream consumers require."""
    return col("velocity").isNotNull() & col("geo_altitude").isNotNull()


def build_state_filter(
    bbox: BoundingBox | None = None,
    aircraft_ids: Sequence[str] | None = None,
    snapshot_time: dt.datetime | None = None,
) -> Column:
    """Build a states table filter from an optional bounding box, aircraft IDs and poll time."""
    condition = lit(True) if bbox is None else bbox.contains_position()
    if aircraft_ids is not None:
        condition &= col("icao24").isin(list(aircraft_ids))
    if snapshot_time is not None:
        condition &= col("query_time_bq") == lit(snapshot_time)
    return condition


def build_airborne_training_set(states: DataFrame) -> DataFrame:
    """Return airborne states that have a velocity and all of the velocity model's features."""
    return states.filter(~col("on_ground")).dropna(
        subset=[*VELOCITY_FEATURES, "velocity"]
    )


def _is_ground_training_row() -> Column:
    has_reading = col("altitude").isNotNull() | col("velocity").isNotNull()
    return col("on_ground").isNotNull() & (~col("on_ground") | has_reading)


def impute_ground_features(states: DataFrame) -> DataFrame:
    """Fill missing altitude and velocity with 0, for both training and scoring."""
    return states.fillna(0.0, list(GROUND_FEATURES))


def build_ground_training_set(states: DataFrame) -> DataFrame:
    """Return all airborne states, plus on-ground states that report an altitude or a velocity.

    Parked aircraft rarely report both, so requiring both would leave a single class.
    """
    return impute_ground_features(states.filter(_is_ground_training_row()))


def count_ground_labels(states: DataFrame) -> DataFrame:
    """Count rows per `on_ground` value before and after the training filters."""
    counts_df = states.groupBy("on_ground").agg(
        count("*").alias("row_count"),
        count_if(isnotnull("altitude") & isnotnull("velocity")).alias("complete_rows"),
        count_if(_is_ground_training_row()).alias("training_rows"),
    )
    class_count = count_if(col("training_rows") > 0).over(Window.partitionBy())
    return counts_df.withColumn("both_classes", class_count == 2)


def _select_track_points(live_states: DataFrame, callsign: str | None) -> DataFrame:
    callsign_filter = (
        col("callsign") != "" if callsign is None else col("callsign") == callsign
    )
    filtered_df = live_states.filter(
        callsign_filter & col("sensor_timestamp").isNotNull()
    )
    return filtered_df.select(
        "callsign", "message_id", "sensor_timestamp", *TRACK_FIELDS
    )


def build_tracks(live_states: DataFrame, callsign: str | None = None) -> DataFrame:
    """Number the positions of one or all callsigns in time order, flagging the first and last."""
    points_df = _select_track_points(live_states, callsign)
    order_cols = ["sensor_timestamp", "message_id"]
    return add_row_numbers(
        points_df, "callsign", order_cols, "point_no", "points"
    ).select(
        "callsign",
        "point_no",
        *points_df.drop("callsign").columns,
        (col("point_no") == 1).alias("is_start"),
        (col("point_no") == col("points")).alias("is_end"),
    )


def get_track_endpoints(
    live_states: DataFrame, callsign: str | None = None
) -> DataFrame:
    """Return each track's point count and the time and coordinates of its first and last points."""
    point = struct("sensor_timestamp", "message_id", "longitude", "latitude")
    endpoints_df = (
        _select_track_points(live_states, callsign)
        .groupBy("callsign")
        .agg(
            count("*").alias("points"),
            F.min(point).alias("start"),
            F.max(point).alias("end"),
        )
    )
    output_fields = {
        "time": "sensor_timestamp",
        "longitude": "longitude",
        "latitude": "latitude",
    }
    endpoint_columns = (
        col(endpoint)[field].alias(f"{endpoint}_{name}")
        for endpoint in ("start", "end")
        for name, field in output_fields.items()
    )
    return endpoints_df.select("callsign", "points", *endpoint_columns)

"""Pure-Python reference parsers that read polled payloads and queued messages record by record."""

import datetime as dt
import json
import math

from tests.support.tables import read_table_rows

STATE_VECTOR_FIELDS = (
    """icao24 callsign origin_country time_position last_contact longitude latitude
    baro_altitude on_ground velocity heading vertical_rate sensors geo_altitude squawk spi
    position_source""".split()
)
STRING_FIELDS = ("icao24", "callsign", "origin_country", "squawk")
INTEGER_FIELDS = ("time_position", "last_contact", "position_source")
BOOLEAN_FIELDS = ("on_ground", "spi")
DOUBLE_FIELDS = tuple(
    p
    for p in STATE_VECTOR_FIELDS
    if p not in (*STRING_FIELDS, *INTEGER_FIELDS, *BOOLEAN_FIELDS, "sensors")
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _parse_json_object(text):
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _number(value, target_type=float):
    try:
        is_number = not isinstance(value, bool) and math.isfinite(float(value))
    except (TypeError, ValueError):
        return None
    return target_type(float(value)) if is_number else None


def _to_text(value):
    is_text = value is None or isinstance(value, str)
    return value if is_text else json.dumps(value, separators=(",", ":"))


def _to_timestamp(epoch_seconds):
    try:
        return EPOCH + dt.timedelta(seconds=epoch_seconds)
    except (TypeError, OverflowError):
        return None


def _iter_polled_states(data_dir):
    for poll in read_table_rows(data_dir, "state_polls"):
        entries = (_parse_json_object(poll["payload"]) or {}).get("states")
        for index, entry in enumerate(entries if isinstance(entries, list) else []):
            if isinstance(entry, list):
                state = dict.fromkeys(STATE_VECTOR_FIELDS) | dict(
                    zip(STATE_VECTOR_FIELDS, entry, strict=False)
                )
                state |= {name: _to_text(state[name]) for name in STRING_FIELDS}
                state |= {name: _number(state[name], int) for name in INTEGER_FIELDS}
                state |= {name: _number(state[name]) for name in DOUBLE_FIELDS}
                state |= {
                    name: None
                    for name in BOOLEAN_FIELDS
                    if not isinstance(state[name], bool)
                }
                yield poll["query_time"], state | {
                    "poll_id": poll["poll_id"],
                    "state_index": index,
                }


def expected_batch_states(data_dir):
    """Return the rows expected from a batch load of all polls."""
    rows = []
    for query_time, state in _iter_polled_states(data_dir):
        state |= {name: state[name] and state[name].strip() for name in STRING_FIELDS}
        sensors = state["sensors"]
        derived_fields = {
            "sensors": (
                json.dumps(sensors).replace(" ", "")
                if isinstance(sensors, list)
                else None
            ),
            "squawk": _number(state["squawk"], int),
            "time_bq": _to_timestamp(state["time_position"]),
            "contact_bq": _to_timestamp(state["last_contact"]),
            "query_time_bq": query_time.replace(microsecond=0),
            "origin": state.pop("origin_country"),
            "contact": state.pop("last_contact"),
            "altitude": state.pop("geo_altitude"),
        }
        rows.append(state | derived_fields)
    return rows


def published_states(data_dir):
    """Return the states the producer is expected to publish, as they appear in its messages."""
    rows = []
    for query_time, state in _iter_polled_states(data_dir):
        del state["sensors"]
        for name in ("callsign", "origin_country"):
            state[name] = state[name].strip() if state[name] else None
        if None not in (state["velocity"], state["geo_altitude"]):
            rows.append(state | {"sensor_timestamp": query_time})
    return rows


def _parse_message_fields(body):
    payload = _parse_json_object(body)
    if payload is None:
        return None
    for names, allowed_types in (
        (INTEGER_FIELDS, (int,)),
        (DOUBLE_FIELDS, (int, float)),
        (BOOLEAN_FIELDS, (bool,)),
    ):
        if any(
            type(payload.get(name)) not in (*allowed_types, type(None))
            for name in names
        ):
            return None
    timestamp = payload.get("sensor_timestamp")
    try:
        timestamp = None if timestamp is None else dt.datetime.fromisoformat(timestamp)
    except (TypeError, ValueError):
        return None
    fields = {
        name: payload.get(name)
        for name in (*STRING_FIELDS, *INTEGER_FIELDS, *BOOLEAN_FIELDS)
    }
    return (
        fields
        | {n: _number(payload.get(n)) for n in DOUBLE_FIELDS}
        | {"sensor_timestamp": timestamp}
    )


def parse_queued_messages(data_dir):
    """Parse the queued messages and return (valid rows, rejected messages)."""
    valid_rows, rejected_messages = [], []
    for message in read_table_rows(data_dir, "state_messages"):
        fields = _parse_message_fields(message["body"])
        if fields is None:
            rejected_messages.append(message)
        else:
            valid_rows.append(
                {name: message[name] for name in ("message_id", "publish_time")}
                | fields
            )
    return valid_rows, rejected_messages

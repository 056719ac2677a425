"""Generate copies of the input tables with the dirty data and edge cases their contracts allow.

All corrupt files, payloads and messages are synthetic.
"""

import datetime as dt
import io
import json
import math
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import SCHEMAS

FILES_PER_TABLE = 3
UTC = dt.timezone.utc
EDGE_CASE_TIMESTAMP = dt.datetime(2025, 3, 5, 23, 59, 59, 999999, UTC)

# Non-nullable columns per table. The first column listed is the row key.
_NON_NULL_COLUMNS = {
    "landing_files": ("file_path", "landed_at", "file_bytes"),
    "price_files": ("file_path", "landed_at", "file_bytes"),
    "state_polls": ("poll_id", "query_time", "payload"),
    "state_messages": ("message_id", "publish_time", "body"),
    "price_bars": ("row_id", "asset"),
    "price_ticks": ("tick_id", "ingestion_time", "asset"),
}


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_edge_case_files():
    report_csv = (
        b'\r\n ,\n"Dest","Year","Month","DayofMonth","Cancelled","Diverted","ArrDelay",'
        b'"OriginCityName",\r\n'
        b'"QA\xffA",2024,2,29,0.00,0.00,16,"Port, North",\r\n'
        b'"QAB",2023,2,29,0,0,1.5e1,"The ""Rock""",\n'
        b'\t"QAC",2024,13,1,0,0,n/a\xc2\xa0\n'
        b'"",99999999999999999999,1,1,0,0,NaN,"",,\n'
        b'""\n,\n,,\n'
        b'QAD,2024,1,1,0,0,1d,"never closed, at all'
    )
    uncompressed_zip = make_zip_bytes({"r_2024_3.csv": report_csv}, zipfile.ZIP_STORED)
    header = "user_id,age,gender,country,subscription_plan,monthly_spend,household_size"
    files = {
        "ontime/odd/2024-1.zip": make_zip_bytes(
            {
                "r_2024_11.csv": b"x\n1",
                "deep/r_2024_1.csv": report_csv,
                "later_2024_1.csv": b"y\n2",
            }
        ),
        "ontime/odd/2024-2.zip": make_zip_bytes({"r_2024_1.csv": report_csv}),
        "ontime/odd/2024-3.zip": uncompressed_zip.replace(b"Port", b"Fort"),
        "ontime/odd/2024-4.zip": b"",
        "ontime/odd/2024-5.zip": uncompressed_zip[:40],
        "ontime/odd/2024-6.zip": make_zip_bytes({"r_2024_6.csv": b""}),
        "ontime/odd/2023-12.zip": make_zip_bytes(
            {"r_2023_12.csv": b'"Year","Month",\n'}
        ),
        "ontime/odd/nested/2024-1.zip": make_zip_bytes({"r_2024_1.csv": report_csv}),
        "subscription/odd/users.csv": (
            f"{header},is_active,primary_device\r\n"
            '7,n/a,,"",A,1e2,+3,TRUE,"Pad, old"\r\n\r\n8,9\r\n'
        ).encode(),
        "subscription/odd/movies.csv": b'movie_id,title,duration_minutes\n1,"A\r\n""B""",14.9,\n',
        "subscription/odd/watch_history.csv": b"",
        "subscription/odd/reviews.csv": b'rating,review_text\n5,"'
        + b'so, ""so""\n' * 40000
        + b'"',
        "subscription/odd/Extra Table.csv": (
            b"Big,Padded,Day,Flag,Empty,a.b,No-Day\n"
            b"9223372036854775808, 1,2024-02-29,tRuE,,-.5e3,2023-02-29\n1,2,2024-01-01,false,,5.,\n"
        ),
        "subscription/odd/header_only.csv": b"only,names\n",
        "subscription/odd/notes.CSV": b"x\n1\n",
        "subscription/short/users.csv": b"user_id,age\nguest,200\n",
        "subscription/short/refused_only.csv": b"x\n1\n",
        "retail/odd/order_lines.csv": (
            b"Sales,Order Date,Order ID,Region\n"
            b'inf,2016-2-3," A ",""\n-1.5,2016-02-30,B,West\n1,2\n'
        ),
        "loose.csv": b"x",
        "/rooted": b"",
    }
    return [
        {"file_path": k, "landed_at": EDGE_CASE_TIMESTAMP, "file_bytes": v}
        for k, v in files.items()
    ]


def _make_edge_case_price_files():
    header = b"Timestamp,Open,High,Low,Close,Volume"
    files = {
        "prices/odd/spaced.csv": (
            b'\xef\xbb\xbf\r\n\n"volume",Note,CLOSE,low,high,open,timestamp\r\n\r\n'
            b'1,"a, b",2,3,4,5,9007199254740993.0\n0,,-2,inf,NaN,1e2,9223372036854775808\n'
            b" \n1,\xff,2,3,4,5,-1.9\n1,x,2,3,4,5,1.7e9\n1,x,2,3,4,5,6,7\r"
        ),
        "prices/odd/twice.csv": header + b",close\n1,2,3,4,5,6,7\n",
        "prices/odd/empty.csv": b"",
        "prices/odd/bare.csv": header,
        "prices/odd/upper.CSV": header + b"\n1,2,3,4,5,6\n",
        "prices/odd/deep/down.csv": header + b"\n1,2,3,4,5,6\n",
    }
    return [
        {"file_path": k, "landed_at": EDGE_CASE_TIMESTAMP, "file_bytes": v}
        for k, v in files.items()
    ]


def _make_edge_case_polls():
    state = [
        "abc",
        " AB1\t ",
        "  ",
        1e15,
        "-12.7",
        -118.0,
        "34.5",
        "n/a",
        False,
        " 7 ",
        True,
    ]
    state += [[1], [7, 8], 1e2, "0770", "true", 2.9, "extra"]
    payloads = [
        json.dumps(
            {"states": [state, None, 5, {"a": 1}, "text", [], state[:14]], "time": "x"}
        ),
        json.dumps(
            {"states": [[None, "", "", -62135596801, 253402300799, math.nan, "1e999"]]}
        ),
        json.dumps({"states": [state]}) + " trailing",
        json.dumps({"states": [state]})[:-2],
        json.dumps({"states": [state]}) + '],"x":[1',
        json.dumps({"states": [json.dumps(state), [math.nan], "\n [1]", ["[2]"]]}),
        '{"states": ["\\u005b1]", [" [3]"]]}',
        json.dumps([{"states": [state]}]),
        *(
            '{"states": 3}',
            '{"states": null}',
            "{'states': [[1]]}",
            "{}",
            "null",
            "",
            None,
        ),
    ]
    return [
        {"poll_id": -i, "query_time": EDGE_CASE_TIMESTAMP, "payload": p}
        for i, p in enumerate(payloads, 1)
    ]


def _make_edge_case_messages():
    base_body = {"callsign": " x", "sensor_timestamp": "2025-03-03T00:00:00.000001Z"}
    invalid_overrides = [
        {"velocity": "12.5"},
        {"velocity": "NaN"},
        {"last_contact": 1.5},
        {"position_source": ""},
        {"on_ground": 1},
        {"spi": "true"},
        {"sensor_timestamp": 1740961170},
        {"sensor_timestamp": "2025-02-30T00:00:00Z"},
        {"sensor_timestamp": "2025"},
    ]
    bodies = [
        json.dumps(
            base_body
            | {"velocity": 12, "corrupt": "x", "closed": False, "unknown": [{}]}
        ),
        f" {json.dumps(base_body)}\n",
        *(json.dumps(base_body | override) for override in invalid_overrides),
        *(
            "{}",
            "{} {}",
            "{},{}",
            "{} x",
            "{}]}",
            "[{}]",
            "null",
            '""',
            " ",
            "{'icao24': 'a'}",
        ),
        *('{"icao24":"c"}],"x":[1', '{"icao24":"b"}],"closed":true}', '1],"items":[{}'),
    ]
    return [
        {"message_id": -i, "publish_time": EDGE_CASE_TIMESTAMP, "body": b}
        for i, b in enumerate(bodies, 1)
    ]


def _make_edge_case_bars():
    epochs = [-61, -1, 0, 30, 59, 86399, 86400, 90000, 10**12, -(10**12), None]
    rows = [("sparse", epoch, 1.0 + i) for i, epoch in enumerate(epochs)]
    rows += [
        ("untimed", None, 1.0),
        ("Aurel", 1764374340, None),
        ("Aurel", 1764374280, 2300.0),
    ]
    return [
        {"row_id": -i * 10**6, "asset": asset, "epoch_s": epoch, "close_price": close}
        for i, (asset, epoch, close) in enumerate(rows, 1)
    ]


def _make_edge_case_ticks():
    minute = dt.datetime(2025, 11, 28, 23, 59, tzinfo=UTC)
    microsecond = dt.timedelta(microseconds=1)
    rows = [
        ("Aurel", minute + offset * microsecond, 2301.0 + offset)
        for offset in (-1, -1, 0, 1)
    ]
    rows += [
        ("Aurel", minute - dt.timedelta(seconds=90), 0.0),
        ("unpriced", minute, None),
    ]
    rows += [('quote "é"\n', dt.datetime(1969, 12, 31, 23, 59, 59, 5, UTC), 0.1 + 0.2)]
    return [
        {"tick_id": -i, "asset": asset, "ingestion_time": timestamp, "price_usd": price}
        for i, (asset, timestamp, price) in enumerate(rows, 1)
    ]


def _make_edge_case_order_lines():
    phones = {
        "sub_category": "Phones",
        "segment": "Corporate",
        "order_date": dt.date(2011, 5, 5),
    }
    tables = {"sub_category": "Tables", "region": "Nowhere", "profit": 1.0}
    return [
        *(
            line | {"sales": sales}
            for line in (phones, tables)
            for sales in (0.1, 0.2, -0.3)
        ),
        phones | {"order_date": dt.date(2009, 1, 1)},
        *(
            {"region": "Tied", "state": s, "sales": 7.0, "sub_category": s}
            for s in "aéBC"
        ),
    ]


_EDGE_CASE_FACTORIES = {
    "landing_files": _make_edge_case_files,
    "price_files": _make_edge_case_price_files,
    "state_polls": _make_edge_case_polls,
    "state_messages": _make_edge_case_messages,
    "price_bars": _make_edge_case_bars,
    "price_ticks": _make_edge_case_ticks,
    "store_lines": _make_edge_case_order_lines,
    "watch_history": lambda: [{"watch_date": dt.date(2023, 10, 31)}, {"user_id": -5}],
    "subscribers": lambda: [
        {"user_id": -5, "country": ""},
        {"user_id": 1, "is_active": True},
    ],
    "flight_ops": lambda: [
        {"seats": 2**62, "passengers": -3, "distance_miles": 4, "revenue_usd": 1}
    ],
}


def _inject_dirty_data(table_name, table, rng):
    """Inject nulls, non-finite doubles and skew (one row repeated to a third of the table)."""
    non_null_cols, rows = _NON_NULL_COLUMNS.get(table_name, ()), table.to_pylist()
    hot_row = dict(rows[len(rows) // 2])
    for row in rows:
        for field in table.schema:
            if field.name not in non_null_cols and rng.random() < 0.02:
                non_finite = (
                    [math.nan, math.inf, -math.inf] if field.type == "double" else []
                )
                row[field.name] = rng.choice([None, *non_finite])
    duplicates = [dict(hot_row) for _ in range(len(rows) // 2)]
    if table_name.endswith("_files"):
        duplicates = []
    elif table_name in _NON_NULL_COLUMNS and table_name != "state_messages":
        duplicates = [
            row | {non_null_cols[0]: 10**7 + i} for i, row in enumerate(duplicates)
        ]
    rows += (
        duplicates
        + _EDGE_CASE_FACTORIES.get(table_name, list)()
        + ([] if non_null_cols else [{}])
    )
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_dirty_tables(source_dir, output_dir):
    """Write each table as a multi-file Parquet dataset with dirty data and edge-case rows."""
    for name in SCHEMAS:
        table = _inject_dirty_data(
            name, pq.read_table(f"{source_dir}/{name}.parquet"), random.Random(name)
        )
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = math.ceil(table.num_rows / FILES_PER_TABLE)
        for part in range(FILES_PER_TABLE):
            part_path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), part_path)
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        schema = pq.ParquetDataset(f"{source_dir}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)

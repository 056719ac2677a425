"""Pure-Python reference parsers that read landed archives and exports one file at a time."""

import csv
import datetime as dt
import io
import math
import re
import sys
import zipfile
from collections import Counter
from decimal import Decimal
from operator import itemgetter

from tests.support.tables import read_table_rows

csv.field_size_limit(sys.maxsize)


def parse_value(text, type_name):
    """Parse a field as `type_name`, returning None if it is empty or invalid."""
    if not text:
        return None
    try:
        if type_name == "bigint":
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        if type_name == "double":
            return float(text) if math.isfinite(float(text)) else None
        if type_name == "date":
            return dt.date.fromisoformat(text) if len(text) == 10 else None
    except ValueError:
        return None
    return (
        {"true": True, "false": False}.get(text.lower())
        if type_name == "boolean"
        else text
    )


def read_archives(data_dir, delete_quotes):
    """Yield a dict with the status, header and records of each monthly archive."""
    for file in read_table_rows(data_dir, "landing_files"):
        if not (
            match := re.fullmatch(r"ontime/[^/]+/(\d+)-(\d+)\.zip", file["file_path"])
        ):
            continue
        status, member, content = "ok", None, b""
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
            csv_names = [
                n
                for n in archive.namelist()
                if n.endswith(f"_{match[1]}_{match[2]}.csv")
            ]
            if csv_names:
                content, member = archive.read(csv_names[0]), csv_names[0]
            else:
                status = "no_csv"
        except zipfile.BadZipFile:
            status = "bad_zip"
        lines = [
            x.strip().removesuffix(",")
            for x in content.decode(errors="ignore").split("\n")
        ]
        if delete_quotes:
            records = [
                x.replace('"', "").split(",") for x in lines if x.replace('"', "")
            ]
        else:
            records = [next(csv.reader([x])) for x in lines if x]
        yield {
            "file_path": file["file_path"],
            "archive_year": int(match[1]),
            "archive_month": int(match[2]),
            "status": status,
            "member_name": member,
            "header": records[0] if records else [],
            "records": records[1:],
        }


def exports(data_dir, feed):
    """Return the header, accepted records and rejected count for each CSV export of a feed."""
    parsed_exports = []
    for file in read_table_rows(data_dir, "landing_files"):
        if match := re.fullmatch(rf"{feed}/([^/]+)/([^/]+)\.csv", file["file_path"]):
            buffer = io.StringIO(file["file_bytes"].decode(), newline="")
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            accepted = [record for record in records if len(record) == len(header)]
            parsed_exports.append(
                {
                    "delivery": match[1],
                    "table_name": match[2],
                    "header": header,
                    "accepted": [
                        dict(zip(header, record, strict=True)) for record in accepted
                    ],
                    "rejected": len(records) - len(accepted),
                }
            )
    file_counts = Counter(export["delivery"] for export in parsed_exports)
    return [
        export | {"is_complete": file_counts[export["delivery"]] == 6}
        for export in parsed_exports
    ]


def parse_price_files(data_dir):
    """Parse the price files and return (bars in landing order, rejected lines, skipped files)."""
    header_by_col = {
        f"{name}_price": name for name in ("open", "high", "low", "close")
    } | {"volume": "volume"}
    bars, rejected, skipped = [], [], []
    for file in sorted(
        read_table_rows(data_dir, "price_files"),
        key=itemgetter("landed_at", "file_path"),
    ):
        if not (match := re.fullmatch(r"prices/[^/]+/([^/]+)\.csv", file["file_path"])):
            continue
        lines = (
            x.removesuffix("\r")
            for x in file["file_bytes"].decode("utf-8-sig", "replace").split("\n")
        )
        (_, header_line), *data_lines = [
            (n, line) for n, line in enumerate(lines, 1) if line
        ] or [(0, "")]
        headers = header_line.lower().replace('"', "").split(",")
        if any(
            headers.count(name) != 1 for name in ("timestamp", *header_by_col.values())
        ):
            skipped.append((match[0],))
            continue
        for line_no, line in data_lines:
            if len(fields := next(csv.reader([line]))) != len(headers):
                rejected.append((match[0], line_no, line))
                continue
            record = dict(zip(headers, fields, strict=True))
            epoch = None
            if parse_value(record["timestamp"], "double") is not None:
                epoch = parse_value(str(int(Decimal(record["timestamp"]))), "bigint")
            values = {
                col: parse_value(record[header], "double")
                for col, header in header_by_col.items()
            }
            bars.append(
                {
                    "asset": match[1],
                    "epoch_s": epoch,
                    **values,
                    "file_path": match[0],
                    "line_no": line_no,
                }
            )
    return bars, rejected, skipped

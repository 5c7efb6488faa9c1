"""Plain-Python versions of the line-based jobs; the tests compare the Spark jobs with them."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pyarrow.parquet as pq

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

INT_COLS = {"VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
            "payment_type", "trip_type"}
TIME_COLS = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
             "lpep_dropoff_datetime"}
DEC_COLS = {"trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge"}


def convert(name, text):
    """(ok, value) for a raw field under the strict rules."""
    if text is None or text == "":
        return True, None
    if name in INT_COLS:
        if not INT.fullmatch(text) or not -2**31 <= int(text) < 2**31:
            return False, None
        return True, int(text)
    if name in DEC_COLS:
        return (True, float(text)) if DEC.fullmatch(text) else (False, None)
    if name in TIME_COLS:
        if not TS.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, text


def read_lines(data_dir):
    return pq.read_table(f"{data_dir}/trip_csv_lines.parquet").to_pylist()


def checked_lines(rows):
    headers = {r["chunk_id"]: [h.strip() for h in r["line"].split(",")]
               for r in rows if r["line_number"] == 1}
    out = []
    for r in rows:
        if r["line_number"] == 1 or r["chunk_id"] not in headers:
            continue
        header = headers[r["chunk_id"]]
        fields = r["line"].split(",")
        cells = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
        if r["line"].strip() == "":
            problem = "empty"
        elif len(fields) < len(header):
            problem = "missing_values"
        elif any(not convert(h, v)[0] for h, v in cells.items()):
            problem = "bad_value"
        elif len(fields) > len(header):
            problem = "extra_values"
        else:
            problem = None
        out.append(dict(r, header=header, cells=cells, problem=problem))
    return out


def validation(rows):
    return {(c["file_name"], c["chunk_id"], c["line_number"], c["problem"])
            for c in checked_lines(rows) if c["problem"]}


def loadable(checked):
    return [c for c in checked if c["problem"] in (None, "extra_values")]


def digest(cells, fields, binary):
    text = "".join(cells.get(f) or "" for f in fields)
    d = hashlib.md5(text.encode("utf-8"))
    return d.digest() if binary else d.hexdigest()


def load_months(rows, service, months, columns, fields, binary, ids_as_text):
    """Rows a sequence of insert-only monthly loads leaves in an empty target."""
    checked = checked_lines(rows)
    target, seen = [], set()
    for month in months:
        name = f"{service}_tripdata_{month}.csv"
        batch = []
        for c in loadable(checked):
            if c["file_name"] != name:
                continue
            key = digest(c["cells"], fields, binary)
            vals = []
            for col in columns:
                text = c["cells"].get(col)
                if ids_as_text and col in ("VendorID", "RatecodeID", "PULocationID",
                                           "DOLocationID"):
                    vals.append(text if text else None)
                else:
                    vals.append(convert(col, text)[1])
            batch.append((key, name, *vals))
        fresh = [b for b in batch if b[0] not in seen]
        seen.update(b[0] for b in fresh)
        target.extend(fresh)
    return target

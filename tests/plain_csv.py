"""The rules for reading CSV files, record by record with Python's own reader, for the jobs to be held against."""

import csv
import io
import math
import re
from collections.abc import Iterable, Mapping
from datetime import datetime

from latecast.sources.schemas import DATASET_SCHEMAS

csv.field_size_limit(2**30)


def _parse_field(text: str, kind: str):
    """The value of a field; raises ValueError if it does not fit."""
    if text in ("", "NA", "N/A", "NaN", "NULL", "null"):
        return None
    if kind == "string":
        return text
    if kind == "timestamp_ntz" and re.fullmatch(
        r"[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}", text
    ):
        return datetime.fromisoformat(text)
    if (
        kind == "double"
        and re.fullmatch(r"[-+.0-9eE]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(kind, 0)
    if re.fullmatch(r"[-+]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def parse_records(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def read_files(files: Iterable[Mapping]) -> tuple[dict[str, list[dict]], list[tuple]]:
    """The accepted records of each dataset in file order, and the place and reason of each rejected one."""
    accepted = {name: [] for name in DATASET_SCHEMAS}
    rejected = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        if file["dataset"] not in DATASET_SCHEMAS:
            continue
        columns = DATASET_SCHEMAS[file["dataset"]]
        header, *records = parse_records(file["content"]) or [[]]
        for number, fields in enumerate(records, start=1):
            place = (file["file_id"], number, file["dataset"])
            if len(fields) != len(header):
                rejected.append((*place, "field_count", None))
                continue
            row = {
                "file_id": file["file_id"],
                "record_no": number,
                **dict.fromkeys(columns),
            }
            try:
                for name, text in zip(header, fields):
                    if name in columns:
                        row[name] = _parse_field(text, columns[name])
            except ValueError:
                rejected.append((*place, "bad_value", name))
            else:
                accepted[file["dataset"]].append(row)
    return accepted, rejected

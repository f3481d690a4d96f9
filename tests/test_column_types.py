"""Column types of landed files against a plain reading of every cell."""

from __future__ import annotations

import os
import re

import pytest

from tests.test_brute_force import lines_of, table
from wahlstrom.plans import column_types

ORDER = ["integer", "decimal", "text"]


def kind(value: str) -> str:
    found = re.fullmatch(r"(-?(?:0|[1-9][0-9]*))([.,][0-9]+)?", value)
    if not found or not -(2**63) <= int(found[1]) < 2**63:
        return "text"
    return "decimal" if found[2] else "integer"


def expected(files):
    columns: dict = {}
    for layout, body, header_line in files:
        lines = [line.split(";") for line in lines_of(body)]
        kinds: dict = {name: [] for name in lines[header_line - 1]}
        for values in lines[header_line:]:
            for name, value in zip(lines[header_line - 1], values, strict=False):
                if value.strip() not in ("", "-", "x"):
                    kinds[name].append(kind(value.strip()))
        for name, found in kinds.items():
            columns.setdefault((layout, name), []).append(found)
    rows = []
    for key, per_file in columns.items():
        widest = sorted({max(found, key=ORDER.index) for found in per_file if found}, key=ORDER.index)
        every = [x for found in per_file for x in found]
        rows.append((*key, widest[-1] if widest else None, widest, len(per_file), len(every), every.count("text")))
    return sorted(rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_types_equal_a_plain_reading(spark, data_dir, name):
    path = os.path.join(data_dir, name)
    files = [("sheet", row["body"], 5) for row in table(path, "constituency_sheets")]
    files += [(row["layout"], row["body"], 1) for kind in ("turnout_files", "turnout_exports") for row in table(path, kind)]
    assert sorted(map(tuple, column_types.run_landed_column_types(spark, path).collect())) == expected(files)


def test_values_at_the_edges(spark):
    cells = ["0", "-0", "007", "9223372036854775807", "9223372036854775808", "1,5", "1.", "-3.25", "+1", "1e5", " 12 ", "x", "-", "", "٣"]
    body = "a;b\r\n" + "\r\n".join(f"{cell};" for cell in cells) + "\r\nlast"
    files = spark.createDataFrame([("l", "f", body), ("l", "g", "a;c"), ("l", "h", "")], "layout string, file_path string, body string")
    found = column_types.landed_column_types(column_types.file_column_types(files)).collect()
    assert sorted(map(tuple, found)) == expected([("l", body, 1), ("l", "a;c", 1)])

"""Archive and turnout-feed queries against a plain-Python reading of the same landed tables."""

from __future__ import annotations

import io
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from wahlstrom.plans import precincts, turnout
from wahlstrom.sources.files import read_table

NO_VALUE = ("", "-", "x")
INT = re.compile(r"[+-]?[0-9]+")


def table(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def lines_of(text):
    lines = re.split(r"\r?\n", text)
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def number(cell, strip_chars):
    if cell is None:
        return None
    s = cell.strip()
    if s in NO_VALUE:
        return None
    s = re.sub(strip_chars, "", s)
    return int(s) if INT.fullmatch(s) else None


def percent(cell):
    if cell is None:
        return None
    s = cell.strip()
    if s in NO_VALUE:
        return None
    try:
        return float(s.replace("%", "").replace(",", ".").strip())
    except ValueError:
        return None


MEMBERS = {
    "ltw.stimmbezirke.erststimmen.csv": "Erststimme",
    "ltw.stimmbezirke.zweitstimmen.csv": "Zweitstimme",
    "ltw.stimmbezirke.gesamtstimmen.csv": "Gesamtstimme",
}


def brute_precinct_rows(path):
    archives = table(path, "precinct_archives")
    latest = {}
    for a in archives:
        key = (a["state"], a["city"], a["election_year"])
        if key not in latest or (a["landed_at"], a["file_path"]) > (latest[key]["landed_at"], latest[key]["file_path"]):
            latest[key] = a
    out = []
    for a in latest.values():
        with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
            for member, vote_type in MEMBERS.items():
                text = lines_of(z.read(member).decode("utf-8"))
                header = text[0].split(";")
                col = {name: i for i, name in reversed(list(enumerate(header)))}
                groups = sorted(int(n[len("Partei"):]) for n in header if re.fullmatch(r"Partei[0-9]+", n))
                for line in text[1:]:
                    if not line.strip():
                        continue
                    v = line.split(";")

                    def get(name, v=v):
                        return v[col[name]] if name in col and col[name] < len(v) else None

                    for g in groups:
                        party = get(f"Partei{g}")
                        if party is None or not party.strip():
                            continue
                        out.append(
                            {
                                "gebietsnummer": get("Gebietsnummer"),
                                "stimmbezirksart": get("Stimmbezirksart"),
                                "wahlberechtigte": number(get("Wahlberechtigte gesamt"), r"[.\s]"),
                                "waehler": number(get("Wähler gesamt"), r"[.\s]"),
                                "stimmenart": vote_type,
                                "partei": party,
                                "stimmen": number(get(f"Anzahl Stimmen{g}"), r"[.,\s]"),
                                "prozent": percent(get(f"Prozentzahl{g}")),
                                "wahljahr": a["election_year"],
                                "bundesland": a["state"],
                                "stadt": a["city"],
                                "city_key": a["city_key"],
                                "wahltyp": a["election_type"],
                            }
                        )
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_path(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_archive_members_and_lines(spark, tables_path):
    archives = table(tables_path, "precinct_archives")
    want_members, want_lines = set(), set()
    for a in archives:
        with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
            for info in z.infolist():
                want_members.add((a["file_path"], info.filename, info.file_size))
                if info.filename in MEMBERS:
                    for no, line in enumerate(lines_of(z.read(info.filename).decode("utf-8")), start=1):
                        want_lines.add((a["file_path"], info.filename, no, line))
    df = read_table(spark, tables_path, "precinct_archives")
    assert {tuple(r) for r in precincts.archive_members(df).collect()} == want_members
    got_lines = precincts.archive_lines(df).collect()
    assert len(got_lines) == len(want_lines) and {tuple(r) for r in got_lines} == want_lines


def test_precinct_votes_long(spark, tables_path):
    want = sorted((
        (r["gebietsnummer"], r["stimmbezirksart"], r["stimmenart"], r["partei"], r["stimmen"], r["prozent"], r["wahlberechtigte"], r["waehler"], r["stadt"], r["wahljahr"])
        for r in brute_precinct_rows(tables_path)
    ), key=str)
    got = sorted((
        (r["gebietsnummer"], r["stimmbezirksart"], r["stimmenart"], r["partei"], r["stimmen"], r["prozent"], r["wahlberechtigte"], r["waehler"], r["stadt"], r["wahljahr"])
        for r in precincts.precinct_votes_long(read_table(spark, tables_path, "precinct_archives")).collect()
    ), key=str)
    assert got == want


def test_city_turnout_summary(spark, tables_path):
    rows = brute_precinct_rows(tables_path)
    want = {}
    for key in {(r["bundesland"], r["stadt"], r["wahljahr"]) for r in rows}:
        totals = [r for r in rows if (r["bundesland"], r["stadt"], r["wahljahr"]) == key and r["gebietsnummer"] == r["city_key"]]
        if not totals:
            continue
        def top(kind, field):
            vals = [r[field] for r in totals if r["stimmbezirksart"] == kind and r[field] is not None]
            return max(vals) if vals else None
        eligible, w11, w21 = top("11", "wahlberechtigte"), top("11", "waehler"), top("21", "waehler")
        voters = None if w11 is None or w21 is None else w11 + w21
        pct = None if voters is None or not eligible else round(voters / eligible * 100, 2)
        want[key] = (eligible, voters, pct)
    arch = read_table(spark, tables_path, "precinct_archives")
    got = {
        (r["bundesland"], r["stadt"], r["wahljahr"]): (r["wahlberechtigte"], r["waehler"], r["wahlbeteiligung_pct"])
        for r in precincts.city_turnout_summary(precincts.precinct_rows(precincts.latest_archives(arch))).collect()
    }
    assert got == want


LAYOUT_MAP = turnout.LAYOUT_COLUMNS
CANON = turnout.CANONICAL


def brute_feed_rows(path):
    keep_all, distinct, per_party = [], set(), {}
    for f in table(path, "turnout_files"):
        text = lines_of(f["body"])
        header = text[0].split(";")
        col = {name: i for i, name in reversed(list(enumerate(header)))}
        for line in text[1:]:
            if not line.strip():
                continue
            v = line.split(";")

            def cell(i):
                return v[i] if i < len(v) and v[i].strip() != "" else None

            def by_name(name):
                return cell(col[name]) if name in col else None

            year = cell(0)
            row = [int(year.strip()) if year and INT.fullmatch(year.strip()) else None, cell(1), cell(2)]
            for c in CANON[3:]:
                const = turnout.LAYOUT_CONSTANTS.get(f["layout"], {}).get(c)
                src = LAYOUT_MAP[f["layout"]].get(c)
                value = const if const is not None else (by_name(src) if src else None)
                if c in turnout.COUNT_COLUMNS and value is not None:
                    value = int(value.strip()) if INT.fullmatch(value.strip()) else None
                row.append(value)
            if f["layout"] in turnout.KEEP_ALL_LAYOUTS:
                keep_all.append(tuple(row))
            elif f["layout"] in turnout.DISTINCT_LAYOUTS:
                distinct.add(tuple(row))
            else:
                key = tuple(row[:12])
                kind = (by_name(turnout.LONG_VOTE_TYPE) or "").strip()
                valid = by_name(turnout.LONG_VALID)
                invalid = by_name(turnout.LONG_INVALID)
                valid = int(valid.strip()) if valid and INT.fullmatch(valid.strip()) else None
                invalid = int(invalid.strip()) if invalid and INT.fullmatch(invalid.strip()) else None
                agg = per_party.setdefault(key, {"1": [None, None], "2": [None, None]})
                if kind in agg:
                    for i, x in enumerate((valid, invalid)):
                        if x is not None and (agg[kind][i] is None or x > agg[kind][i]):
                            agg[kind][i] = x
    rows = keep_all + list(distinct)
    rows += [key + (a["1"][0], a["1"][1], a["2"][0], a["2"][1]) for key, a in per_party.items()]
    return rows


def test_harmonized_feeds(spark, tables_path):
    want = sorted(brute_feed_rows(tables_path), key=str)
    got = sorted((tuple(r) for r in turnout.harmonize_feeds(read_table(spark, tables_path, "turnout_files")).collect()), key=str)
    assert got == want

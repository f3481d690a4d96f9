"""Files that land in waves: response documents and city archives, with restarts and unusable files."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from tests.test_brute_force import MEMBERS, lines_of, number, table
from wahlstrom.plans import video
from wahlstrom.sources.archives import zip_extract_lines, zip_usability
from wahlstrom.sources.files import read_table


def document(poll_id, items, indent=2):
    fields = {"search_query": "q", "polled_at": "2024-05-01T10:00:00.123456Z", "poll_id": poll_id, "landed_at": "2024-05-01T11:00:00Z", "items": items}
    return json.dumps(fields, indent=indent, ensure_ascii=False)


def item(video_id, views="5"):
    return {"kind": "video", "id": video_id, "snippet": {"title": "Wahl\nabend"}, "statistics": {"viewCount": views}}


def archive(members):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as out:
        for name, content in members.items():
            out.writestr(name, content)
    return packed.getvalue()


def expected_results(archives):
    latest = {}
    for row in archives:
        try:
            packed = zipfile.ZipFile(io.BytesIO(row["content"]))
            texts = {kind: packed.read(name).decode() for name, kind in MEMBERS.items()}
        except (zipfile.BadZipFile, KeyError, UnicodeDecodeError):
            continue
        key = row["city"], row["election_year"]
        latest[key] = max(latest.get(key, ((),)), ((row["landed_at"], row["file_path"]), texts), key=lambda x: x[0])
    found = {}
    for (city, year), (_, texts) in latest.items():
        for kind, text in texts.items():
            header, *lines = [line.split(";") for line in lines_of(text) if line.strip()]
            for values in lines:
                cells = dict(zip(header, values, strict=False))
                for name in [x for x in cells if x.startswith("Partei") and cells[x].strip()]:
                    votes = found.setdefault((city, year, kind, cells[name]), {"STB": [], "GEM": []})
                    if cells["Gebietsartschlüssel"] == "STB" or cells["Stimmbezirksart"] == "00":
                        votes[cells["Gebietsartschlüssel"]].append(number(cells["Anzahl Stimmen" + name[6:]], r"[.,\s]"))
    sums = {key: [sum(x for x in v if x is not None) if any(x is not None for x in v) else None for v in votes.values()] for key, votes in found.items()}
    rows = []
    for key, (votes, reported) in sums.items():
        whole = sum(other[0] or 0 for name, other in sums.items() if name[:3] == key[:3])
        rows.append((*key, votes, reported, 100 * votes / whole if whole and votes is not None else None))
    return sorted(rows, key=str)


def test_members_are_unpacked_in_pieces(spark):
    name = next(iter(MEMBERS))
    lines = [f"{i};{'ä' * (i % 50)}\r" if i % 7 == 0 else f"{i}" for i in range(200_000)]
    packed = archive({name: "\n".join(lines)})
    frame = spark.createDataFrame([("a", packed), ("b", None)], "file_path string, content binary")
    found = zip_extract_lines(frame, [name]).orderBy("line_no").collect()
    assert [row["value"] for row in found] == [line.removesuffix("\r") for line in lines]
    assert {row["file_path"]: row["reason"] for row in zip_usability(frame, [name]).collect()} == {"a": None, "b": "no content"}

"""Readers and writers on files the tests write into a scratch folder."""

from __future__ import annotations

import io
import os
import zipfile


from wahlstrom.sinks import writers
from wahlstrom.sources import archives, files, text


def write(path, content, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(content)


def test_preamble_scan_skips_titles_in_every_file(spark, scratch):
    for name in ("a", "b"):
        write(f"{scratch}/in/{name}.csv", f"Titel {name};;\nZeile 2\nZeile 3\n\nk;v\r\n{name}1;1\r\n{name}2;2\r\n")
    rows = text.csv_preamble_scan(spark, f"{scratch}/in", skip_rows=4).where("line <> ''").collect()
    assert sorted(r["line"] for r in rows) == ["a1;1", "a2;2", "b1;1", "b2;2"]
    assert all(r["header"] == ["k", "v"] for r in rows)


def test_csv_scans(spark, scratch):
    write(f"{scratch}/c/x.csv", "id;name\n007;Süd\n008;Nord\n")
    plain = files.csv_delimited_scan(spark, f"{scratch}/c", sep=";").collect()
    assert [r["id"] for r in plain] == ["007", "008"]
    inferred = files.csv_inferred_scan(spark, f"{scratch}/c", sep=";")
    assert dict(inferred.dtypes)["id"] == "int"
    headerless = files.csv_headerless_scan(spark, f"{scratch}/c", sep=";").collect()
    assert headerless[0]["_c0"] == "id"


def test_binary_scan_and_zip_members(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("ltw.stimmbezirke.erststimmen.csv", "Gebietsname\nMünchen-Süd\n")
        z.writestr("notiz.txt", "x")
    write(f"{scratch}/z/one", buf.getvalue(), mode="wb")
    raw = files.binary_file_scan(spark, f"{scratch}/z").withColumnRenamed("path", "file_path")
    members = archives.zip_list_members(raw).collect()
    assert sorted(m["member"] for m in members) == ["ltw.stimmbezirke.erststimmen.csv", "notiz.txt"]
    lines = archives.zip_extract_lines(raw).collect()
    assert [(r["line_no"], r["value"]) for r in lines] == [(1, "Gebietsname"), (2, "München-Süd")]


def test_partition_replace_keeps_other_partitions(spark, scratch):
    root = f"{scratch}/t"
    first = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b")], "year int, month int, v string")
    writers.partition_replace(first, root, ["year", "month"])
    writers.partition_replace(spark.createDataFrame([(2020, 2, "c")], "year int, month int, v string"), root, ["year", "month"])
    back = writers.read_back(spark, root, first.schema)
    assert sorted(map(tuple, back.collect())) == [(2020, 1, "a"), (2020, 2, "c")]
    writers.parquet_partitioned_write(spark.createDataFrame([(2021, 1, "d")], "year int, month int, v string"), root, ["year", "month"])
    assert [tuple(r) for r in writers.read_back(spark, root, first.schema).collect()] == [(2021, 1, "d")]


def test_read_back_keeps_string_partition_ids(spark, scratch):
    df = spark.createDataFrame([("0001", 1)], "id string, n int")
    back = writers.write_and_read(df, f"{scratch}/p", by=["id"])
    assert back.first()["id"] == "0001"


def test_text_lines_and_csv_export(spark, scratch):
    lines = spark.createDataFrame(
        [("a", "m1", 2, "x"), ("a", "m1", 1, "header"), ("b", "m1", 1, "header"), ("b", "m1", 2, "y")],
        "file_path string, member string, line_no int, value string",
    )
    writers.text_lines_write(lines, f"{scratch}/txt", ["member", "file_path"], "line_no")
    landed = text.landed_lines(spark, f"{scratch}/txt", ["member", "file_path"])
    assert sorted(map(tuple, landed.select(lines.columns).collect())) == sorted(map(tuple, lines.collect()))
    landed = spark.read.text(f"{scratch}/txt").collect()
    assert sorted(r["value"] for r in landed) == ["header", "header", "x", "y"]
    df = spark.createDataFrame([("2024-01-01", 3, 0.25)], "d string, n bigint, r double")
    writers.csv_export(df, f"{scratch}/csv")
    back = spark.read.options(header=True).csv(f"{scratch}/csv").first()
    assert (back["d"], back["n"], back["r"]) == ("2024-01-01", "3", "0.25")


def test_compact_write_controls_file_count(spark, scratch):
    writers.compact_write(spark.range(100), f"{scratch}/one", 1)
    assert len([f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet")]) == 1


def test_unreadable_archives_are_listed_and_left_out(spark):
    import io
    import zipfile

    from wahlstrom.sources.archives import zip_extract_lines, zip_faults, zip_list_members

    def packed(text):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as archive:
            archive.writestr("a.csv", text)
        return bytearray(data.getvalue())

    # Made-up faults: no archive at all, text in another encoding, a changed byte.
    changed = packed(b"one\ntwo")
    changed[changed.index(b"one")] = ord("x")
    rows = [("good", packed(b"one\ntwo")), ("none", bytearray(b"text")), ("latin", packed("Größe".encode("latin-1"))), ("changed", changed), ("null", None)]
    df = spark.createDataFrame(rows, "file_path string, content binary")
    assert [r["value"] for r in zip_extract_lines(df, ["a.csv"]).collect()] == ["one", "two"]
    faults = {r["file_path"]: (r["member"], bool(r["reason"])) for r in zip_faults(df, ["a.csv"]).collect()}
    assert faults == {"none": (None, True), "latin": ("a.csv", True), "changed": ("a.csv", True)}
    assert zip_list_members(df).count() == 3

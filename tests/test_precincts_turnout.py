"""Precinct archives and turnout feeds on archives and files built in the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from wahlstrom.plans import precincts, turnout

HEADER = (
    "Gebietsartschlüssel;Gebietsnummer;Gebietsname;Stimmbezirksart;Wahlberechtigte gesamt;"
    "Wahlberechtigte ohne Wahlschein;Wahlberechtigte mit Wahlschein;Wahlberechtigte nicht im Wählerverzeichnis;"
    "Wähler gesamt;Wähler mit Wahlschein;Ungültige Stimmen;Gültige Stimmen;"
    "Partei1;Anzahl Stimmen1;Prozentzahl1;Partei2;Anzahl Stimmen2;Prozentzahl2;Partei3;Anzahl Stimmen3;Prozentzahl3"
)


def archive(lines_by_member, extra=True):
    """A made-up precinct archive with the three result members and an unlisted note."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for member, lines in lines_by_member.items():
            z.writestr(member, "\n".join([HEADER, *lines]) + "\n")
        if extra:
            z.writestr("ltw.stimmbezirke.hinweise.txt", "Hinweis: nur zum Test")
    return buf.getvalue()


CITY_LINES = [
    "GEM;100;Teststadt;11;1.000;600;400;0;400;10;4;396;Bürgerbund;200;50,5%;Grüne Wiese;196;49,5%;;;",
    "GEM;100;Teststadt;21;-;-;-;-;300;300;3;297;Bürgerbund;150;50,5%;Grüne Wiese;147;49,5%; ;;",
    "GEM;100;Teststadt;00;1.000;600;400;0;700;310;7;693;Bürgerbund;350;50,5%;Grüne Wiese;343;49,5%;;;",
    "STB;01001;Bezirk 1;11;500;300;200;0;200;5;2;198;Bürgerbund;100;50,5%;Grüne Wiese;98;49,5%;;;",
]


def archives_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_path string, city string, city_key string, state string, election_year int, election_type string,"
        " landed_at timestamp, content binary",
    )


def make_archives(spark):
    members = {m: CITY_LINES for m in precincts.RESULT_MEMBERS}
    content = archive(members)
    return archives_df(
        spark,
        [
            ("k/100/2023/a", "Teststadt", "100", "Südland", 2023, "LTW", dt.datetime(2023, 10, 1), bytearray(content)),
            ("k/100/2023/b", "Teststadt", "100", "Südland", 2023, "LTW", dt.datetime(2023, 10, 2), bytearray(content)),
        ],
    )


def test_archive_members_and_lines(spark):
    arch = make_archives(spark)
    members = precincts.archive_members(arch).collect()
    assert len(members) == 8 and {m["member"] for m in members} >= set(precincts.RESULT_MEMBERS)
    lines = precincts.archive_lines(arch).collect()
    assert len(lines) == 2 * 3 * (1 + len(CITY_LINES))
    first = [r for r in lines if r["line_no"] == 1]
    assert all(r["value"].startswith("Gebietsartschlüssel") for r in first)


def test_precinct_rows_parse_counts_and_drop_blank_parties(spark):
    arch = make_archives(spark)
    long = precincts.precinct_votes_long(arch).collect()
    # latest archive only: 4 lines x 2 named parties x 3 vote types
    assert len(long) == 4 * 2 * 3
    row = next(r for r in long if r["gebietsnummer"] == "100" and r["stimmbezirksart"] == "11" and r["partei"] == "Bürgerbund" and r["stimmenart"] == "Erststimme")
    assert (row["wahlberechtigte"], row["waehler"], row["stimmen"], row["prozent"]) == (1000, 400, 200, 50.5)
    postal = next(r for r in long if r["stimmbezirksart"] == "21")
    assert postal["wahlberechtigte"] is None
    dups = precincts.precinct_duplicate_keys(arch).collect()
    assert len(dups) == 24 and all(r["n"] == 2 for r in dups)


def test_city_turnout_summary(spark):
    arch = make_archives(spark)
    rows = precincts.precinct_rows(precincts.latest_archives(arch))
    out = precincts.city_turnout_summary(rows).collect()
    assert [(r["stadt"], r["wahlberechtigte"], r["waehler"], r["wahlbeteiligung_pct"]) for r in out] == [("Teststadt", 1000, 700, 70.0)]


def test_city_turnout_missing_postal_is_null(spark):
    members = {m: [CITY_LINES[0], CITY_LINES[3]] for m in precincts.RESULT_MEMBERS}
    arch = archives_df(
        spark, [("k/a", "Teststadt", "100", "Südland", 2023, "LTW", dt.datetime(2023, 1, 1), bytearray(archive(members)))]
    )
    out = precincts.city_turnout_summary(precincts.precinct_rows(arch)).first()
    assert out["waehler"] is None and out["wahlbeteiligung_pct"] is None


def feeds_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_path string, layout string, state string, election_year int, election_type string, landed_at timestamp, body string",
    )


CANON = "wahljahr;wahltyp;bundesland;wahlkreis_id;wahlkreis_name;gemeinde_id;gemeinde_name;wahlbezirk_id;wahlbezirk_name;gebietstyp;wahlberechtigte;waehler;gueltige_erststimmen;ungueltige_erststimmen;gueltige_zweitstimmen;ungueltige_zweitstimmen"
LETTERS = "wahljahr;wahltyp;bundesland;wahlkreisnummer;wahlkreisname;gemeindeschluessel;gemeindename;wahlbezirk;wahlbezirksname;a_wahlberechtigte;b_waehler;c_ungueltige_erststimmen;d_gueltige_erststimmen;e_ungueltige_zweitstimmen;f_gueltige_zweitstimmen"
LONG = "Wahljahr;Wahltyp;Bundesland;Wahlkreis;Wahlkreisname;Gemeinde;Gemeindename;Wahlbezirk;Wahlbezirksname;Wahlberechtigte;Wähler;Erst-/Zweitstimme;Gueltige_Stimmen_Anzahl;Ungueltige_Stimmen_Anzahl;Partei;Stimmen"


def make_feeds(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up feeds; the last letters line is shifted one column right after the voter count.
    canonical = "\n".join(
        [
            CANON,
            "2022;LTW;Nordland;0;Land gesamt;;;;;Land;100;80;78;2;79;1",
            "2022;LTW;Nordland;1;WK 1;0101;Ort;0001;B1;Wahlbezirk;100;80;78;2;79;1",
            "2022;LTW;Nordland;1;WK 1;0101;Ort;0001;B1;Wahlbezirk;100;80;78;2;79;1",
        ]
    )
    letters = "\r\n".join(
        [
            LETTERS,
            "2026;LTW;Ostland;1;WK 1;0202;Dorf;0007;B7;50;40;1;39;2;38",
            "2026;LTW;Ostland;1;WK 1;0202;Dorf;0007;B7;50;40;1;39;2;38",
            "2026;LTW;Ostland;1;WK 1;0202;Dorf;0008;B8;60;30;;1;29;2;28",
        ]
    )
    long = "\n".join(
        [
            LONG,
            "2021;LTW;Oberland;1;WK 1;0303;Stadt;0001;B1;90;50;1;48;2;A;30",
            "2021;LTW;Oberland;1;WK 1;0303;Stadt;0001;B1;90;50;1;48;2;B;18",
            "2021;LTW;Oberland;1;WK 1;0303;Stadt;0001;B1;90;50;2;47;3;A;25",
        ]
    )
    return feeds_df(
        spark,
        [("c.csv", "canonical", "Nordland", 2022, "LTW", t, canonical), ("l.csv", "letters", "Ostland", 2026, "LTW", t, letters), ("g.csv", "long", "Oberland", 2021, "LTW", t, long)],
    )


def test_harmonize_layouts(spark):
    rows = turnout.harmonize_feeds(make_feeds(spark)).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r["bundesland"], []).append(r)
    assert len(by_state["Nordland"]) == 3  # canonical keeps repeated lines
    assert len(by_state["Ostland"]) == 2  # letters reduced to distinct rows
    (ober,) = by_state["Oberland"]
    assert (ober["gueltige_erststimmen"], ober["ungueltige_erststimmen"], ober["gueltige_zweitstimmen"], ober["ungueltige_zweitstimmen"]) == (48, 2, 47, 3)
    assert ober["gebietstyp"] == "Wahlbezirk" and ober["gemeinde_id"] == "0303"
    ost = next(r for r in by_state["Ostland"] if r["wahlbezirk_id"] == "0007")
    assert (ost["gueltige_erststimmen"], ost["ungueltige_erststimmen"]) == (39, 1)


def test_blank_cells_on_party_lines_do_not_divide_a_precinct(spark):
    # Made-up lines of one precinct with a name, both voter counts or a vote count missing here and there.
    lines = [
        LONG,
        "2021;LTW;Oberland;1;WK 1;0303;;0001;B1;90;;1;48;2;A;30",
        "2021;LTW;Oberland;1;WK 1;0303;Stadt;0001;;;50;1;;2;B;18",
        "2021;LTW;Oberland;1;;0303;Stadt;0001;B1;90;50;2;47;3;A;25",
        "2021;LTW;Oberland;1;WK 1;0303;Stadt;0002;B2;70;40;1;39;1;A;39",
    ]
    rows = turnout.harmonize_feeds(feeds_df(spark, [("g.csv", "long", "Oberland", 2021, "LTW", dt.datetime(2024, 1, 1), "\n".join(lines))]))
    expected = [
        (2021, "LTW", "Oberland", "1", "WK 1", "0303", "Stadt", "0001", "B1", "Wahlbezirk", 90, 50, 48, 2, 47, 3),
        (2021, "LTW", "Oberland", "1", "WK 1", "0303", "Stadt", "0002", "B2", "Wahlbezirk", 70, 40, 39, 1, None, None),
    ]
    assert sorted(tuple(r) for r in rows.collect()) == expected


def test_column_shift_repair_flags_only_shifted_lines(spark):
    rows = {(r["file_path"], r["wahlbezirk_id"]): r for r in turnout.column_shift_repair(make_feeds(spark)).collect()}
    shifted = rows[("l.csv", "0008")]
    assert shifted["shift_repaired"] is True
    assert (shifted["ungueltige_erststimmen"], shifted["gueltige_erststimmen"], shifted["ungueltige_zweitstimmen"], shifted["gueltige_zweitstimmen"]) == (1, 29, 2, 28)
    assert rows[("l.csv", "0007")]["shift_repaired"] is False


def test_schema_agreement(spark):
    out = {r["file_path"]: r for r in turnout.feed_schema_agreement(make_feeds(spark)).collect()}
    assert out["c.csv"]["same_order"] is True and out["c.csv"]["missing_columns"] == []
    assert "a_wahlberechtigte" in out["l.csv"]["extra_columns"]
    assert out["l.csv"]["missing_columns"] == sorted(out["l.csv"]["missing_columns"])
    assert out["l.csv"]["n_columns"] == 15


def test_state_summary_drops_totals_and_archive_states(spark):
    feeds = make_feeds(spark)
    arch = make_archives(spark)
    rows = precincts.precinct_rows(precincts.latest_archives(arch))
    long = precincts.precinct_votes_long(arch)
    harmonized = turnout.harmonized_turnout(feeds, long)
    city = precincts.city_turnout_summary(rows)
    out = {r["bundesland"]: r for r in turnout.state_turnout_summary(harmonized, city, arch.select("state")).collect()}
    assert out["Nordland"]["wahlberechtigte"] == 200  # the state total line (id 0) is excluded
    assert out["Südland"]["waehler"] == 700 and out["Südland"]["gueltige_erststimmen"] is None
    assert out["Nordland"]["wahlbeteiligung_pct"] == 80.0


def test_uneven_party_families_fail(spark):
    import pytest

    bad_header = HEADER.replace(";Prozentzahl3", "")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for member in precincts.RESULT_MEMBERS:
            z.writestr(member, bad_header + "\n" + CITY_LINES[0] + "\n")
    arch = archives_df(spark, [("k/x", "Teststadt", "100", "Südland", 2023, "LTW", dt.datetime(2023, 1, 1), bytearray(buf.getvalue()))])
    with pytest.raises(Exception, match="uneven"):
        precincts.precinct_votes_long(arch).collect()

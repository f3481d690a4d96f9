"""State-election sheets to long silver, vote shares and swing, on made-up sheets."""

from __future__ import annotations

import datetime as dt

import pytest

from wahlstrom.plans import elections

PARTIES = [(i, f"Partei {i}", f"P{i}") for i in range(1, 30)]


def sheet_body(rows, crlf=False):
    """A made-up landed sheet: four title lines, the header, then data lines."""
    header = ["Wahl", "Wahlkreisnr.", "Wahlkreisname"] + [f"D{i}" for i in range(1, 40)] + [f"F{i}" for i in range(1, 40)]
    lines = ["Landtagswahl Test;;", "Ergebnis", "Stand: heute", "", ";".join(header)]
    for wahl, nr, name, d, f in rows:
        dvals = [d.get(i, "") for i in range(1, 40)]
        fvals = [f.get(i, "") for i in range(1, 40)]
        lines.append(";".join([wahl, str(nr), name] + dvals + fvals))
    nl = "\r\n" if crlf else "\n"
    return nl.join(lines) + nl


def sheets_df(spark, entries):
    return spark.createDataFrame(
        entries, "file_path string, state string, election_year int, election_type string, landed_at timestamp, body string"
    )


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame(PARTIES, "code int, party string, short_name string")


def test_long_rows_per_line_and_sentinels(spark, codes):
    body = sheet_body(
        [
            ("LTW", 0, "Land insgesamt", {1: "100", 2: "50"}, {1: "90", 2: "60"}),
            ("LTW", 1, "Nord", {1: " 40 ", 2: "x", 3: "k.A."}, {1: "30", 2: "-", 30: "5"}),
        ],
        crlf=True,
    )
    sheets = sheets_df(spark, [("a.csv", "S", 2022, "LTW", dt.datetime(2022, 1, 1), body)])
    long = elections.constituency_votes_long(sheets, codes)
    rows = long.collect()
    assert len(rows) == 2 * 58
    by_key = {(r["wahlkreisnr"], r["wahlvorschlag"], r["stimmenart"]): r["stimmen"] for r in rows}
    assert by_key[(1, "Partei 1", "Erststimme")] == 40
    assert by_key[(1, "Partei 2", "Erststimme")] is None
    assert by_key[(1, "Partei 3", "Erststimme")] is None
    assert by_key[(1, "Partei 2", "Zweitstimme")] is None
    assert by_key[(0, "Partei 1", "Zweitstimme")] == 90
    assert {r["bundesland"] for r in rows} == {"S"} and {r["wahljahr"] for r in rows} == {2022}


def test_vote_shares_sum_to_100_and_skip_totals(spark, codes):
    body = sheet_body(
        [
            ("LTW", 0, "Land", {}, {1: "100", 2: "100"}),
            ("LTW", 1, "Nord", {}, {1: "30", 2: "10", 3: "x"}),
            ("LTW", 2, "Sued", {}, {1: "0", 2: "0"}),
        ]
    )
    sheets = sheets_df(spark, [("a.csv", "S", 2022, "LTW", dt.datetime(2022, 1, 1), body)])
    shares = elections.vote_share_table(elections.constituency_votes_long(sheets, codes)).collect()
    nord = {r["partei"]: r["vote_share"] for r in shares if r["wahlkreis_id"] == 1}
    assert nord == {"Partei 1": 75.0, "Partei 2": 25.0}
    assert all(r["vote_share"] is None for r in shares if r["wahlkreis_id"] == 2)
    assert not any(r["wahlkreis_id"] == 0 for r in shares)


def test_latest_sheet_wins_and_swing(spark, codes):
    old = sheet_body([("LTW", 1, "Nord", {}, {1: "50", 2: "50"}), ("LTW", 2, "Sued", {}, {1: "10", 2: "90"})])
    new = sheet_body([("LTW", 1, "Nord-Neu", {}, {1: "60", 2: "40"}), ("LTW", 2, "Sued", {}, {1: "10", 2: "90"})])
    corrected = sheet_body([("LTW", 1, "Nord-Neu", {}, {1: "52", 2: "48"}), ("LTW", 2, "Sued", {}, {1: "10", 2: "90"})])
    sheets = sheets_df(
        spark,
        [
            ("s17.csv", "S", 2017, "LTW", dt.datetime(2017, 1, 1), old),
            ("s22.csv", "S", 2022, "LTW", dt.datetime(2022, 1, 1), corrected),
            ("s22b.csv", "S", 2022, "LTW", dt.datetime(2022, 1, 5), new),
        ],
    )
    shares = elections.vote_share_table(elections.constituency_votes_long(elections.latest_sheets(sheets), codes))
    swing = {(r["partei"], r["wahlkreis_id"]): r for r in elections.constituency_swing(shares).collect()}
    assert swing[("Partei 1", 1)]["change_pp"] == 10.0
    assert swing[("Partei 1", 1)]["change_category"] == "Starker Gewinn"
    assert swing[("Partei 1", 1)]["wahlkreis_name"] == "Nord-Neu"
    assert swing[("Partei 2", 2)]["change_category"] == "Unverändert"
    ranks = {r["partei"]: r for r in elections.party_rank_change(shares).collect()}
    assert ranks["Partei 1"]["rank_2017"] == 2 and ranks["Partei 1"]["rank_2022"] == 2


def test_party_only_in_later_year(spark, codes):
    b17 = sheet_body([("LTW", 1, "Nord", {}, {1: "50", 2: "50"})])
    b22 = sheet_body([("LTW", 1, "Nord", {}, {1: "50", 2: "40", 3: "10"})])
    sheets = sheets_df(
        spark,
        [("a", "S", 2017, "LTW", dt.datetime(2017, 1, 1), b17), ("b", "S", 2022, "LTW", dt.datetime(2022, 1, 1), b22)],
    )
    shares = elections.vote_share_table(elections.constituency_votes_long(sheets, codes))
    change = {r["partei"]: r for r in elections.party_share_change(shares).collect()}
    assert change["Partei 3"]["previous_vote_share"] is None and change["Partei 3"]["change_pp"] is None
    ranks = {r["partei"]: r for r in elections.party_rank_change(shares).collect()}
    assert ranks["Partei 3"]["rank_2017"] is None and ranks["Partei 3"]["rank_change"] is None
    swing = elections.constituency_swing(shares).collect()
    assert not any(r["partei"] == "Partei 3" for r in swing)


def test_refresh_replaces_only_processed_partitions(spark, codes, scratch):
    lake = elections.ElectionLake(scratch)
    b_a = sheet_body([("LTW", 1, "Nord", {}, {1: "50", 2: "50"})])
    b_b = sheet_body([("LTW", 1, "Ost", {}, {1: "20", 2: "80"})])
    first = sheets_df(
        spark,
        [("a", "A", 2022, "LTW", dt.datetime(2022, 1, 1), b_a), ("b", "B", 2022, "LTW", dt.datetime(2022, 1, 1), b_b)],
    )
    elections.refresh_silver(spark, first, codes, lake)
    before = sorted(map(tuple, elections.read_long_silver(spark, lake).collect()), key=str)
    again = elections.refresh_silver(spark, first, codes, lake)
    assert sorted(map(tuple, again.collect()), key=str) == before
    fix = sheet_body([("LTW", 1, "Nord", {}, {1: "51", 2: "49"})])
    stale = sheet_body([("LTW", 1, "Nord", {}, {1: "1", 2: "99"})])
    update = sheets_df(
        spark,
        [("a2", "A", 2022, "LTW", dt.datetime(2022, 2, 1), fix), ("a0", "A", 2022, "LTW", dt.datetime(2021, 12, 1), stale)],
    )
    after = elections.refresh_silver(spark, update, codes, lake).collect()
    a_votes = {r["wahlvorschlag"]: r["stimmen"] for r in after if r["bundesland"] == "A" and r["stimmenart"] == "Zweitstimme"}
    assert a_votes["Partei 1"] == 51
    b_rows = [tuple(r) for r in after if r["bundesland"] == "B"]
    assert sorted(b_rows, key=str) == sorted([r for r in before if r[8] == "B"], key=str)
    # An older sheet arriving late does not replace a newer one.
    elections.refresh_silver(spark, update.where("file_path = 'a0'"), codes, lake)
    late = {r["wahlvorschlag"]: r["stimmen"] for r in elections.read_long_silver(spark, lake).collect() if r["bundesland"] == "A" and r["stimmenart"] == "Zweitstimme"}
    assert late["Partei 1"] == 51


def test_refresh_with_no_sheets_is_empty(spark, codes, scratch):
    lake = elections.ElectionLake(scratch)
    empty = sheets_df(spark, [])
    assert elections.refresh_silver(spark, empty, codes, lake).count() == 0
    assert elections.refresh_elections(spark, empty, codes, lake).count() == 0

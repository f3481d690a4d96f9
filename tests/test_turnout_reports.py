"""Turnout reports recomputed by DuckDB from the harmonized table Spark writes."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.reference import compare
from wahlstrom.plans import precincts, turnout
from wahlstrom.sinks import writers
from wahlstrom.sources.files import read_table

COVERAGE_SQL = """
SELECT bundesland, wahljahr, count(*) AS n_rows, count(DISTINCT gemeinde_name) AS n_municipalities,
       count(DISTINCT CASE WHEN gemeinde_name IS NOT NULL AND wahlbezirk_id IS NOT NULL THEN (gemeinde_name, wahlbezirk_id) END) AS n_precincts
FROM h GROUP BY ALL
"""

LARGEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY wahlberechtigte DESC, bundesland NULLS FIRST, wahljahr NULLS FIRST,
       wahlbezirk_id NULLS FIRST, gebietstyp NULLS FIRST, waehler NULLS FIRST) AS INTEGER) AS pos, *
FROM (SELECT DISTINCT bundesland, wahljahr, wahlbezirk_id, gebietstyp, wahlberechtigte, waehler FROM h WHERE wahlberechtigte IS NOT NULL)
ORDER BY pos LIMIT 30
"""

CONFLICTS_SQL = """
SELECT bundesland, wahljahr, wahlbezirk_id, count(DISTINCT gebietstyp) AS anzahl_typen, count(*) AS rows
FROM h GROUP BY ALL HAVING count(DISTINCT gebietstyp) > 1
"""

BALANCE_SQL = """
SELECT bundesland, wahljahr, waehler - (gueltige_erststimmen + ungueltige_erststimmen) AS check_erst,
       waehler - (gueltige_zweitstimmen + ungueltige_zweitstimmen) AS check_zweit, count(*) AS n_rows
FROM h GROUP BY ALL
"""

STATE_SQL = """
WITH kept AS (
    SELECT * FROM h WHERE bundesland NOT IN (SELECT state FROM a) AND (wahlkreis_id IS NULL OR wahlkreis_id <> '0')
)
SELECT bundesland, wahljahr, sum(wahlberechtigte) AS wahlberechtigte, sum(waehler) AS waehler,
       sum(gueltige_erststimmen) AS gueltige_erststimmen, sum(ungueltige_erststimmen) AS ungueltige_erststimmen,
       sum(gueltige_zweitstimmen) AS gueltige_zweitstimmen, sum(ungueltige_zweitstimmen) AS ungueltige_zweitstimmen,
       CASE WHEN sum(wahlberechtigte) <> 0 THEN round(sum(waehler) / sum(wahlberechtigte) * 100, 2) END AS wahlbeteiligung_pct
FROM kept GROUP BY ALL
UNION ALL
SELECT bundesland, wahljahr, wahlberechtigte, waehler, NULL, NULL, NULL, NULL, wahlbeteiligung_pct FROM c
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    import tempfile

    path = os.path.join(data_dir, request.param)
    files = read_table(spark, path, "turnout_files")
    arch = read_table(spark, path, "precinct_archives")
    out = tempfile.mkdtemp(prefix="turnout-reports-")
    rows = precincts.precinct_rows(precincts.latest_archives(arch))
    h = writers.write_and_read(turnout.harmonized_turnout(files, precincts.precinct_votes_long(arch)), out + "/h")
    c = writers.write_and_read(precincts.city_turnout_summary(rows), out + "/c")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW h AS SELECT * FROM read_parquet('{out}/h/*.parquet')")
    con.execute(f"CREATE VIEW c AS SELECT * FROM read_parquet('{out}/c/*.parquet')")
    con.execute(f"CREATE VIEW a AS SELECT * FROM read_parquet('{os.path.join(path, 'precinct_archives.parquet')}')")
    return h, c, arch, con


def test_coverage(setup):
    h, _, _, con = setup
    compare(turnout.turnout_coverage(h), con, COVERAGE_SQL)


def test_largest(setup):
    h, _, _, con = setup
    compare(turnout.largest_precincts(h), con, LARGEST_SQL)


def test_type_conflicts(setup):
    h, _, _, con = setup
    compare(turnout.precinct_type_conflicts(h), con, CONFLICTS_SQL)


def test_balance(setup):
    h, _, _, con = setup
    compare(turnout.ballot_balance_check(h), con, BALANCE_SQL)


def test_state_summary(setup):
    h, c, arch, con = setup
    compare(turnout.state_turnout_summary(h, c, arch.select("state")), con, STATE_SQL)

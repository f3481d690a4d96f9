"""Turnout feeds: seven landed CSV layouts and the city archives to one precinct table.

Every turnout file is parsed in one pass: lines are numbered, each line is
split, and every canonical column is one ``CASE layout`` expression that reads
the layout's source column by header name (or a constant). Files are then
routed by layout class:

* ``canonical`` and ``canonical_checks`` keep every line (check columns dropped);
* ``letters``, ``totals``, ``district`` and ``quarter`` are reduced to distinct rows;
* ``long`` (one line per party) is reduced to one row per precinct, with the
  valid and invalid counts of each vote type taken as maxima over its lines.

City archives add their distinct area rows. The result is written partitioned
by state and year; checks and summaries read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.functions.columns import percentage
from wahlstrom.operators.quality import balance_check, multi_valued_keys
from wahlstrom.operators.relational import union_by_name
from wahlstrom.operators.reshape import pivot_conditional, repair_column_shift
from wahlstrom.plans import precincts, schemas
from wahlstrom.sinks import writers
from wahlstrom.sources.files import read_table
from wahlstrom.sources.text import at_position, numbered_lines

CANONICAL = schemas.names(schemas.HARMONIZED_TURNOUT)
ID_COLUMNS = CANONICAL[3:10]
COUNT_COLUMNS = CANONICAL[10:]
VOTE_COLUMNS = CANONICAL[12:]

# Canonical column -> source column per layout; a value in CONSTANTS wins.
# The leading year, election type and state are read by position.
LAYOUT_COLUMNS: dict[str, dict[str, str]] = {
    "canonical": {c: c for c in CANONICAL[3:]},
    "canonical_checks": {c: c for c in CANONICAL[3:]},
    "letters": {
        "wahlkreis_id": "wahlkreisnummer",
        "wahlkreis_name": "wahlkreisname",
        "gemeinde_id": "gemeindeschluessel",
        "gemeinde_name": "gemeindename",
        "wahlbezirk_id": "wahlbezirk",
        "wahlbezirk_name": "wahlbezirksname",
        "wahlberechtigte": "a_wahlberechtigte",
        "waehler": "b_waehler",
        "ungueltige_erststimmen": "c_ungueltige_erststimmen",
        "gueltige_erststimmen": "d_gueltige_erststimmen",
        "ungueltige_zweitstimmen": "e_ungueltige_zweitstimmen",
        "gueltige_zweitstimmen": "f_gueltige_zweitstimmen",
    },
    "totals": {
        "wahlkreis_id": "wahlkreisnr",
        "wahlkreis_name": "wahlkreisname",
        "gemeinde_id": "gemeindeschluessel",
        "gemeinde_name": "gemeindename",
        "wahlbezirk_id": "wahlbezirk_nr",
        "wahlbezirk_name": "wahlbezirk_name",
        "gebietstyp": "wahllokalart",
        "wahlberechtigte": "wahlberechtigte_insgesamt",
        "waehler": "waehler_insgesamt",
        "gueltige_erststimmen": "gueltige_erststimmen",
        "ungueltige_erststimmen": "ungueltige_erststimmen",
        "gueltige_zweitstimmen": "gueltige_zweitstimmen",
        "ungueltige_zweitstimmen": "ungueltige_zweitstimmen",
    },
    "district": {
        "wahlkreis_name": "wahlkreis",
        "gemeinde_name": "bezirk",
        "wahlbezirk_id": "wahlbezirk",
        "wahlberechtigte": "wahlberechtigte",
        "waehler": "waehlende",
    },
    "quarter": {
        "wahlkreis_name": "wahlkreis",
        "gemeinde_name": "stadtteil",
        "wahlbezirk_id": "erfassungsgebietsnummer",
        "gebietstyp": "erfassungsgebietsart",
        "wahlberechtigte": "wahlberechtigte_gesamt_a",
        "waehler": "waehler_gesamt_b",
    },
    "long": {
        "wahlkreis_id": "Wahlkreis",
        "wahlkreis_name": "Wahlkreisname",
        "gemeinde_id": "Gemeinde",
        "gemeinde_name": "Gemeindename",
        "wahlbezirk_id": "Wahlbezirk",
        "wahlbezirk_name": "Wahlbezirksname",
        "wahlberechtigte": "Wahlberechtigte",
        "waehler": "Wähler",
    },
}
LAYOUT_CONSTANTS: dict[str, dict[str, str]] = {
    "letters": {"gebietstyp": "Wahlbezirk"},
    "district": {"gebietstyp": "Wahlbezirk"},
    "long": {"gebietstyp": "Wahlbezirk"},
}
# Columns of the long layout: vote type (1 or 2) and the per-precinct valid and invalid counts.
LONG_VOTE_TYPE = "Erst-/Zweitstimme"
LONG_VALID = "Gueltige_Stimmen_Anzahl"
LONG_INVALID = "Ungueltige_Stimmen_Anzahl"

KEEP_ALL_LAYOUTS = ("canonical", "canonical_checks")
DISTINCT_LAYOUTS = ("letters", "totals", "district", "quarter")
PER_PARTY_LAYOUTS = ("long",)

# The state total line of a feed, excluded from state sums.
STATE_TOTAL_ID = "0"


def _layout_maps_sql() -> tuple[str, str]:
    """SQL map literals: layout -> source names, and layout -> constants, per canonical column.

    The source names have three more entries at the end: the vote type,
    valid and invalid columns of the per-party layout (NULL elsewhere).
    """
    targets = CANONICAL[3:]
    names, consts = [], []
    for lay, cols in LAYOUT_COLUMNS.items():
        extra = [LONG_VOTE_TYPE, LONG_VALID, LONG_INVALID] if lay in PER_PARTY_LAYOUTS else [None, None, None]
        listed = [cols.get(c) for c in targets] + extra
        names.append(f"{sql.lit(lay)}, array({', '.join('CAST(' + sql.lit(n) + ' AS STRING)' for n in listed)})")
        fixed = LAYOUT_CONSTANTS.get(lay, {})
        consts.append(f"{sql.lit(lay)}, array({', '.join('CAST(' + sql.lit(fixed.get(c)) + ' AS STRING)' for c in targets)})")
    return f"map({', '.join(names)})", f"map({', '.join(consts)})"


def feed_lines(files: DataFrame) -> DataFrame:
    """Data lines of every turnout file: split values plus the file's resolved column positions.

    Positions are resolved once per file from its header and layout. A file is
    one value of at most 2 GB, so the task that splits it maps its lines too.
    """
    names_map, consts_map = _layout_maps_sql()
    lines = numbered_lines(
        files, "body", ["file_path", "layout"], header_line=1, sep=";", positions_of=f"element_at({names_map}, layout)"
    )
    data = sql.project(
        lines,
        [
            "file_path",
            "layout",
            "line_no",
            "split(line, ';', -1) AS `values`",
            "positions",
            f"element_at({consts_map}, layout) AS constants",
        ],
        where=f"line_no > 1 AND {sql.strip('line')} <> ''",
    )
    return data


def _count_or_text(c: str, i: int, offset: int) -> str:
    raw = at_position("`values`", "positions", i, offset)
    if c in COUNT_COLUMNS:
        return f"coalesce(try_cast(constants[{i}] AS BIGINT), try_cast({sql.strip(sql.blank_to_null(raw))} AS BIGINT))"
    return f"coalesce(constants[{i}], {sql.blank_to_null(raw)})"


def map_feed_lines(
    lines: DataFrame, shift_after_voters: bool = False, extras: tuple[str, ...] = (), with_shifted: bool = False
) -> DataFrame:
    """Canonical columns of every line, plus ``extras`` carried through.

    Each column is read at its resolved position. Blank cells become NULL,
    counts are integers, ids stay strings. With ``shift_after_voters`` the
    four vote counts are read one column to the right; ``with_shifted`` adds
    that reading as ``shifted_<column>`` next to the regular one (see
    ``column_shift_repair``).
    """
    leading = [
        f"try_cast({sql.strip(sql.blank_to_null('try_element_at(`values`, 1)'))} AS INT) AS wahljahr",
        f"{sql.blank_to_null('try_element_at(`values`, 2)')} AS wahltyp",
        f"{sql.blank_to_null('try_element_at(`values`, 3)')} AS bundesland",
    ]
    mapped = []
    for i, c in enumerate(CANONICAL[3:]):
        offset = 1 if (shift_after_voters and c in VOTE_COLUMNS) else 0
        mapped.append(f"{_count_or_text(c, i, offset)} AS {c}")
    if with_shifted:
        mapped += [f"{_count_or_text(c, CANONICAL[3:].index(c), 1)} AS shifted_{c}" for c in VOTE_COLUMNS]
    extra = [sql.ident(e) for e in extras]
    return sql.project(lines, ["file_path", "layout", "line_no", *leading, *mapped, *extra])


def _per_party_precincts(lines: DataFrame) -> DataFrame:
    """One row per precinct of a per-party layout; counts are maxima over its party lines.

    A precinct is known by its file and ids. Names and voter counts repeat on every party line and may
    be blank on some, so they are no part of the key.
    """
    n = len(CANONICAL[3:])
    typed = sql.project(
        lines,
        [
            "*",
            f"{sql.strip(at_position('`values`', 'positions', n))} AS __type",
            f"try_cast({sql.strip(sql.blank_to_null(at_position('`values`', 'positions', n + 1)))} AS BIGINT) AS __valid",
            f"try_cast({sql.strip(sql.blank_to_null(at_position('`values`', 'positions', n + 2)))} AS BIGINT) AS __invalid",
        ],
    )
    keys = ["file_path", "wahljahr", "wahltyp", "bundesland", "wahlkreis_id", "gemeinde_id", "wahlbezirk_id", "gebietstyp"]
    mapped = map_feed_lines(typed, extras=("__type", "__valid", "__invalid"))
    by_type = pivot_conditional(
        mapped,
        keys,
        "__type",
        {
            "gueltige_erststimmen": ("1", "__valid"),
            "ungueltige_erststimmen": ("1", "__invalid"),
            "gueltige_zweitstimmen": ("2", "__valid"),
            "ungueltige_zweitstimmen": ("2", "__invalid"),
        },
        repeated=["wahlkreis_name", "gemeinde_name", "wahlbezirk_name", "wahlberechtigte", "waehler"],
    )
    return by_type.select(*CANONICAL)


def harmonize_feeds(files: DataFrame) -> DataFrame:
    """Every turnout file mapped onto the 16 canonical columns, by layout class."""
    keep_all = map_feed_lines(feed_lines(files.where(F.col("layout").isin(*KEEP_ALL_LAYOUTS)))).select(*CANONICAL)
    distinct = (
        map_feed_lines(feed_lines(files.where(F.col("layout").isin(*DISTINCT_LAYOUTS)))).select(*CANONICAL).distinct()
    )
    per_party = _per_party_precincts(feed_lines(files.where(F.col("layout").isin(*PER_PARTY_LAYOUTS))))
    return union_by_name([keep_all, distinct, per_party])


def archive_areas(long: DataFrame) -> DataFrame:
    """Distinct area rows of the precinct archives in the canonical shape."""
    present = {
        "wahljahr": "wahljahr",
        "wahltyp": "wahltyp",
        "bundesland": "bundesland",
        "gemeinde_name": "stadt",
        "wahlbezirk_id": "gebietsnummer",
        "gebietstyp": "stimmbezirksart",
        "wahlberechtigte": "wahlberechtigte",
        "waehler": "waehler",
    }
    return sql.project(
        long,
        [
            f"CAST({present.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schemas.HARMONIZED_TURNOUT.fields
        ],
        distinct=True,
    )


def harmonized_turnout(files: DataFrame, precinct_long: DataFrame) -> DataFrame:
    """The canonical precinct turnout table from every feed and every city archive."""
    return sql.project(
        union_by_name([harmonize_feeds(files), archive_areas(precinct_long)]), sql.cast_to(schemas.HARMONIZED_TURNOUT)
    )


# --- checks and reports -----------------------------------------------------------


def turnout_coverage(turnout: DataFrame) -> DataFrame:
    """Rows, municipalities and precincts each state and election contributes."""
    return turnout.groupBy("bundesland", "wahljahr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("gemeinde_name").cast("bigint").alias("n_municipalities"),
        F.count_distinct("gemeinde_name", "wahlbezirk_id").cast("bigint").alias("n_precincts"),
    )


def largest_precincts(turnout: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` areas with most eligible voters (a top-k report; totals show up here)."""
    cols = ["bundesland", "wahljahr", "wahlbezirk_id", "gebietstyp", "wahlberechtigte", "waehler"]
    areas = turnout.where(F.col("wahlberechtigte").isNotNull()).select(*cols).distinct()
    order = [
        F.col("wahlberechtigte").desc(),
        *[F.col(c).asc_nulls_first() for c in ("bundesland", "wahljahr", "wahlbezirk_id", "gebietstyp", "waehler")],
    ]
    top = areas.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *cols)


def precinct_type_conflicts(turnout: DataFrame) -> DataFrame:
    """Precinct ids with more than one area type within a state and election."""
    return multi_valued_keys(turnout, ["bundesland", "wahljahr", "wahlbezirk_id"], "gebietstyp", "anzahl_typen", rows="rows")


def ballot_balance_check(turnout: DataFrame) -> DataFrame:
    """Histogram of voters minus valid and invalid votes, per vote type, state and year."""
    return balance_check(
        turnout,
        ["bundesland", "wahljahr"],
        "waehler",
        {
            "check_erst": ["gueltige_erststimmen", "ungueltige_erststimmen"],
            "check_zweit": ["gueltige_zweitstimmen", "ungueltige_zweitstimmen"],
        },
    )


def feed_schema_agreement(files: DataFrame) -> DataFrame:
    """Header of every turnout file against the canonical columns (names compared exactly)."""
    canon = F.array(*[F.lit(c) for c in CANONICAL])
    first_line = F.try_element_at(F.split(F.col("body"), r"\r?\n", 2), F.lit(1))
    header = F.split(first_line, ";", -1)
    return files.select(
        "file_path",
        "layout",
        F.size(header).cast("int").alias("n_columns"),
        F.array_sort(F.filter(canon, lambda c: ~F.array_contains(header, c))).alias("missing_columns"),
        F.array_sort(F.filter(header, lambda h: ~F.array_contains(canon, h))).alias("extra_columns"),
        (header == canon).alias("same_order"),
    )


def _balanced(df_cols: dict[str, Column]) -> Column:
    w, ge, ue, gz, uz = (df_cols[c] for c in ("waehler", *VOTE_COLUMNS))
    return F.coalesce((w - ge - ue == 0) & (w - gz - uz == 0), F.lit(False))


def column_shift_repair(files: DataFrame) -> DataFrame:
    """Turnout lines with values shifted one column right after the voter count, moved back.

    A line is repaired when its vote counts do not balance against the voter
    count as read, but do balance when each vote count is read one column to
    the right. Repaired lines take the shifted reading and ``shift_repaired``
    is true; every other line is returned as read. One row per feed line,
    with its ``file_path`` and ``line_no``; both readings come from one pass.
    """
    both = map_feed_lines(feed_lines(files), with_shifted=True).drop("layout")
    ok_as_read = _balanced({c: F.col(c) for c in ("waehler", *VOTE_COLUMNS)})
    ok_shifted = _balanced({"waehler": F.col("waehler"), **{c: F.col(f"shifted_{c}") for c in VOTE_COLUMNS}})
    return repair_column_shift(both, {c: f"shifted_{c}" for c in VOTE_COLUMNS}, (~ok_as_read) & ok_shifted)


def state_turnout_summary(turnout: DataFrame, city_summary: DataFrame, archive_states: DataFrame) -> DataFrame:
    """Turnout per state and year; archive-fed states are replaced by their city summaries.

    State total lines (constituency id ``0``) are dropped; lines with a NULL
    constituency id stay.
    """
    states = archive_states.select(F.col("state").alias("bundesland")).distinct()
    kept = turnout.join(states, "bundesland", "left_anti").where(
        F.coalesce(F.col("wahlkreis_id") != F.lit(STATE_TOTAL_ID), F.lit(True))
    )
    sums = kept.groupBy("bundesland", "wahljahr").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )
    per_state = sums.withColumn("wahlbeteiligung_pct", percentage("waehler", "wahlberechtigte"))
    cities = city_summary.select(
        "bundesland",
        "wahljahr",
        "wahlberechtigte",
        "waehler",
        *[F.lit(None).cast("bigint").alias(c) for c in VOTE_COLUMNS],
        "wahlbeteiligung_pct",
    )
    return union_by_name([per_state.select(*schemas.names(schemas.STATE_TURNOUT)), cities.select(*schemas.names(schemas.STATE_TURNOUT))])


def municipality_turnout(files: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Turnout per municipality and election, without state totals and the archives' city totals.

    ``archive_rows`` are precinct rows that still carry ``city_key``. A municipality is known by its id, or
    by its name where it has none.
    """
    areas = archive_rows.where(F.coalesce(F.col("gebietsnummer") != F.col("city_key"), F.lit(True)))
    precincts_only = harmonized_turnout(files, areas).where(F.coalesce(F.col("wahlkreis_id") != STATE_TOTAL_ID, F.lit(True)))
    name_key = F.when(F.col("gemeinde_id").isNull(), F.col("gemeinde_name")).alias("name_key")
    sums = precincts_only.groupBy("bundesland", "wahljahr", "gemeinde_id", name_key).agg(
        F.min("gemeinde_name").alias("gemeinde_name"), *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )
    turnout_pct = percentage("waehler", "wahlberechtigte").alias("wahlbeteiligung_pct")
    return sums.select("bundesland", "wahljahr", "gemeinde_id", "gemeinde_name", *COUNT_COLUMNS, turnout_pct)


# --- job --------------------------------------------------------------------


class TurnoutLake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.precinct_silver = f"{self.root}/silver/precinct_votes_long"
        self.harmonized = f"{self.root}/gold/harmonized_turnout"
        self.city_summary = f"{self.root}/gold/city_turnout_summary"
        self.state_summary = f"{self.root}/gold/state_turnout_summary"
        self.balance_report = f"{self.root}/reports/ballot_balance"
        self.header_report = f"{self.root}/reports/turnout_feed_headers"


def refresh_turnout(spark: SparkSession, files: DataFrame, archives: DataFrame, lake: TurnoutLake) -> DataFrame:
    """End-to-end job: precinct silver, harmonized table, city and state summaries, checks."""
    session.prepare(spark)
    rows = precincts.precinct_rows(precincts.latest_archives(archives))
    silver_rows = writers.write_and_read(rows, lake.precinct_silver, by=["bundesland", "wahljahr"])
    long = silver_rows.select(*schemas.names(schemas.PRECINCT_VOTES_LONG))
    turnout = writers.write_and_read(harmonized_turnout(files, long), lake.harmonized, by=["bundesland", "wahljahr"])
    city = writers.write_and_read(precincts.city_turnout_summary(silver_rows), lake.city_summary)
    writers.parquet_overwrite(ballot_balance_check(turnout), lake.balance_report)
    writers.parquet_overwrite(feed_schema_agreement(files), lake.header_report)
    summary = state_turnout_summary(turnout, city, archives.select("state"))
    return writers.write_and_read(summary, lake.state_summary, by=["bundesland"])


# --- runs over a folder of landed tables -------------------------------------


def _inputs(spark: SparkSession, tables_root: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, tables_root, "turnout_files"), read_table(spark, tables_root, "precinct_archives")


def _turnout(spark: SparkSession, tables_root: str) -> DataFrame:
    files, archives = _inputs(spark, tables_root)
    return harmonized_turnout(files, precincts.precinct_votes_long(archives))


def run_harmonized_turnout(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = TurnoutLake(session.run_lake(spark, tables_root, "harmonized_turnout"))
    return writers.write_and_read(_turnout(spark, tables_root), lake.harmonized, by=["bundesland", "wahljahr"])


def run_turnout_coverage(spark: SparkSession, tables_root: str) -> DataFrame:
    return turnout_coverage(_turnout(spark, tables_root))


def run_municipality_turnout(spark: SparkSession, tables_root: str) -> DataFrame:
    files, archives = _inputs(spark, tables_root)
    return municipality_turnout(files, precincts.precinct_rows(precincts.latest_archives(archives)))


def run_largest_precincts(spark: SparkSession, tables_root: str) -> DataFrame:
    return largest_precincts(_turnout(spark, tables_root))


def run_precinct_type_conflicts(spark: SparkSession, tables_root: str) -> DataFrame:
    return precinct_type_conflicts(_turnout(spark, tables_root))


def run_ballot_balance_check(spark: SparkSession, tables_root: str) -> DataFrame:
    return ballot_balance_check(_turnout(spark, tables_root))


def run_turnout_feed_schema_agreement(spark: SparkSession, tables_root: str) -> DataFrame:
    files, _ = _inputs(spark, tables_root)
    return feed_schema_agreement(files)


def run_column_shift_repair(spark: SparkSession, tables_root: str) -> DataFrame:
    files, _ = _inputs(spark, tables_root)
    return column_shift_repair(files)


def run_state_turnout_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """State summary; archives are decoded once into precinct silver, which both branches read."""
    files, archives = _inputs(spark, tables_root)
    lake = TurnoutLake(session.run_lake(spark, tables_root, "state_turnout_summary"))
    rows = writers.write_and_read(
        precincts.precinct_rows(precincts.latest_archives(archives)), lake.precinct_silver + "_rows", by=["bundesland", "wahljahr"]
    )
    long = sql.project(rows, sql.columns_of(schemas.PRECINCT_VOTES_LONG))
    summary = state_turnout_summary(
        harmonized_turnout(files, long), precincts.city_turnout_summary(rows), archives.select("state")
    )
    return writers.write_and_read(summary, lake.state_summary, by=["bundesland"])


def run_turnout_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    files, archives = _inputs(spark, tables_root)
    return refresh_turnout(spark, files, archives, TurnoutLake(session.run_lake(spark, tables_root, "turnout_refresh")))


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

FEED_SCHEMA_AGREEMENT_SQL = (
    r"""
WITH canon AS (SELECT ["""
    + ", ".join(f"'{c}'" for c in CANONICAL)
    + r"""] AS c),
headers AS (SELECT file_path, layout, string_split(regexp_split_to_array(body, '\r?\n')[1], ';') AS h FROM turnout_files)
SELECT file_path, layout, CAST(len(h) AS INTEGER) AS n_columns,
       list_sort(list_filter(c, lambda x: NOT list_contains(h, x))) AS missing_columns,
       list_sort(list_filter(h, lambda x: NOT list_contains(c, x))) AS extra_columns,
       h = c AS same_order
FROM headers, canon
"""
)

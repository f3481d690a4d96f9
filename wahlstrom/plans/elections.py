"""State elections: landed wide sheets to long silver, vote shares and the reports built on them.

Flow: ``constituency_sheets`` (one row per landed CSV, whole file in ``body``)
-> latest sheet per state and year -> numbered lines -> one row per
constituency, party and vote type (``constituency_votes_long``, silver,
partitioned by state and year) -> ``vote_share_table`` -> mean shares, ranks,
top constituencies and the swing between two elections.

Lines are split inside Spark and unpivoted with one generator, so each sheet
is scanned once. Windows are partitioned by state, year and party or by
constituency, never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.functions.columns import classify_change, round_half_away
from wahlstrom.operators import windows
from wahlstrom.operators.relational import dedup_by_key, latest_by_key, top_n_per_group
from wahlstrom.sinks import writers
from wahlstrom.sources.files import read_table
from wahlstrom.sources.text import at_position, numbered_lines

# Column prefixes of a wide sheet and the vote type each one holds.
VOTE_FAMILIES = {"D": "Erststimme", "F": "Zweitstimme"}
# Party codes that name a party; 30-39 are independents or unused.
PARTY_CODE_RANGE = range(1, 30)
# Codes of candidate votes, independents included.
CANDIDATE_CODES = range(1, 40)
# Title lines above the header of a landed sheet.
SHEET_TITLE_LINES = 4
# The view name under which the 2022 party shares are registered.
PARTY_SHARE_VIEW = "vw_party_change_2017_2022"

LONG_PARTITIONS = ["bundesland", "wahljahr"]


def latest_sheets(sheets: DataFrame) -> DataFrame:
    """The sheet with the latest ``landed_at`` per state and year (path breaks ties).

    Chosen from the metadata columns; sheet bodies are not shuffled.
    """
    return latest_by_key(sheets, ["state", "election_year"], ["landed_at", "file_path"], "file_path")


def constituency_votes_long(sheets: DataFrame, party_codes: DataFrame) -> DataFrame:
    """One row per constituency line, party code 1-29 and vote type, from the given sheets.

    Every data line, the state total (number 0) included, gives 58 rows.
    ``stimmen`` is the trimmed cell as an integer; no-value tokens and any
    other non-integer text give NULL, and such rows are kept. Header
    positions are resolved once per sheet; the 58 cells are then read by
    position in one generator. The party lookup is an equi-join on a
    29-row table, which the planner broadcasts by its size statistics.
    """
    keep = ["state", "election_year", "election_type"]
    header_line = SHEET_TITLE_LINES + 1
    cells = [(prefix, label, code) for prefix, label in VOTE_FAMILIES.items() for code in PARTY_CODE_RANGE]
    names = ["Wahl", "Wahlkreisnr.", "Wahlkreisname", *[f"{prefix}{code}" for prefix, _, code in cells]]
    lines = numbered_lines(sheets, "body", keep, header_line=header_line, sep=";", positions_of=names)
    data = sql.project(
        lines,
        [*keep, "positions AS p", "split(line, ';', -1) AS v"],
        where=f"line_no > {header_line} AND {sql.strip('line')} <> ''",
    )
    # Lines are spread by constituency before the 58-fold unpivot, so a very
    # large sheet is parsed by one task but unpivoted and ranked by many; the
    # vote-share window on (state, year, constituency) reuses this partitioning.
    wide = sql.project(
        data,
        [
            *keep,
            f"{at_position('v', 'p', 0)} AS Wahl",
            f"try_cast({sql.strip(at_position('v', 'p', 1))} AS INT) AS wahlkreisnr",
            f"{at_position('v', 'p', 2)} AS Wahlkreisname",
            "v",
            "p",
        ],
    ).repartition("state", "election_year", "wahlkreisnr")
    entries = ", ".join(
        f"named_struct('stimmenart', {sql.lit(label)}, 'code', {code}, 'raw', {at_position('v', 'p', 3 + i)})"
        for i, (_, label, code) in enumerate(cells)
    )
    long = sql.project(wide, [*keep, "Wahl", "wahlkreisnr", "Wahlkreisname", f"inline(array({entries}))"])
    parties = party_codes.selectExpr("CAST(code AS INT) AS code", "party")
    return sql.project(
        long.join(parties, "code", "inner"),
        [
            "CAST(Wahl AS STRING) AS Wahl",
            "wahlkreisnr",
            "CAST(Wahlkreisname AS STRING) AS Wahlkreisname",
            "CAST(party AS STRING) AS wahlvorschlag",
            f"{sql.no_value_to_bigint('raw')} AS stimmen",
            "stimmenart",
            "CAST(election_year AS INT) AS wahljahr",
            "CAST(election_type AS STRING) AS wahltyp",
            "CAST(state AS STRING) AS bundesland",
        ],
    )


def vote_share_table(long: DataFrame) -> DataFrame:
    """Each party's percentage of all list votes of its constituency, state and year.

    Only list votes (``Zweitstimme``) of constituencies other than the state
    total (number 0) with a non-NULL count. The share is NULL when the
    constituency's sum is 0; otherwise shares of a constituency add up to 100.
    """
    rows = long.where(
        (F.col("stimmenart") == "Zweitstimme") & (F.col("wahlkreisnr") != 0) & F.col("stimmen").isNotNull()
    )
    w = Window.partitionBy("bundesland", "wahljahr", "wahlkreisnr")
    total = F.sum("stimmen").over(w)
    return rows.select(
        "bundesland",
        "wahljahr",
        F.col("wahlvorschlag").alias("partei"),
        F.col("wahlkreisnr").alias("wahlkreis_id"),
        F.col("Wahlkreisname").alias("wahlkreis_name"),
        F.when(total != 0, F.col("stimmen") * 100.0 / total).alias("vote_share"),
    )


def mean_shares(shares: DataFrame) -> DataFrame:
    """Unrounded unweighted mean share per state, year and party."""
    return shares.groupBy("bundesland", "wahljahr", "partei").agg(F.avg("vote_share").alias("avg_vote_share"))


def avg_vote_share(shares: DataFrame) -> DataFrame:
    """Mean constituency share per state, year and party, rounded to 2 decimals."""
    return mean_shares(shares).select(
        "bundesland", "wahljahr", "partei", round_half_away("avg_vote_share").alias("avg_vote_share")
    )


def party_share_change(shares: DataFrame, year: int = 2022) -> DataFrame:
    """Mean share in ``year`` against the party's previous election in the same state.

    The previous election is the previous row in year order for that party
    and state; the year filter is applied after the window.
    """
    means = mean_shares(shares)
    with_prev = windows.lag_by_group(means, ["bundesland", "partei"], [F.col("wahljahr")], "avg_vote_share", "previous_vote_share")
    return with_prev.where(F.col("wahljahr") == year).select(
        "bundesland",
        "partei",
        "wahljahr",
        round_half_away("avg_vote_share").alias("avg_vote_share"),
        round_half_away("previous_vote_share").alias("previous_vote_share"),
        round_half_away(F.col("avg_vote_share") - F.col("previous_vote_share")).alias("change_pp"),
    )


def party_rank_change(shares: DataFrame, base: int = 2017, current: int = 2022) -> DataFrame:
    """Rank of each party's mean share in two elections and the places it climbed."""
    means = mean_shares(shares).where(F.col("wahljahr").isin(base, current))
    ranked = windows.rank_by_group(means, ["bundesland", "wahljahr"], [F.col("avg_vote_share").desc()], "rank")
    cur = ranked.where(F.col("wahljahr") == current).select(
        "bundesland", "partei", F.col("avg_vote_share").alias("share_cur"), F.col("rank").alias("rank_cur")
    )
    prev = ranked.where(F.col("wahljahr") == base).select(
        "bundesland", "partei", F.col("avg_vote_share").alias("share_base"), F.col("rank").alias("rank_base")
    )
    return cur.join(prev, ["bundesland", "partei"], "left").select(
        "bundesland",
        "partei",
        round_half_away("share_base").alias(f"vote_share_{base}"),
        round_half_away("share_cur").alias(f"vote_share_{current}"),
        F.col("rank_base").cast("int").alias(f"rank_{base}"),
        F.col("rank_cur").cast("int").alias(f"rank_{current}"),
        (F.col("rank_base") - F.col("rank_cur")).cast("bigint").alias("rank_change"),
    )


def top_constituencies(shares: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` constituencies with the highest share per state, year and party."""
    ranked = top_n_per_group(
        shares.where(F.col("vote_share").isNotNull()),
        ["bundesland", "wahljahr", "partei"],
        [F.col("vote_share").desc(), F.col("wahlkreis_id").asc()],
        n,
        pos="rang",
    )
    return ranked.select(
        "bundesland",
        "wahljahr",
        "partei",
        "wahlkreis_id",
        "wahlkreis_name",
        round_half_away("vote_share").alias("vote_share"),
        F.col("rang").cast("int"),
    )


def constituency_swing(shares: DataFrame, base: int = 2017, current: int = 2022) -> DataFrame:
    """Per party and constituency present in both elections: shares, change and category.

    The category tests the unrounded change; values are rounded afterwards. One
    grouping pairs both elections, so the sheets are parsed once.
    """
    keys = ["bundesland", "partei", "wahlkreis_id"]
    year = F.col("wahljahr")
    paired = (
        shares.where(year.isin(base, current))
        .groupBy(*keys)
        .agg(
            F.max(F.when(year == base, F.struct("vote_share"))).alias("base"),
            F.max(F.when(year == current, F.struct("wahlkreis_name", "vote_share"))).alias("current"),
        )
        .where(F.col("base").isNotNull() & F.col("current").isNotNull())
        .select(*keys, "current.wahlkreis_name", F.col("base.vote_share").alias("share_base"), F.col("current.vote_share").alias("share_cur"))
    )
    change = F.col("share_cur") - F.col("share_base")
    return paired.select(
        *keys,
        "wahlkreis_name",
        round_half_away("share_base").alias(f"vote_share_{base}"),
        round_half_away("share_cur").alias(f"vote_share_{current}"),
        round_half_away(change).alias("change_pp"),
        classify_change(change).alias("change_category"),
    )


def party_share_view(shares: DataFrame, year: int = 2022, view_name: str = PARTY_SHARE_VIEW) -> DataFrame:
    """Register the ``year`` shares as a temporary view and return the view's rows."""
    from wahlstrom.sinks.serving import filtered_view

    return filtered_view(shares, view_name, ["bundesland", "partei", "wahlkreis_id", "vote_share"], F.col("wahljahr") == year)


def candidate_votes(sheets: DataFrame) -> DataFrame:
    """Constituencies of the given sheets with their candidate votes, an array of (votes, code), best first.

    All codes count, those of independents too. Equal votes are in order of code. Codes without a vote
    count are left out, and so are the state total and constituencies without any votes.
    """
    keep, header_line = ["state", "election_year"], SHEET_TITLE_LINES + 1
    names = ["Wahlkreisnr.", "Wahlkreisname", *[f"D{code}" for code in CANDIDATE_CODES]]
    lines = numbered_lines(sheets, "body", keep, header_line=header_line, positions_of=names)
    cells = sql.project(lines, [*keep, "positions AS p", "split(line, ';', -1) AS v"], where=f"line_no > {header_line}")
    votes = ", ".join(
        f"named_struct('votes', {sql.no_value_to_bigint(at_position('v', 'p', 2 + i))}, 'code', {-code})" for i, code in enumerate(CANDIDATE_CODES)
    )
    rows = sql.project(
        cells,
        [
            "CAST(state AS STRING) AS bundesland",
            "CAST(election_year AS INT) AS wahljahr",
            f"try_cast({sql.strip(at_position('v', 'p', 0))} AS INT) AS wahlkreis_id",
            f"{at_position('v', 'p', 1)} AS wahlkreis_name",
            f"sort_array(filter(array({votes}), x -> x.votes IS NOT NULL), false) AS votes",
        ],
    )
    return rows.where((F.col("wahlkreis_id") != 0) & (F.size("votes") > 0))


def constituency_winners(sheets: DataFrame, party_codes: DataFrame) -> DataFrame:
    """Winner, runner-up and margin of every constituency, and whether the seat changed hands.

    The previous winner is that of the state's election before; a constituency that is new since has none.
    """
    constituencies = candidate_votes(sheets).select(
        "bundesland", "wahljahr", "wahlkreis_id", "wahlkreis_name",
        F.try_element_at("votes", F.lit(1)).alias("first"),
        F.try_element_at("votes", F.lit(2)).alias("second"),
        F.expr("aggregate(votes, 0L, (total, x) -> total + x.votes)").alias("total"),
    )
    for place, name in (("first", "winner"), ("second", "runner_up")):
        parties = party_codes.select(F.col("code").cast("int").alias("code"), F.col("party").alias(name))
        constituencies = constituencies.join(parties, -F.col(f"{place}.code") == F.col("code"), "left").drop("code")
        independent = -F.col(f"{place}.code") > max(PARTY_CODE_RANGE)
        constituencies = constituencies.withColumn(name, F.when(independent, "Einzelbewerber").otherwise(F.col(name)))
    elections = sheets.select(F.col("state").alias("bundesland"), F.col("election_year").cast("int").alias("wahljahr")).distinct()
    elections = elections.withColumn("year_before", F.lag("wahljahr").over(Window.partitionBy("bundesland").orderBy("wahljahr")))
    seat = Window.partitionBy("bundesland", "wahlkreis_id").orderBy("wahljahr")
    before = F.when(F.lag("wahljahr").over(seat) == F.col("year_before"), F.lag("winner").over(seat))
    margin = F.col("first.votes") - F.col("second.votes")
    return constituencies.join(elections, ["bundesland", "wahljahr"]).withColumn("previous_winner", before).select(
        "bundesland", "wahljahr", "wahlkreis_id", "wahlkreis_name", "winner", "runner_up",
        margin.alias("margin_votes"),
        F.when(F.col("total") != 0, 100.0 * margin / F.col("total")).alias("margin_pct"),
        "previous_winner",
        (F.col("winner") != F.col("previous_winner")).alias("changed"),
    )


def state_total_mismatches(long: DataFrame) -> DataFrame:
    """Parties whose reported state total (constituency 0) is not the sum over the constituencies."""
    is_total = F.coalesce(F.col("wahlkreisnr") == 0, F.lit(False))
    sums = long.groupBy("bundesland", "wahljahr", "wahlvorschlag", "stimmenart").agg(
        F.max(is_total).alias("has_total"),
        F.max(F.when(is_total, F.col("stimmen"))).alias("reported"),
        F.sum(F.when(~is_total, F.col("stimmen"))).alias("summed"),
        F.count_if(~is_total & F.col("stimmen").isNull()).alias("n_missing"),
    )
    differs = F.col("has_total") & ~F.col("reported").eqNullSafe(F.col("summed"))
    return sums.where(differs).drop("has_total").withColumn("difference", F.col("reported") - F.col("summed"))


# --- incremental refresh ------------------------------------------------------


class ElectionLake:
    """Table locations of the election job under one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.silver = f"{self.root}/silver/constituency_votes_long"
        self.ledger = f"{self.root}/silver/constituency_sheet_ledger"
        self.vote_share = f"{self.root}/gold/vote_share"


def _read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if session.path_exists(spark, path) else None


def refresh_silver(spark: SparkSession, sheets: DataFrame, party_codes: DataFrame, lake: ElectionLake) -> DataFrame:
    """Apply newly landed sheets to silver and return the silver table.

    The latest of the given sheets per state and year replaces that
    partition, unless silver already holds a sheet landed later. A small
    ledger (one row per state and year) records which sheet each partition
    holds, so reruns and out-of-order arrivals leave silver unchanged.
    """
    candidates = latest_sheets(sheets)
    ledger = _read_ledger(spark, lake.ledger)
    if ledger is not None:
        held = ledger.select(
            "state", "election_year", F.col("landed_at").alias("held_at"), F.col("file_path").alias("held_path")
        )
        newer = (F.col("held_at").isNull()) | (F.col("landed_at") > F.col("held_at")) | (
            (F.col("landed_at") == F.col("held_at")) & (F.col("file_path") > F.col("held_path"))
        )
        candidates = candidates.join(held, ["state", "election_year"], "left").where(newer).drop("held_at", "held_path")
    applied = candidates.select("state", "election_year", "landed_at", "file_path").cache()
    if not applied.isEmpty():
        writers.partition_replace(constituency_votes_long(candidates, party_codes), lake.silver, LONG_PARTITIONS)
        merged = applied if ledger is None else dedup_by_key(
            ledger.unionByName(applied),
            ["state", "election_year"],
            [F.col("landed_at").desc(), F.col("file_path").desc()],
        )
        # A reliable checkpoint cuts the lineage to the old ledger, so replacing it never
        # overwrites the path the new rows are read from.
        session.checkpoint_dir(spark)
        merged.checkpoint(eager=True).write.mode("overwrite").parquet(lake.ledger)
    applied.unpersist()
    return read_long_silver(spark, lake)


def read_long_silver(spark: SparkSession, lake: ElectionLake) -> DataFrame:
    """The long silver table with its declared column types and order."""
    from wahlstrom.plans.schemas import CONSTITUENCY_VOTES_LONG

    if not session.path_exists(spark, lake.silver):
        return spark.createDataFrame([], CONSTITUENCY_VOTES_LONG)
    return writers.read_back(spark, lake.silver, CONSTITUENCY_VOTES_LONG)


def refresh_elections(spark: SparkSession, sheets: DataFrame, party_codes: DataFrame, lake: ElectionLake) -> DataFrame:
    """End-to-end job: new sheets to silver, rebuilt vote-share table, swing between 2017 and 2022."""
    session.prepare(spark)
    silver = refresh_silver(spark, sheets, party_codes, lake)
    shares = writers.write_and_read(vote_share_table(silver), lake.vote_share)
    return constituency_swing(shares)


# --- runs over a folder of landed tables -------------------------------------


def _inputs(spark: SparkSession, tables_root: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, tables_root, "constituency_sheets"), read_table(spark, tables_root, "party_codes")


def _shares(spark: SparkSession, tables_root: str) -> DataFrame:
    sheets, codes = _inputs(spark, tables_root)
    return vote_share_table(constituency_votes_long(latest_sheets(sheets), codes))


def run_constituency_votes_long(spark: SparkSession, tables_root: str) -> DataFrame:
    """Latest sheets to long silver, written partitioned by state and year, read back."""
    sheets, codes = _inputs(spark, tables_root)
    lake = ElectionLake(session.run_lake(spark, tables_root, "constituency_votes_long"))
    return refresh_silver(spark, sheets, codes, lake)


def run_vote_share_table(spark: SparkSession, tables_root: str) -> DataFrame:
    return _shares(spark, tables_root)


def run_avg_vote_share(spark: SparkSession, tables_root: str) -> DataFrame:
    return avg_vote_share(_shares(spark, tables_root))


def run_party_share_change(spark: SparkSession, tables_root: str) -> DataFrame:
    return party_share_change(_shares(spark, tables_root))


def run_party_rank_change(spark: SparkSession, tables_root: str) -> DataFrame:
    return party_rank_change(_shares(spark, tables_root))


def run_top_constituencies(spark: SparkSession, tables_root: str) -> DataFrame:
    return top_constituencies(_shares(spark, tables_root))


def run_constituency_swing(spark: SparkSession, tables_root: str) -> DataFrame:
    return constituency_swing(_shares(spark, tables_root))


def run_party_share_view(spark: SparkSession, tables_root: str) -> DataFrame:
    return party_share_view(_shares(spark, tables_root))


def run_constituency_winners(spark: SparkSession, tables_root: str) -> DataFrame:
    sheets, codes = _inputs(spark, tables_root)
    return constituency_winners(latest_sheets(sheets), codes)


def run_state_total_mismatches(spark: SparkSession, tables_root: str) -> DataFrame:
    sheets, codes = _inputs(spark, tables_root)
    return state_total_mismatches(constituency_votes_long(latest_sheets(sheets), codes))


def run_election_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    """Full refresh into a new lake: every landed sheet, applied as one run."""
    sheets, codes = _inputs(spark, tables_root)
    lake = ElectionLake(session.run_lake(spark, tables_root, "election_refresh"))
    return refresh_elections(spark, sheets, codes, lake)


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

# Latest sheet per state and year, its lines, and every data line's cells by header name.
SHEET_CELLS_SQL = r"""
latest AS (
    SELECT * FROM constituency_sheets
    QUALIFY row_number() OVER (PARTITION BY state, election_year ORDER BY landed_at DESC, file_path DESC) = 1
),
sheet_lines AS (
    SELECT state, election_year, election_type, regexp_split_to_array(body, '\r?\n') AS ls FROM latest
),
numbered AS (
    SELECT state, election_year, election_type, string_split(ls[5], ';') AS h, ls,
           unnest(generate_series(6, len(ls))) AS i
    FROM sheet_lines
),
data_lines AS (
    SELECT state, election_year, election_type, h, string_split(ls[i], ';') AS v
    FROM numbered WHERE regexp_replace(ls[i], '^\s+|\s+$', '', 'g') <> ''
),
cells AS (
    SELECT d.state, d.election_year, d.election_type,
           v[list_position(h, 'Wahl')] AS wahl,
           v[list_position(h, 'Wahlkreisnr.')] AS nr_raw,
           v[list_position(h, 'Wahlkreisname')] AS wk_name,
           t.stimmenart, c.code,
           v[list_position(h, t.prefix || CAST(c.code AS VARCHAR))] AS raw
    FROM data_lines d,
         (VALUES ('D', 'Erststimme'), ('F', 'Zweitstimme')) t(prefix, stimmenart),
         range(1, 30) c(code)
),
votes_long AS (
    SELECT CAST(wahl AS VARCHAR) AS "Wahl",
           TRY_CAST(trim(nr_raw) AS INTEGER) AS wahlkreisnr,
           CAST(wk_name AS VARCHAR) AS "Wahlkreisname",
           p.party AS wahlvorschlag,
           CASE WHEN regexp_full_match(trim(raw), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw) AS BIGINT) END AS stimmen,
           stimmenart,
           CAST(election_year AS INTEGER) AS wahljahr,
           election_type AS wahltyp,
           state AS bundesland
    FROM cells JOIN party_codes p ON p.code = cells.code
),
shares AS (
    SELECT bundesland, wahljahr, wahlvorschlag AS partei, wahlkreisnr AS wahlkreis_id, "Wahlkreisname" AS wahlkreis_name,
           CASE WHEN sum(stimmen) OVER w <> 0 THEN stimmen * CAST(100.0 AS DOUBLE) / sum(stimmen) OVER w END AS vote_share
    FROM votes_long
    WHERE stimmenart = 'Zweitstimme' AND wahlkreisnr <> 0 AND stimmen IS NOT NULL
    WINDOW w AS (PARTITION BY bundesland, wahljahr, wahlkreisnr)
),
means AS (
    SELECT bundesland, wahljahr, partei, avg(vote_share) AS avg_vote_share FROM shares GROUP BY ALL
)
"""

CONSTITUENCY_VOTES_LONG_SQL = "WITH " + SHEET_CELLS_SQL + "SELECT * FROM votes_long"

VOTE_SHARE_TABLE_SQL = "WITH " + SHEET_CELLS_SQL + "SELECT * FROM shares"

AVG_VOTE_SHARE_SQL = (
    "WITH " + SHEET_CELLS_SQL + "SELECT bundesland, wahljahr, partei, round(avg_vote_share, 2) AS avg_vote_share FROM means"
)

PARTY_SHARE_CHANGE_SQL = "WITH " + SHEET_CELLS_SQL + """,
with_prev AS (
    SELECT *, lag(avg_vote_share) OVER (PARTITION BY bundesland, partei ORDER BY wahljahr) AS prev FROM means
)
SELECT bundesland, partei, wahljahr, round(avg_vote_share, 2) AS avg_vote_share, round(prev, 2) AS previous_vote_share,
       round(avg_vote_share - prev, 2) AS change_pp
FROM with_prev WHERE wahljahr = 2022
"""

PARTY_RANK_CHANGE_SQL = "WITH " + SHEET_CELLS_SQL + """,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY bundesland, wahljahr ORDER BY avg_vote_share DESC NULLS LAST) AS rnk
    FROM means WHERE wahljahr IN (2017, 2022)
)
SELECT c.bundesland, c.partei, round(b.avg_vote_share, 2) AS vote_share_2017, round(c.avg_vote_share, 2) AS vote_share_2022,
       CAST(b.rnk AS INTEGER) AS rank_2017, CAST(c.rnk AS INTEGER) AS rank_2022, CAST(b.rnk - c.rnk AS BIGINT) AS rank_change
FROM ranked c LEFT JOIN ranked b ON b.bundesland = c.bundesland AND b.partei = c.partei AND b.wahljahr = 2017
WHERE c.wahljahr = 2022
"""

TOP_CONSTITUENCIES_SQL = "WITH " + SHEET_CELLS_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bundesland, wahljahr, partei ORDER BY vote_share DESC, wahlkreis_id ASC) AS rang
    FROM shares WHERE vote_share IS NOT NULL
)
SELECT bundesland, wahljahr, partei, wahlkreis_id, wahlkreis_name, round(vote_share, 2) AS vote_share, CAST(rang AS INTEGER) AS rang
FROM ranked WHERE rang <= 3
"""

CONSTITUENCY_SWING_SQL = "WITH " + SHEET_CELLS_SQL + """,
pairs AS (
    SELECT c.bundesland, c.partei, c.wahlkreis_id, c.wahlkreis_name, b.vote_share AS s17, c.vote_share AS s22,
           c.vote_share - b.vote_share AS d
    FROM shares c JOIN shares b
      ON b.bundesland = c.bundesland AND b.partei = c.partei AND b.wahlkreis_id = c.wahlkreis_id
     AND b.wahljahr = 2017 AND c.wahljahr = 2022
)
SELECT bundesland, partei, wahlkreis_id, wahlkreis_name, round(s17, 2) AS vote_share_2017, round(s22, 2) AS vote_share_2022,
       round(d, 2) AS change_pp,
       CASE WHEN d >= 5 THEN 'Starker Gewinn' WHEN d > 0 THEN 'Leichter Gewinn' WHEN d <= -5 THEN 'Starker Verlust'
            WHEN d < 0 THEN 'Leichter Verlust' ELSE 'Unverändert' END AS change_category
FROM pairs
"""

PARTY_SHARE_VIEW_SQL = (
    "WITH " + SHEET_CELLS_SQL + "SELECT bundesland, partei, wahlkreis_id, vote_share FROM shares WHERE wahljahr = 2022"
)

STATE_TOTAL_MISMATCHES_SQL = "WITH " + SHEET_CELLS_SQL + """,
sums AS (
    SELECT bundesland, wahljahr, wahlvorschlag, stimmenart,
           max(stimmen) FILTER (wahlkreisnr = 0) AS reported,
           CAST(sum(stimmen) FILTER (wahlkreisnr IS DISTINCT FROM 0) AS BIGINT) AS summed,
           count(*) FILTER (wahlkreisnr IS DISTINCT FROM 0 AND stimmen IS NULL) AS n_missing
    FROM votes_long GROUP BY ALL HAVING count(*) FILTER (wahlkreisnr = 0) > 0
)
SELECT *, reported - summed AS difference FROM sums WHERE reported IS DISTINCT FROM summed
"""

CONSTITUENCY_WINNERS_SQL = "WITH " + SHEET_CELLS_SQL + """,
candidate_cells AS (
    SELECT state, election_year, TRY_CAST(trim(v[list_position(h, 'Wahlkreisnr.')]) AS INTEGER) AS nr,
           v[list_position(h, 'Wahlkreisname')] AS name, c.code, trim(v[list_position(h, 'D' || c.code)]) AS raw
    FROM data_lines, range(1, 40) c(code)
),
candidates AS (
    SELECT state, election_year, nr, name, TRY_CAST(raw AS BIGINT) AS votes,
           CASE WHEN c.code >= 30 THEN 'Einzelbewerber' ELSE party END AS party,
           row_number() OVER (PARTITION BY state, election_year, nr ORDER BY TRY_CAST(raw AS BIGINT) DESC, c.code) AS place
    FROM candidate_cells c LEFT JOIN party_codes p ON p.code = c.code
    WHERE regexp_full_match(raw, '[+-]?[0-9]+') AND nr <> 0
),
seats AS (
    SELECT state, election_year, nr, any_value(name) AS name, sum(votes) AS total,
           max(party) FILTER (place = 1) AS winner, max(party) FILTER (place = 2) AS runner_up,
           max(votes) FILTER (place = 1) - max(votes) FILTER (place = 2) AS margin
    FROM candidates GROUP BY ALL
),
elections AS (SELECT state, election_year, lag(election_year) OVER (PARTITION BY state ORDER BY election_year) AS before FROM latest)
SELECT s.state AS bundesland, CAST(s.election_year AS INTEGER) AS wahljahr, s.nr AS wahlkreis_id, s.name AS wahlkreis_name,
       s.winner, s.runner_up, s.margin AS margin_votes, CASE WHEN s.total <> 0 THEN 100.0 * s.margin / s.total END AS margin_pct,
       b.winner AS previous_winner, s.winner <> b.winner AS changed
FROM seats s JOIN elections e USING (state, election_year)
LEFT JOIN seats b ON b.state = s.state AND b.election_year = e.before AND b.nr = s.nr
"""

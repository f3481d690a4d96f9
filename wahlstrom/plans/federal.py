"""Federal election results: silver returns to gold results, the national summary and checks.

The returns mix area levels (national, state, constituency) and group kinds
(parties, candidates, system groups such as eligible voters). Gold keeps
every row and renames columns; the summary selects national rows of the two
vote types without aggregating, so duplicated input rows stay visible and are
reported by ``federal_duplicate_keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.operators.quality import duplicate_keys
from wahlstrom.plans import schemas
from wahlstrom.sinks import writers
from wahlstrom.sources.files import read_table

# Silver column -> gold column; values pass through unchanged.
GOLD_NAMES = {
    "election_year": "wahljahr",
    "wahlart": "wahltyp",
    "wahltag": "wahltag",
    "gebietsart": "gebietstyp",
    "gebietsnummer": "gebiet_id",
    "gebietsname": "gebiet_name",
    "ueg_gebietsart": "uebergeordnetes_gebietstyp",
    "ueg_gebietsnummer": "uebergeordnetes_gebiet_id",
    "gruppenart": "gruppenart",
    "gruppenname": "wahlvorschlag",
    "gewaehlt": "gewaehlt",
    "stimme": "stimmenart",
    "anzahl": "stimmen",
    "vorp_anzahl": "vorperiode_stimmen",
    "prozent": "stimmen_pct",
    "vorp_prozent": "vorperiode_pct",
    "diff_prozent": "veraenderung_pct",
    "diff_prozent_pkt": "veraenderung_prozentpunkte",
}
NATIONAL_LEVEL = "Bund"
VOTE_TYPES = (1, 2)


def federal_results(returns: DataFrame) -> DataFrame:
    """Rename to gold names; area ids become decimal strings. One row per input row."""
    by_gold = {gold: src for src, gold in GOLD_NAMES.items()}
    return sql.project(
        returns,
        [f"CAST({sql.ident(by_gold[f.name])} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.FEDERAL_RESULTS.fields],
    )


def federal_summary(results: DataFrame) -> DataFrame:
    """National rows of vote types 1 and 2, every group kind, no aggregation."""
    return results.where(
        (F.col("gebietstyp") == NATIONAL_LEVEL) & F.col("stimmenart").isin(*VOTE_TYPES)
    ).select(*schemas.names(schemas.FEDERAL_SUMMARY))


def federal_duplicate_keys(results: DataFrame) -> DataFrame:
    """National lists appearing more than once for the same year and vote type."""
    national = results.where(F.col("gebietstyp") == NATIONAL_LEVEL)
    return duplicate_keys(national, ["wahljahr", "stimmenart", "wahlvorschlag"], "n").select(
        "wahljahr", "stimmenart", "wahlvorschlag", F.col("n").cast("bigint")
    )


def federal_row_counts(results: DataFrame) -> DataFrame:
    """Rows per year, area level and vote type, duplicates included."""
    return results.groupBy("wahljahr", "gebietstyp", "stimmenart").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


class FederalLake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.results = f"{self.root}/gold/federal_results"
        self.summary = f"{self.root}/gold/federal_summary"


def publish_federal(spark: SparkSession, returns: DataFrame, lake: FederalLake) -> tuple[DataFrame, DataFrame]:
    """Write gold results (replacing the table) and the summary built from them, both by year."""
    session.prepare(spark)
    results = writers.write_and_read(federal_results(returns), lake.results, by=["wahljahr"])
    summary = writers.write_and_read(federal_summary(results), lake.summary, by=["wahljahr"])
    return results, summary


def _results(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return federal_results(read_table(spark, tables_root, "federal_returns"))


def run_federal_results(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    lake = FederalLake(session.run_lake(spark, tables_root, "federal_results"))
    results = federal_results(read_table(spark, tables_root, "federal_returns"))
    return writers.write_and_read(results, lake.results, by=["wahljahr"])


def run_federal_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = FederalLake(session.run_lake(spark, tables_root, "federal_summary"))
    _, summary = publish_federal(spark, read_table(spark, tables_root, "federal_returns"), lake)
    return summary


def run_federal_duplicate_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    return federal_duplicate_keys(_results(spark, tables_root))


def run_federal_row_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    return federal_row_counts(_results(spark, tables_root))


def federal_state_shares(results: DataFrame) -> DataFrame:
    """List-vote shares per state and election, and their change against the election before.

    A state's first election is compared with the previous share as delivered.
    """
    lists = results.distinct().where(
        (F.col("gebietstyp") == "Land") & (F.col("stimmenart") == 2) & (F.col("gruppenart") != "System-Gruppe") & F.col("stimmen").isNotNull()
    )
    votes = lists.groupBy("wahljahr", "gebiet_id", F.col("wahlvorschlag").alias("partei")).agg(
        F.sum("stimmen").alias("stimmen"), F.max("vorperiode_pct").alias("delivered")
    )
    states = (
        lists.groupBy("wahljahr", "gebiet_id")
        .agg(F.sum("stimmen").alias("total"), F.min("gebiet_name").alias("bundesland"))
        .withColumn("previous_year", F.lag("wahljahr").over(Window.partitionBy("gebiet_id").orderBy("wahljahr")))
    )
    share = (100 * F.col("stimmen") / F.nullif("total", F.lit(0))).alias("vote_share")
    shares = votes.join(states, ["wahljahr", "gebiet_id"]).select("wahljahr", "gebiet_id", "bundesland", "partei", "delivered", "previous_year", share)
    before = shares.select(F.col("wahljahr").alias("previous_year"), "gebiet_id", "partei", F.col("vote_share").alias("earlier"))
    previous = F.when(F.col("previous_year").isNull(), F.col("delivered")).otherwise(F.col("earlier"))
    joined = shares.join(before, ["previous_year", "gebiet_id", "partei"], "left")
    return joined.select(
        "wahljahr",
        "gebiet_id",
        "bundesland",
        "partei",
        F.round("vote_share", 2).alias("vote_share"),
        F.round(previous, 2).alias("previous_vote_share"),
        F.round(F.col("vote_share") - previous, 2).alias("change_pp"),
    )


def run_federal_state_shares(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return federal_state_shares(federal_results(read_table(spark, tables_root, "federal_returns")))


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

FEDERAL_RESULTS_SQL = """
SELECT CAST(election_year AS INTEGER) AS wahljahr, wahlart AS wahltyp, wahltag, gebietsart AS gebietstyp,
       CAST(gebietsnummer AS VARCHAR) AS gebiet_id, gebietsname AS gebiet_name,
       ueg_gebietsart AS uebergeordnetes_gebietstyp, CAST(ueg_gebietsnummer AS VARCHAR) AS uebergeordnetes_gebiet_id,
       gruppenart, gruppenname AS wahlvorschlag, gewaehlt, CAST(stimme AS INTEGER) AS stimmenart,
       CAST(anzahl AS BIGINT) AS stimmen, CAST(vorp_anzahl AS BIGINT) AS vorperiode_stimmen,
       prozent AS stimmen_pct, vorp_prozent AS vorperiode_pct, diff_prozent AS veraenderung_pct,
       diff_prozent_pkt AS veraenderung_prozentpunkte
FROM federal_returns
"""

FEDERAL_SUMMARY_SQL = """
SELECT CAST(election_year AS INTEGER) AS wahljahr, CAST(stimme AS INTEGER) AS stimmenart, gruppenname AS wahlvorschlag,
       CAST(anzahl AS BIGINT) AS stimmen, prozent AS stimmen_pct, CAST(vorp_anzahl AS BIGINT) AS vorperiode_stimmen,
       vorp_prozent AS vorperiode_pct, diff_prozent_pkt AS veraenderung_prozentpunkte
FROM federal_returns WHERE gebietsart = 'Bund' AND stimme IN (1, 2)
"""

FEDERAL_DUPLICATE_KEYS_SQL = """
SELECT CAST(election_year AS INTEGER) AS wahljahr, CAST(stimme AS INTEGER) AS stimmenart, gruppenname AS wahlvorschlag,
       CAST(count(*) AS BIGINT) AS n
FROM federal_returns WHERE gebietsart = 'Bund'
GROUP BY ALL HAVING count(*) > 1
"""

FEDERAL_ROW_COUNTS_SQL = """
SELECT CAST(election_year AS INTEGER) AS wahljahr, gebietsart AS gebietstyp, CAST(stimme AS INTEGER) AS stimmenart,
       CAST(count(*) AS BIGINT) AS n
FROM federal_returns GROUP BY ALL
"""

FEDERAL_STATE_SHARES_SQL = (
    "WITH results AS (" + FEDERAL_RESULTS_SQL + r"""),
lists AS (
    SELECT DISTINCT * FROM results
    WHERE gebietstyp = 'Land' AND stimmenart = 2 AND gruppenart <> 'System-Gruppe' AND stimmen IS NOT NULL
),
shares AS (
    SELECT wahljahr, gebiet_id, wahlvorschlag AS partei, max(vorperiode_pct) AS delivered,
           100.0 * sum(stimmen) / nullif(any_value(total), 0) AS share
    FROM lists JOIN (SELECT wahljahr, gebiet_id, sum(stimmen) AS total FROM lists GROUP BY ALL) USING (wahljahr, gebiet_id)
    GROUP BY wahljahr, gebiet_id, wahlvorschlag
),
paired AS (
    SELECT s.*, (SELECT min(gebiet_name) FROM lists l WHERE l.gebiet_id = s.gebiet_id AND l.wahljahr = s.wahljahr) AS bundesland,
           (SELECT max(wahljahr) FROM shares e WHERE e.gebiet_id = s.gebiet_id AND e.wahljahr < s.wahljahr) AS before
    FROM shares s
),
compared AS (
    SELECT p.*, CASE WHEN p.before IS NULL THEN p.delivered ELSE e.share END AS previous
    FROM paired p LEFT JOIN shares e ON e.gebiet_id = p.gebiet_id AND e.partei = p.partei AND e.wahljahr = p.before
)
SELECT wahljahr, gebiet_id, bundesland, partei, round(share, 2) AS vote_share,
       round(previous, 2) AS previous_vote_share, round(share - previous, 2) AS change_pp
FROM compared"""
)

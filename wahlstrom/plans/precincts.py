"""City precinct archives: ZIP files of precinct results to long silver and city turnout.

Each archive holds one CSV per vote type with repeating column groups
(``ParteiN; Anzahl StimmenN; ProzentzahlN``). Archives are decoded on the
executors (one archive per task), every line carries its member's header,
and fields are read by column name; the repeating groups are unpivoted with
one generator over ``sequence(1, groups)``, so no per-group scan or union is
needed and archives with different party counts share one plan.

Rows: precincts (``STB``) and city totals (``GEM``, number = the city's own
area key), each with a precinct type (``11`` polling station, ``21`` postal,
``00`` both).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.functions.columns import percentage
from wahlstrom.operators.quality import duplicate_keys
from wahlstrom.operators.relational import latest_by_key
from wahlstrom.plans import schemas
from wahlstrom.sinks import writers
from wahlstrom.sources import text
from wahlstrom.sources.archives import RESULT_MEMBERS, zip_extract_lines, zip_faults, zip_list_members
from wahlstrom.sources.files import read_table
from wahlstrom.sources.text import at_position

# Vote type written for each result member.
MEMBER_VOTE_TYPES = {
    "ltw.stimmbezirke.erststimmen.csv": "Erststimme",
    "ltw.stimmbezirke.zweitstimmen.csv": "Zweitstimme",
    "ltw.stimmbezirke.gesamtstimmen.csv": "Gesamtstimme",
}
# Raw id and count columns of a result member and their silver names.
ID_COLUMNS = {
    "Gebietsartschlüssel": "gebietsart_schluessel",
    "Gebietsnummer": "gebietsnummer",
    "Gebietsname": "gebietsname",
    "Stimmbezirksart": "stimmbezirksart",
}
COUNT_COLUMNS = {
    "Wahlberechtigte gesamt": "wahlberechtigte",
    "Wahlberechtigte ohne Wahlschein": "wahlberechtigte_ohne_wahlschein",
    "Wahlberechtigte mit Wahlschein": "wahlberechtigte_mit_wahlschein",
    "Wahlberechtigte nicht im Wählerverzeichnis": "wahlberechtigte_nicht_im_verzeichnis",
    "Wähler gesamt": "waehler",
    "Wähler mit Wahlschein": "waehler_mit_wahlschein",
    "Ungültige Stimmen": "ungueltige_stimmen",
    "Gültige Stimmen": "gueltige_stimmen",
}
# Prefixes of one repeating party group.
GROUP_PREFIXES = ("Partei", "Anzahl Stimmen", "Prozentzahl")
# Votes drop dots, commas and blanks (``1,5`` reads as 15); other counts keep the comma.
VOTE_SEPARATORS = r"[.,\s]"
COUNT_SEPARATORS = r"[.\s]"
# Precinct types used by the city summary.
POLLING_STATION, POSTAL = "11", "21"

ARCHIVE_META = ["file_path", "city", "city_key", "state", "election_year", "election_type"]


def latest_archives(archives: DataFrame) -> DataFrame:
    """The latest landed archive per city and election year (chosen from metadata; contents stay put)."""
    return latest_by_key(archives, ["state", "city", "election_year"], ["landed_at", "file_path"], "file_path")


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive with its uncompressed size."""
    return zip_list_members(archives, keep=["file_path"])


def archive_lines(archives: DataFrame) -> DataFrame:
    """Numbered lines of the result members of every archive."""
    return zip_extract_lines(archives, RESULT_MEMBERS, keep=["file_path"])


def precinct_rows(archives: DataFrame) -> DataFrame:
    """Long precinct rows of the given archives, with ``city_key`` and ``file_path`` kept.

    One row per area line, party group and vote-type member; groups whose
    party label is NULL or blank are dropped. Families of unequal length fail
    the job instead of being paired wrongly. Header positions come with each
    line from the decoder; the groups are unpivoted with ``posexplode`` over
    the party positions and read with plain lookups, so the parse stays in
    generated code.
    """
    fixed = [*ID_COLUMNS, *COUNT_COLUMNS]
    # An archive is one value of at most 2 GB, so the task that decodes it parses its lines as well.
    lines = zip_extract_lines(
        archives, RESULT_MEMBERS, keep=ARCHIVE_META, positions_of=fixed, families=GROUP_PREFIXES, sep=";"
    )
    data = sql.project(
        lines,
        [
            *ARCHIVE_META,
            "member",
            "split(value, ';', -1) AS v",
            "positions AS p",
            "CASE WHEN families_uneven THEN raise_error('precinct archive header has uneven party column groups')"
            " ELSE family_positions END AS f",
        ],
        where=f"line_no > 1 AND {sql.strip('value')} <> ''",
    )
    vote_type = "element_at(map(" + ", ".join(f"{sql.lit(k)}, {sql.lit(v)}" for k, v in MEMBER_VOTE_TYPES.items()) + "), member)"
    names = [*ID_COLUMNS.values(), *COUNT_COLUMNS.values()]
    per_group = sql.project(
        data,
        [
            *ARCHIVE_META,
            *[f"{at_position('v', 'p', i)} AS {name}" for i, name in enumerate(names)],
            f"{vote_type} AS stimmenart",
            "v",
            "f",
            "posexplode(f[0]) AS (g, party_pos)",
        ],
    )
    exploded = sql.project(
        per_group,
        [
            *ARCHIVE_META,
            *names,
            "stimmenart",
            "CASE WHEN party_pos > 0 THEN try_element_at(v, party_pos) END AS partei_raw",
            "CASE WHEN f[1][g] > 0 THEN try_element_at(v, f[1][g]) END AS stimmen_raw",
            "CASE WHEN f[2][g] > 0 THEN try_element_at(v, f[2][g]) END AS prozent_raw",
        ],
    )
    return sql.project(
        exploded,
        [
            *[f"CAST({name} AS STRING) AS {name}" for name in ID_COLUMNS.values()],
            *[f"{sql.grouped_integer(name, COUNT_SEPARATORS)} AS {name}" for name in COUNT_COLUMNS.values()],
            "stimmenart",
            "partei_raw AS partei",
            f"{sql.grouped_integer('stimmen_raw', VOTE_SEPARATORS)} AS stimmen",
            f"{sql.decimal_percent('prozent_raw')} AS prozent",
            "CAST(election_year AS INT) AS wahljahr",
            "election_type AS wahltyp",
            "state AS bundesland",
            "city AS stadt",
            "city_key",
            "file_path",
        ],
        where=f"partei_raw IS NOT NULL AND {sql.strip('partei_raw')} <> ''",
    )


def precinct_votes_long(archives: DataFrame, latest_only: bool = True) -> DataFrame:
    """Long precinct silver: one row per area, precinct type, vote type and party.

    With ``latest_only`` only the latest archive per city and year counts.
    """
    source = latest_archives(archives) if latest_only else archives
    return sql.project(precinct_rows(source), sql.columns_of(schemas.PRECINCT_VOTES_LONG))


def precinct_duplicate_keys(archives: DataFrame) -> DataFrame:
    """Business keys occurring more than once when every landed archive is read."""
    keys = ["wahljahr", "bundesland", "stadt", "gebietsnummer", "stimmbezirksart", "stimmenart", "partei"]
    return duplicate_keys(precinct_votes_long(archives, latest_only=False), keys, "n").select(
        *keys, F.col("n").cast("bigint")
    )


def precinct_area_profile(long: DataFrame) -> DataFrame:
    """Areas, eligible voters and voters per city, area kind and precinct type, each area once."""
    areas = long.select(
        "wahljahr", "stadt", "gebietsart_schluessel", "gebietsnummer", "stimmbezirksart", "wahlberechtigte", "waehler"
    ).distinct()
    return areas.groupBy("wahljahr", "stadt", "gebietsart_schluessel", "stimmbezirksart").agg(
        F.count_distinct("gebietsnummer").cast("bigint").alias("gebiete"),
        F.sum("wahlberechtigte").cast("bigint").alias("wahlberechtigte"),
        F.sum("waehler").cast("bigint").alias("waehler"),
    )


def city_turnout_summary(rows: DataFrame) -> DataFrame:
    """City turnout from the city total rows: polling-station eligible voters, all voters.

    ``rows`` are precinct rows that still carry ``city_key``.
    """
    totals = rows.where(F.col("gebietsnummer") == F.col("city_key"))
    agg = totals.groupBy("bundesland", "stadt", "wahljahr").agg(
        F.max(F.when(F.col("stimmbezirksart") == POLLING_STATION, F.col("wahlberechtigte"))).alias("wahlberechtigte"),
        F.max(F.when(F.col("stimmbezirksart") == POLLING_STATION, F.col("waehler"))).alias("w11"),
        F.max(F.when(F.col("stimmbezirksart") == POSTAL, F.col("waehler"))).alias("w21"),
    )
    return agg.select(
        "bundesland",
        "stadt",
        "wahljahr",
        F.col("wahlberechtigte").cast("bigint"),
        (F.col("w11") + F.col("w21")).cast("bigint").alias("waehler"),
        percentage(F.col("w11") + F.col("w21"), "wahlberechtigte").alias("wahlbeteiligung_pct"),
    )


def party_votes(rows: DataFrame) -> DataFrame:
    """Votes of every party per archive and vote type: summed over precincts, and as the city reported them.

    ``rows`` are precinct rows that still carry ``file_path``.
    """
    precinct, total = F.col("gebietsart_schluessel") == "STB", (F.col("gebietsart_schluessel") == "GEM") & (F.col("stimmbezirksart") == "00")
    return rows.groupBy("file_path", "stimmenart", "partei").agg(
        F.sum(F.when(precinct, F.col("stimmen"))).alias("stimmen"), F.sum(F.when(total, F.col("stimmen"))).alias("gemeldete_stimmen")
    )


def city_results(votes: DataFrame) -> DataFrame:
    """Party votes of a city and election with each party's share of its vote type."""
    whole = F.sum("stimmen").over(Window.partitionBy("stadt", "wahljahr", "stimmenart"))
    share = F.when(whole != 0, 100.0 * F.col("stimmen") / whole).alias("anteil_pct")
    return votes.select("stadt", "wahljahr", "stimmenart", "partei", "stimmen", "gemeldete_stimmen", share)


# --- runs over a folder of landed tables -------------------------------------


class PrecinctLake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/bronze/precinct_lines"
        self.silver = f"{self.root}/silver/precinct_votes_long"
        self.city_summary = f"{self.root}/gold/city_turnout_summary"


def _archives(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_root, "precinct_archives")


def run_archive_members(spark: SparkSession, tables_root: str) -> DataFrame:
    return archive_members(_archives(spark, tables_root))


def run_unreadable_archives(spark: SparkSession, tables_root: str) -> DataFrame:
    """Landed archives and result members that the precinct jobs have to leave out, with the reason."""
    return zip_faults(_archives(spark, tables_root))


def run_archive_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    """Land the result lines as text (one folder per member and archive) and return them as they can be read there."""
    lake = PrecinctLake(session.run_lake(spark, tables_root, "archive_lines"))
    writers.text_lines_write(archive_lines(_archives(spark, tables_root)), lake.lines, ["member", "file_path"], "line_no")
    return text.landed_lines(spark, lake.lines, ["member", "file_path"]).select("file_path", "member", "line_no", "value")


def run_precinct_votes_long(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = PrecinctLake(session.run_lake(spark, tables_root, "precinct_votes_long"))
    long = precinct_votes_long(_archives(spark, tables_root))
    return writers.write_and_read(long, lake.silver, by=["bundesland", "wahljahr"])


def run_precinct_duplicate_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    return precinct_duplicate_keys(_archives(spark, tables_root))


def run_precinct_area_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return precinct_area_profile(precinct_votes_long(_archives(spark, tables_root)))


def run_city_turnout_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = PrecinctLake(session.run_lake(spark, tables_root, "city_turnout_summary"))
    summary = city_turnout_summary(precinct_rows(latest_archives(_archives(spark, tables_root))))
    return writers.write_and_read(summary, lake.city_summary)

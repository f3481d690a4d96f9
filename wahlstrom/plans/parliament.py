"""Parliamentary activity: landed JSON documents to silver, deduplicated gold and reports.

``activity_files`` holds one row per landed document file with its load
folder (year, month) and the ``documents`` array. Silver flattens each array
element into an activity row, plus two child tables (subject descriptors and
linked procedures), all partitioned by load month. Gold keeps one current
version per activity id, dated by the activity's own date. Child tables are
cleaned by dropping a known bad load, inheriting the parent's date and
removing exact duplicates.

Activity ids recur across load months (reloads and edits). Deduplication
shuffles by id only; the person skew in the data does not touch any key used
here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.operators.quality import duplicate_keys, orphan_count, version_conflicts
from wahlstrom.operators.relational import dedup_by_key, exclude_rows, inherit_parent_columns, union_by_name
from wahlstrom.plans import schemas
from wahlstrom.plans.federal import federal_results
from wahlstrom.sinks import writers
from wahlstrom.sources.files import read_table

# A load folder known to be broken: its reloaded documents repeat their descriptors.
BAD_LOADS = ({"year": 2019, "month": 5},)
LOAD_PARTITIONS = ["year", "month"]


def _documents(files: DataFrame) -> DataFrame:
    """One row per document element with its file's load year and month."""
    return sql.project(
        files, ["CAST(load_year AS INT) AS year", "CAST(load_month AS INT) AS month", "explode(documents) AS d"]
    )


def activities_silver(files: DataFrame) -> DataFrame:
    """Flattened activities, dates parsed; NULL or empty document arrays give no rows."""
    iso_date = "CASE WHEN {0} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({0}, 'yyyy-MM-dd') END"
    return sql.project(
        _documents(files),
        [
            "d.id AS id",
            "d.person_id AS person_id",
            "CAST(d.wahlperiode AS BIGINT) AS wahlperiode",
            iso_date.format("d.datum") + " AS datum",
            "try_to_timestamp(d.aktualisiert) AS aktualisiert",
            "d.aktivitaetsart AS aktivitaetsart",
            "d.dokumentart AS dokumentart",
            "d.titel AS titel",
            "d.fundstelle.id AS fundstelle_id",
            "d.fundstelle.dokumentnummer AS dokumentnummer",
            "d.fundstelle.drucksachetyp AS drucksachetyp",
            "d.fundstelle.herausgeber AS herausgeber",
            iso_date.format("d.fundstelle.datum") + " AS fundstelle_datum",
            iso_date.format("d.fundstelle.verteildatum") + " AS verteildatum",
            "d.fundstelle.pdf_url AS pdf_url",
            "d.fundstelle.frage_nummer AS frage_nummer",
            "d.fundstelle.urheber AS urheber",
            "year",
            "month",
        ],
    )


def _children(files: DataFrame, array_field: str, fields: dict[str, str]) -> DataFrame:
    docs = sql.project(_documents(files), ["d.id AS activity_id", f"explode(d.{array_field}) AS c", "year", "month"])
    return sql.project(docs, ["activity_id", *[f"c.{src} AS {dst}" for dst, src in fields.items()], "year", "month"])


def activity_descriptors(files: DataFrame) -> DataFrame:
    """One row per subject descriptor entry of every document; repeats stay."""
    return _children(files, "deskriptor", {"descriptor_name": "name", "descriptor_type": "typ"})


def activity_procedures(files: DataFrame) -> DataFrame:
    """One row per linked procedure entry of every document; repeats stay."""
    return _children(
        files,
        "vorgangsbezug",
        {
            "procedure_id": "id",
            "procedure_title": "titel",
            "procedure_position": "vorgangsposition",
            "procedure_type": "vorgangstyp",
        },
    )


def _version_order() -> list[Column]:
    """Latest edit first, then the latest load; the rest only fixes a total order."""
    tail = [F.col(c).asc_nulls_first() for c in ("titel", "person_id", "aktivitaetsart", "dokumentart", "datum")]
    return [
        F.col("aktualisiert").desc_nulls_last(),
        F.col("year").desc(),
        F.col("month").desc(),
        *tail,
    ]


def activities_gold(silver: DataFrame) -> DataFrame:
    """One current row per activity id, dated by its own ``datum``."""
    current = dedup_by_key(silver.where(F.col("id").isNotNull()), ["id"], _version_order())
    return current.select(
        F.col("id").alias("activity_id"),
        *[c for c in schemas.names(schemas.ACTIVITIES_SILVER) if c not in ("id", "year", "month")],
        F.year("datum").alias("year"),
        F.month("datum").alias("month"),
    )


def activity_children_gold(child: DataFrame, gold: DataFrame, bad_loads=BAD_LOADS) -> DataFrame:
    """Drop bad loads, take the parent's year and month (NULL for orphans), remove exact duplicates."""
    kept = exclude_rows(child, list(bad_loads))
    dated = inherit_parent_columns(kept, gold.select("activity_id", "year", "month"), "activity_id", ["year", "month"])
    return dated.distinct()


def activity_summary(gold: DataFrame) -> DataFrame:
    """Distinct activities per activity month, activity type and document type.

    Gold is unique on ``activity_id``, so counting non-NULL ids equals the
    distinct count without a second shuffle.
    """
    return gold.groupBy("year", "month", "aktivitaetsart", "dokumentart").agg(
        F.count("activity_id").cast("bigint").alias("anzahl_aktivitaeten")
    )


def activity_version_conflicts(silver: DataFrame) -> DataFrame:
    """Ids loaded more than once: rows, distinct content versions (load month ignored), load months."""
    return version_conflicts(silver, key="id", ignore=["month"], month_col="month").select(
        "id", "rows", "different_versions", F.col("months").cast("array<int>")
    )


def activity_orphan_children(descriptors_gold: DataFrame, procedures_gold: DataFrame) -> DataFrame:
    """Rows and undated rows of each cleaned child table."""
    return union_by_name(
        [
            orphan_count(descriptors_gold, ["year", "month"], "descriptors"),
            orphan_count(procedures_gold, ["year", "month"], "procedures"),
        ]
    )


def procedure_duplicate_keys(procedures: DataFrame) -> DataFrame:
    """(activity, procedure) pairs occurring more than once before cleaning."""
    return duplicate_keys(procedures, ["activity_id", "procedure_id"], "n").select(
        "activity_id", "procedure_id", F.col("n").cast("bigint")
    )


def activity_versions(silver: DataFrame, activity_id: str | Column) -> DataFrame:
    """Every silver row of one activity id (exact comparison), repeats included."""
    target = activity_id if isinstance(activity_id, Column) else F.lit(activity_id)
    return silver.where(F.col("id") == target)


def most_loaded_activity(silver: DataFrame) -> DataFrame:
    """The id with the most silver rows (smallest id on ties), as a one-row DataFrame."""
    counts = silver.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("id", F.struct(-F.col("n"), F.col("id"))).alias("pick"))


def activity_edits(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Activities whose content differs between loads: which fields changed, and a fingerprint of the current content.

    Repeated ids are found first, so only their rows are grouped by content.
    """
    compared = [c for c in silver.columns if c not in ("id", "year", "month")]
    repeated = silver.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").select("id")
    versions = silver.join(repeated, "id", "left_semi").select("id", *compared).distinct()
    differs = [F.when(F.count_distinct(F.struct(c)) > 1, F.lit(c)) for c in sorted(compared)]
    edits = versions.groupBy("id").agg(
        F.count("*").alias("n_versions"),
        F.array_compact(F.array(*differs)).alias("changed_columns"),
        F.min("aktualisiert").alias("first_updated"),
        F.max("aktualisiert").alias("last_updated"),
    )
    content = F.to_json(F.struct(*sorted(compared)), {"ignoreNullFields": "false"})
    current = gold.select(F.col("activity_id"), F.sha2(content, 256).alias("fingerprint"))
    return edits.where("n_versions > 1").join(current, F.col("id") == F.col("activity_id")).select(
        "activity_id", "n_versions", "changed_columns", "first_updated", "last_updated", "fingerprint"
    )


def descriptor_trends(descriptors: DataFrame, gold: DataFrame) -> DataFrame:
    """Share of each year's activities that deal with a subject, and its change against the year before."""
    named = descriptors.where(F.col("year").isNotNull() & F.col("descriptor_name").isNotNull())
    counts = named.groupBy("year", "descriptor_name").agg(F.count_distinct("activity_id").alias("n_activities"))
    totals = gold.where(F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("total"))
    shares = counts.join(totals, "year").withColumn("share", 100 * F.col("n_activities") / F.col("total"))
    before = shares.select((F.col("year") + 1).alias("year"), "descriptor_name", F.col("share").alias("earlier"))
    active = totals.select((F.col("year") + 1).alias("year"), F.lit(True).alias("active"))
    previous = F.when(F.col("active"), F.coalesce("earlier", F.lit(0.0)))
    return shares.join(before, ["year", "descriptor_name"], "left").join(active, "year", "left").select(
        "year",
        "descriptor_name",
        "n_activities",
        F.round("share", 2).alias("share_pct"),
        F.round(previous, 2).alias("previous_share_pct"),
        F.round(F.col("share") - previous, 2).alias("change_pp"),
    )


def procedure_timeline(procedures: DataFrame, gold: DataFrame) -> DataFrame:
    """Duration, stages, activities and people of each parliamentary procedure."""
    named = procedures.where(F.col("procedure_id").isNotNull() & F.col("activity_id").isNotNull())
    stages = named.groupBy("procedure_id").agg(F.sort_array(F.collect_set("procedure_position")).alias("stages"))
    linked = named.select("procedure_id", "activity_id").distinct().join(gold.select("activity_id", "person_id", "datum"), "activity_id")
    spans = linked.groupBy("procedure_id").agg(
        F.count("*").alias("n_activities"),
        F.count_distinct("person_id").alias("n_persons"),
        F.min("datum").alias("first_date"),
        F.max("datum").alias("last_date"),
    )
    return spans.join(stages, "procedure_id").select(
        "procedure_id", "n_activities", "n_persons", "first_date", "last_date", F.datediff("last_date", "first_date").alias("duration_days"), "stages"
    )


def party_activity_vs_votes(gold: DataFrame, results: DataFrame) -> DataFrame:
    """Each party's national vote share beside its share of parliamentary activity in the term that followed.

    Activities name parties by their parliamentary group. Elections and parties are few, so they are
    the side that Spark sends to the activities.
    """
    lists = results.where((F.col("gebietstyp") == "Bund") & (F.col("stimmenart") == 2) & (F.col("gruppenart") == "Partei"))
    parties = lists.groupBy("wahljahr", F.col("wahlvorschlag").alias("partei")).agg(F.max("stimmen_pct").alias("vote_share"))
    elections = results.groupBy("wahljahr").agg(F.min("wahltag").alias("begins"))
    terms = elections.withColumn("ends", F.lead("begins").over(Window.orderBy("wahljahr")))
    groups = parties.join(terms, "wahljahr").withColumn("group_name", F.concat(F.lit("Fraktion "), "partei"))
    named = gold.where(F.col("datum").isNotNull()).select("activity_id", "datum", F.explode(F.array_distinct("urheber")).alias("group_name"))
    in_term = (F.col("datum") >= F.col("begins")) & (F.col("ends").isNull() | (F.col("datum") < F.col("ends")))
    active = named.join(groups, "group_name").where(in_term).select("wahljahr", "partei", "activity_id")
    totals = active.groupBy("wahljahr").agg(F.count_distinct("activity_id").alias("total"))
    counts = active.groupBy("wahljahr", "partei").agg(F.count("*").alias("n"))
    return parties.join(counts, ["wahljahr", "partei"], "left").join(totals, "wahljahr", "left").select(
        "wahljahr",
        "partei",
        "vote_share",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("activity_count"),
        (100 * F.coalesce("n", F.lit(0)) / F.col("total")).alias("activity_share"),
    )


# --- job --------------------------------------------------------------------


class ParliamentLake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.silver = f"{self.root}/silver/activities"
        self.descriptors = f"{self.root}/silver/activity_descriptors"
        self.procedures = f"{self.root}/silver/activity_procedures"
        self.gold = f"{self.root}/gold/activities"
        self.descriptors_gold = f"{self.root}/gold/activity_descriptors"
        self.procedures_gold = f"{self.root}/gold/activity_procedures"
        self.summary = f"{self.root}/gold/activity_summary"
        self.conflicts = f"{self.root}/reports/activity_version_conflicts"
        self.orphans = f"{self.root}/reports/activity_orphan_children"


def refresh_gold(silver: DataFrame, descriptors: DataFrame, procedures: DataFrame, lake: ParliamentLake) -> DataFrame:
    """Rebuild gold, cleaned children, summary and reports from silver; return the summary."""
    gold = writers.write_and_read(activities_gold(silver), lake.gold, by=["year", "month"])
    d_gold = writers.write_and_read(activity_children_gold(descriptors, gold), lake.descriptors_gold, by=["year", "month"])
    p_gold = writers.write_and_read(activity_children_gold(procedures, gold), lake.procedures_gold, by=["year", "month"])
    writers.parquet_overwrite(activity_version_conflicts(silver), lake.conflicts)
    writers.parquet_overwrite(activity_orphan_children(d_gold, p_gold), lake.orphans)
    return writers.write_and_read(activity_summary(gold), lake.summary, by=["year", "month"])


# --- runs over a folder of landed tables -------------------------------------


def _files(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_root, "activity_files")


def _silver(spark: SparkSession, tables_root: str) -> DataFrame:
    return activities_silver(_files(spark, tables_root))


def _gold(spark: SparkSession, tables_root: str) -> DataFrame:
    return activities_gold(_silver(spark, tables_root))


def run_activities_silver(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activities_silver"))
    writers.partition_replace(activities_silver(files), lake.silver, LOAD_PARTITIONS)
    return writers.read_back(spark, lake.silver, schemas.ACTIVITIES_SILVER)


def run_activity_descriptors(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activity_descriptors"))
    writers.partition_replace(activity_descriptors(files), lake.descriptors, LOAD_PARTITIONS)
    return writers.read_back(spark, lake.descriptors, schemas.ACTIVITY_DESCRIPTORS)


def run_activity_procedures(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activity_procedures"))
    writers.partition_replace(activity_procedures(files), lake.procedures, LOAD_PARTITIONS)
    return writers.read_back(spark, lake.procedures, schemas.ACTIVITY_PROCEDURES)


def run_activities_gold(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activities_gold"))
    return writers.write_and_read(_gold(spark, tables_root), lake.gold, by=["year", "month"])


def run_activity_descriptors_gold(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activity_descriptors_gold"))
    out = activity_children_gold(activity_descriptors(files), activities_gold(activities_silver(files)))
    return writers.write_and_read(out, lake.descriptors_gold, by=["year", "month"])


def run_activity_procedures_gold(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activity_procedures_gold"))
    out = activity_children_gold(activity_procedures(files), activities_gold(activities_silver(files)))
    return writers.write_and_read(out, lake.procedures_gold, by=["year", "month"])


def run_activity_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = ParliamentLake(session.run_lake(spark, tables_root, "activity_summary"))
    return writers.write_and_read(activity_summary(_gold(spark, tables_root)), lake.summary, by=["year", "month"])


def run_activity_version_conflicts(spark: SparkSession, tables_root: str) -> DataFrame:
    return activity_version_conflicts(_silver(spark, tables_root))


def run_activity_orphan_children(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    gold = activities_gold(activities_silver(files))
    return activity_orphan_children(
        activity_children_gold(activity_descriptors(files), gold),
        activity_children_gold(activity_procedures(files), gold),
    )


def run_procedure_duplicate_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    return procedure_duplicate_keys(activity_procedures(_files(spark, tables_root)))


def run_activity_versions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Spot check of the most often loaded activity id."""
    silver = _silver(spark, tables_root)
    pick = most_loaded_activity(silver)
    return silver.join(F.broadcast(pick), F.col("id") == F.col("pick"), "left_semi").orderBy("year", "month")


def run_activity_edits(spark: SparkSession, tables_root: str) -> DataFrame:
    silver = _silver(spark, tables_root)
    return activity_edits(silver, activities_gold(silver))


def run_descriptor_trends(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    gold = activities_gold(activities_silver(files))
    return descriptor_trends(activity_children_gold(activity_descriptors(files), gold), gold)


def run_procedure_timeline(spark: SparkSession, tables_root: str) -> DataFrame:
    files = _files(spark, tables_root)
    gold = activities_gold(activities_silver(files))
    return procedure_timeline(activity_children_gold(activity_procedures(files), gold), gold)


def run_party_activity_vs_votes(spark: SparkSession, tables_root: str) -> DataFrame:
    results = federal_results(read_table(session.prepare(spark), tables_root, "federal_returns"))
    return party_activity_vs_votes(_gold(spark, tables_root), results)


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

_ISO_DATE = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({0} AS DATE) END"

ACTIVITY_DOCS_SQL = r"""
docs AS (
    SELECT CAST(load_year AS INTEGER) AS year, CAST(load_month AS INTEGER) AS month, unnest(documents) AS d FROM activity_files
),
silver AS (
    SELECT d.id AS id, d.person_id AS person_id, CAST(d.wahlperiode AS BIGINT) AS wahlperiode,
           """ + _ISO_DATE.format("d.datum") + r""" AS datum,
           TRY_CAST(d.aktualisiert AS TIMESTAMPTZ) AS aktualisiert,
           d.aktivitaetsart AS aktivitaetsart, d.dokumentart AS dokumentart, d.titel AS titel,
           d.fundstelle.id AS fundstelle_id, d.fundstelle.dokumentnummer AS dokumentnummer,
           d.fundstelle.drucksachetyp AS drucksachetyp, d.fundstelle.herausgeber AS herausgeber,
           """ + _ISO_DATE.format("d.fundstelle.datum") + r""" AS fundstelle_datum,
           """ + _ISO_DATE.format("d.fundstelle.verteildatum") + r""" AS verteildatum,
           d.fundstelle.pdf_url AS pdf_url, d.fundstelle.frage_nummer AS frage_nummer, d.fundstelle.urheber AS urheber,
           year, month
    FROM docs
),
descriptors AS (
    SELECT d.id AS activity_id, c.name AS descriptor_name, c.typ AS descriptor_type, year, month
    FROM (SELECT d, year, month, unnest(d.deskriptor) AS c FROM docs)
),
procedures AS (
    SELECT d.id AS activity_id, c.id AS procedure_id, c.titel AS procedure_title, c.vorgangsposition AS procedure_position,
           c.vorgangstyp AS procedure_type, year, month
    FROM (SELECT d, year, month, unnest(d.vorgangsbezug) AS c FROM docs)
),
gold AS (
    SELECT id AS activity_id, person_id, wahlperiode, datum, aktualisiert, aktivitaetsart, dokumentart, titel, fundstelle_id,
           dokumentnummer, drucksachetyp, herausgeber, fundstelle_datum, verteildatum, pdf_url, frage_nummer, urheber,
           CAST(year(datum) AS INTEGER) AS year, CAST(month(datum) AS INTEGER) AS month
    FROM silver WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY aktualisiert DESC NULLS LAST, year DESC, month DESC) = 1
)
"""

ACTIVITIES_SILVER_SQL = "WITH " + ACTIVITY_DOCS_SQL + "SELECT * FROM silver"
ACTIVITY_DESCRIPTORS_SQL = "WITH " + ACTIVITY_DOCS_SQL + "SELECT * FROM descriptors"
ACTIVITY_PROCEDURES_SQL = "WITH " + ACTIVITY_DOCS_SQL + "SELECT * FROM procedures"
ACTIVITIES_GOLD_SQL = "WITH " + ACTIVITY_DOCS_SQL + "SELECT * FROM gold"

_CHILD_GOLD = """
SELECT DISTINCT c.* EXCLUDE (year, month), g.year, g.month
FROM {0} c LEFT JOIN gold g ON g.activity_id = c.activity_id
WHERE NOT (c.year = 2019 AND c.month = 5)
"""

ACTIVITY_DESCRIPTORS_GOLD_SQL = "WITH " + ACTIVITY_DOCS_SQL + _CHILD_GOLD.format("descriptors")
ACTIVITY_PROCEDURES_GOLD_SQL = "WITH " + ACTIVITY_DOCS_SQL + _CHILD_GOLD.format("procedures")

ACTIVITY_SUMMARY_SQL = "WITH " + ACTIVITY_DOCS_SQL + """
SELECT year, month, aktivitaetsart, dokumentart, count(DISTINCT activity_id) AS anzahl_aktivitaeten
FROM gold GROUP BY year, month, aktivitaetsart, dokumentart
"""

ACTIVITY_VERSION_CONFLICTS_SQL = "WITH " + ACTIVITY_DOCS_SQL + """
SELECT id, count(*) AS rows,
       count(DISTINCT struct_pack(id, person_id, wahlperiode, datum, aktualisiert, aktivitaetsart, dokumentart, titel,
             fundstelle_id, dokumentnummer, drucksachetyp, herausgeber, fundstelle_datum, verteildatum, pdf_url,
             frage_nummer, urheber, year)) AS different_versions,
       list_sort(list_distinct(list(month))) AS months
FROM silver WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

PROCEDURE_DUPLICATE_KEYS_SQL = "WITH " + ACTIVITY_DOCS_SQL + """
SELECT activity_id, procedure_id, count(*) AS n FROM procedures GROUP BY activity_id, procedure_id HAVING count(*) > 1
"""

ACTIVITY_ORPHAN_CHILDREN_SQL = "WITH " + ACTIVITY_DOCS_SQL + """,
dg AS (""" + _CHILD_GOLD.format("descriptors") + """),
pg AS (""" + _CHILD_GOLD.format("procedures") + """)
SELECT 'descriptors' AS child, count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL OR month IS NULL) AS n_orphans FROM dg
UNION ALL
SELECT 'procedures' AS child, count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL OR month IS NULL) AS n_orphans FROM pg
"""

# Spot check of the id with the most silver rows (smallest id on ties).
ACTIVITY_VERSIONS_SQL = "WITH " + ACTIVITY_DOCS_SQL + """,
pick AS (SELECT id FROM silver WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id ASC LIMIT 1)
SELECT * FROM silver WHERE id = (SELECT id FROM pick)
"""

DESCRIPTOR_TRENDS_SQL = (
    "WITH gold AS (" + ACTIVITIES_GOLD_SQL + "), descriptors AS (" + ACTIVITY_DESCRIPTORS_GOLD_SQL + r"""),
totals AS (SELECT year, count(*) AS total FROM gold GROUP BY year),
shares AS (
    SELECT year, descriptor_name, count(DISTINCT activity_id) AS n, 100.0 * count(DISTINCT activity_id) / any_value(total) AS share
    FROM descriptors JOIN totals USING (year) WHERE descriptor_name IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT s.*, CASE WHEN t.total IS NOT NULL THEN coalesce(e.share, 0) END AS previous
    FROM shares s LEFT JOIN totals t ON t.year = s.year - 1
    LEFT JOIN shares e ON e.year = s.year - 1 AND e.descriptor_name = s.descriptor_name
)
SELECT year, descriptor_name, n AS n_activities, round(share, 2) AS share_pct, round(previous, 2) AS previous_share_pct,
       round(share - previous, 2) AS change_pp
FROM compared"""
)

PROCEDURE_TIMELINE_SQL = (
    "WITH gold AS (" + ACTIVITIES_GOLD_SQL + "), procedures AS (" + ACTIVITY_PROCEDURES_GOLD_SQL + r""")
SELECT procedure_id, count(DISTINCT activity_id) AS n_activities, count(DISTINCT person_id) AS n_persons,
       min(datum) AS first_date, max(datum) AS last_date, CAST(max(datum) - min(datum) AS INTEGER) AS duration_days,
       coalesce(list_sort(list(DISTINCT procedure_position) FILTER (procedure_position IS NOT NULL)), []) AS stages
FROM procedures JOIN gold USING (activity_id) WHERE procedure_id IS NOT NULL GROUP BY procedure_id"""
)

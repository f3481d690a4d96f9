"""Declared schemas of the silver, gold and report tables.

Written tables are read back with these schemas, so partition columns keep
their declared types and every table keeps its column order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "array<string>": ArrayType(StringType()),
    "array<int>": ArrayType(IntegerType()),
}


def columns(spec: str) -> StructType:
    """Schema from ``"name type, name type"`` text using the simple types above."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[dtype.strip()], True))
    return StructType(fields)


CONSTITUENCY_VOTES_LONG = columns(
    "Wahl string, wahlkreisnr int, Wahlkreisname string, wahlvorschlag string, stimmen bigint,"
    " stimmenart string, wahljahr int, wahltyp string, bundesland string"
)

PRECINCT_VOTES_LONG = columns(
    "gebietsart_schluessel string, gebietsnummer string, gebietsname string, stimmbezirksart string,"
    " wahlberechtigte bigint, wahlberechtigte_ohne_wahlschein bigint, wahlberechtigte_mit_wahlschein bigint,"
    " wahlberechtigte_nicht_im_verzeichnis bigint, waehler bigint, waehler_mit_wahlschein bigint,"
    " ungueltige_stimmen bigint, gueltige_stimmen bigint, stimmenart string, partei string, stimmen bigint,"
    " prozent double, wahljahr int, wahltyp string, bundesland string, stadt string"
)

HARMONIZED_TURNOUT = columns(
    "wahljahr int, wahltyp string, bundesland string, wahlkreis_id string, wahlkreis_name string,"
    " gemeinde_id string, gemeinde_name string, wahlbezirk_id string, wahlbezirk_name string,"
    " gebietstyp string, wahlberechtigte bigint, waehler bigint, gueltige_erststimmen bigint,"
    " ungueltige_erststimmen bigint, gueltige_zweitstimmen bigint, ungueltige_zweitstimmen bigint"
)

STATE_TURNOUT = columns(
    "bundesland string, wahljahr int, wahlberechtigte bigint, waehler bigint, gueltige_erststimmen bigint,"
    " ungueltige_erststimmen bigint, gueltige_zweitstimmen bigint, ungueltige_zweitstimmen bigint,"
    " wahlbeteiligung_pct double"
)

FEDERAL_RESULTS = columns(
    "wahljahr int, wahltyp string, wahltag date, gebietstyp string, gebiet_id string, gebiet_name string,"
    " uebergeordnetes_gebietstyp string, uebergeordnetes_gebiet_id string, gruppenart string,"
    " wahlvorschlag string, gewaehlt string, stimmenart int, stimmen bigint, vorperiode_stimmen bigint,"
    " stimmen_pct double, vorperiode_pct double, veraenderung_pct double, veraenderung_prozentpunkte double"
)

FEDERAL_SUMMARY = columns(
    "wahljahr int, stimmenart int, wahlvorschlag string, stimmen bigint, stimmen_pct double,"
    " vorperiode_stimmen bigint, vorperiode_pct double, veraenderung_prozentpunkte double"
)

_ACTIVITY_BODY = (
    " person_id string, wahlperiode bigint, datum date, aktualisiert timestamp, aktivitaetsart string,"
    " dokumentart string, titel string, fundstelle_id string, dokumentnummer string, drucksachetyp string,"
    " herausgeber string, fundstelle_datum date, verteildatum date, pdf_url string, frage_nummer string,"
    " urheber array<string>, year int, month int"
)

ACTIVITIES_SILVER = columns("id string," + _ACTIVITY_BODY)
ACTIVITY_DESCRIPTORS = columns(
    "activity_id string, descriptor_name string, descriptor_type string, year int, month int"
)

ACTIVITY_PROCEDURES = columns(
    "activity_id string, procedure_id string, procedure_title string, procedure_position string,"
    " procedure_type string, year int, month int"
)

VIDEOS_SILVER = columns(
    "video_id string, title string, channel_id string, channel_title string, published_at timestamp,"
    " view_count bigint, like_count bigint, comment_count bigint, file_path string, poll_id bigint,"
    " polled_at timestamp"
)

CHANNEL_SUMMARY = columns(
    "channel_id string, channel_title string, video_count bigint, total_views bigint, total_likes bigint,"
    " total_comments bigint"
)

ACTIVITY_TIMESERIES = columns(
    "month_start date, activity_count bigint, active_person_count bigint, activity_type_count bigint,"
    " video_count bigint, total_views bigint, total_likes bigint, total_comments bigint,"
    " avg_engagement_rate double, bundestag_activity_index double, youtube_activity_index double,"
    " log_video_count double"
)


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]

"""Quality profiles across the silver tables: NULL counts and exact duplicates.

Each dataset is profiled in a single aggregation pass; the per-dataset
reports are unioned into one table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wahlstrom import session
from wahlstrom.operators.quality import duplicate_row_stats, null_profile
from wahlstrom.operators.relational import union_by_name
from wahlstrom.plans import elections, federal, parliament, precincts, video
from wahlstrom.sources.files import read_table


def silver_datasets(spark: SparkSession, tables_root: str) -> dict[str, DataFrame]:
    """The four silver tables as their queries define them."""
    session.prepare(spark)
    sheets = read_table(spark, tables_root, "constituency_sheets")
    codes = read_table(spark, tables_root, "party_codes")
    return {
        "constituency_votes_long": elections.constituency_votes_long(elections.latest_sheets(sheets), codes),
        "precinct_votes_long": precincts.precinct_votes_long(read_table(spark, tables_root, "precinct_archives")),
        "activities_silver": parliament.activities_silver(read_table(spark, tables_root, "activity_files")),
        "videos_silver": video.videos_silver(read_table(spark, tables_root, "video_polls")),
    }


def silver_null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every dataset, with the dataset's row count."""
    return union_by_name([null_profile(df, name) for name, df in datasets.items()])


def silver_duplicate_stats(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact duplicates of every dataset."""
    return union_by_name([duplicate_row_stats(df, name) for name, df in datasets.items()])


def run_silver_null_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return silver_null_profile(silver_datasets(spark, tables_root))


def run_silver_duplicate_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    datasets = silver_datasets(spark, tables_root)
    datasets["federal_results"] = federal.federal_results(read_table(spark, tables_root, "federal_returns"))
    return silver_duplicate_stats(datasets)

"""Queries for actual league standings and standings projected from supplied rest-of-season scenarios."""

from pyspark.sql import DataFrame, SparkSession

from kickcast.operators import scenarios
from kickcast.operators.standings import league_tables, tables_by_gameweek
from kickcast.session import new_scratch_path
from kickcast.sources import serving
from kickcast.sources.store import save
from kickcast.sources.tables import Tables


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for every league and season."""
    return league_tables(Tables(spark, data_dir).fixtures)


def standings_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every league's standings as of each gameweek."""
    return tables_by_gameweek(Tables(spark, data_dir).fixtures)


def scenario_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final standings for each scenario."""
    return _final_tables(spark, data_dir).select(
        *scenarios.SCENARIO, "team_id", *scenarios.FINAL_TOTALS, "position"
    )


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each team's title, top-four, top-six and relegation probabilities and points range."""
    outlook = scenarios.outlook(_final_tables(spark, data_dir))
    return save(
        spark, new_scratch_path(spark, "store"), serving.SEASON_SNAPSHOTS, outlook
    )


def position_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's distribution of final positions."""
    return scenarios.position_distribution(_final_tables(spark, data_dir))


def uncertainty_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the season outlook with and without parameter uncertainty."""
    return scenarios.uncertainty_comparison(
        scenarios.outlook(_final_tables(spark, data_dir))
    )


def _final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return scenarios.final_tables(tables.scenario_scores, tables.fixtures)

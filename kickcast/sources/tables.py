"""Input tables and their schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

from kickcast.session import enable_skew_joins
from kickcast.sources import filesystem

SCHEMAS = {
    "teams": """
        team_id bigint, league_id bigint, team_name string, short_name string, slug string,
        csv_name string, xg_name string, value_ref string, is_promoted boolean""",
    "fixtures": """
        match_id bigint, league_id bigint, season string, gameweek int, kickoff_utc timestamp_ntz,
        home_team_id bigint, away_team_id bigint, home_goals int, away_goals int, status string,
        source_ref string, odds_home double, odds_draw double, odds_away double""",
    "season_files": """
        file_id bigint, league_id bigint, division string, season string, landed_at timestamp_ntz,
        file_bytes binary""",
    "result_feed": """
        message_id bigint, match_id bigint, league_id bigint, season string, gameweek int,
        kickoff_utc timestamp_ntz, home_team string, away_team string, status string,
        score struct<home: int, away: int>, updated_at timestamp_ntz, received_at timestamp_ntz""",
    "xg_reports": """
        report_id bigint, league_id bigint, match_date date, home_team string, away_team string,
        home_xg double, away_xg double, fetched_at timestamp_ntz""",
    "squad_values": "value_ref string, as_of date, squad_value bigint",
    "model_runs": """
        run_id bigint, league_id bigint, run_started_at timestamp_ntz, cutoff_date date, git_sha string,
        half_life_days double, n_draws int, blend_weight double, r_hat_max double, divergences int,
        ess_bulk_min double, status string, notes string""",
    "predictions": """
        prediction_id bigint, run_id bigint, match_id bigint, model_variant string,
        p_home double, p_draw double, p_away double, lambda_home double, lambda_away double, rho double,
        created_at timestamp_ntz""",
    "fits": """
        fit_id bigint, league_id bigint, kind string, cutoff timestamp_ntz, half_life_days double,
        started_at timestamp_ntz, git_sha string""",
    "fit_draws": """
        fit_id bigint, chain_no bigint, draw_no bigint, mu double, home_adv double, rho double,
        sigma_att double, sigma_def double, promoted_penalty double, diverging boolean, energy double""",
    "team_draws": """
        fit_id bigint, chain_no bigint, draw_no bigint, team_id bigint, attack double, defence double""",
    "scenario_scores": """
        league_id bigint, season string, with_param_uncertainty boolean, scenario_no bigint,
        match_id bigint, home_goals int, away_goals int""",
}


class Tables:
    """The input tables in one folder, each stored as ``<name>.parquet`` and accessed as ``tables.<name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        enable_skew_joins(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return None if its path does not exist."""
        return (
            getattr(self, name)
            if filesystem.exists(self.spark, self._path(name))
            else None
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

"""Snapshots of each team's state at the end of every four-week period, from which a replay can resume.

A snapshot holds a team's match count, Elo rating and most recent scores. Replaying a league's later matches from
its snapshots gives results that are bit-for-bit identical to a full replay.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.matches import (
    LEAGUE_KEY,
    RESULT_COLS,
    SIDES,
    TEAM_KEY,
    is_played,
    league_points,
)
from kickcast.operators import elo
from kickcast.operators.features import FEATURE_ELO
from kickcast.operators.form import FORM, FORM_WINDOW, explode_sides
from kickcast.operators.joins import join_group_aggregates
from kickcast.operators.ordering import apply_by_group_size
from kickcast.session import materialize

PERIOD = (*LEAGUE_KEY, "period")
PERIOD_DAYS = 28
SNAPSHOT_DDL = """league_id bigint, period int, team_id bigint, n_played bigint, rating double,
    recent array<struct<gf: int, ga: int>>"""

_FIRST_MONDAY = "1970-01-05"


def with_periods(fixtures: DataFrame) -> DataFrame:
    """Add each fixture's ``period``, plus the ``previous`` and ``final`` periods in which its league has fixtures."""
    days = F.datediff(F.col("kickoff_utc").cast("date"), F.lit(_FIRST_MONDAY))
    with_period = fixtures.withColumn("period", F.floor(days / PERIOD_DAYS).cast("int"))
    league_window = Window.partitionBy(*LEAGUE_KEY)
    period_cols = {
        "previous": F.lag("period").over(league_window.orderBy("period")),
        "final": F.max("period").over(league_window),
    }
    return join_group_aggregates(
        with_period,
        with_period.select(*PERIOD).distinct().withColumns(period_cols),
        PERIOD,
    )


def history(fixtures: DataFrame) -> DataFrame:
    """Return each team's match count, rating and form for every period in which its league had new results.

    ``as_of`` is the Monday after the period ends.
    """
    snapshots = with_form(
        replay(
            materialize(with_periods(fixtures.where(is_played()).select(*RESULT_COLS)))
        )
    )
    as_of = F.date_add(F.lit(_FIRST_MONDAY), (F.col("period") + 1) * PERIOD_DAYS)
    return snapshots.select(
        *TEAM_KEY, as_of.alias("as_of"), "n_played", "rating", *FORM
    )


def replay(
    matches: DataFrame,
    opening: DataFrame | None = None,
    window: int = FORM_WINDOW,
    settings: elo.EloSettings = FEATURE_ELO,
) -> DataFrame:
    """Compute snapshots after every ``period`` in ``matches``, resuming from each league's ``opening`` snapshots.

    Each period has a snapshot for every team with a fixture up to then, played or not, so recording or annulling
    a result never changes which rows exist. ``matches`` is read several times.
    """
    match_rows = matches.select(*RESULT_COLS, "period")
    for side in SIDES if opening is not None else ():
        team_id = F.col("team_id").alias(f"{side}_team_id")
        rating = F.col("rating").alias(f"{side}_opening")
        match_rows = match_rows.join(
            opening.select(*LEAGUE_KEY, team_id, rating),
            [*LEAGUE_KEY, f"{side}_team_id"],
            "left",
        )
    rated_matches = apply_by_group_size(
        match_rows,
        LEAGUE_KEY,
        partial(elo.with_ratings, settings=settings),
        sized_by=matches,
    )
    period_stats = _aggregate_by_team_and_period(materialize(rated_matches), window)
    if opening is not None:
        period_stats = period_stats.unionByName(opening.select(*period_stats.columns))

    team_window = Window.partitionBy(*TEAM_KEY).orderBy("period")
    scores = F.flatten(F.collect_list("recent").over(team_window))
    states = period_stats.select(
        *TEAM_KEY,
        F.col("period").alias("since"),
        F.lead("period").over(team_window).alias("until"),
        F.sum("n_played").over(team_window).alias("n_played"),
        F.last("rating", ignorenulls=True).over(team_window).alias("rating"),
        F.reverse(F.slice(F.reverse(scores), 1, window)).alias("recent"),
    )
    league_periods = matches.groupBy(*LEAGUE_KEY).agg(
        F.collect_set("period").alias("periods")
    )
    effective_periods = F.filter(
        "periods",
        lambda period: (period >= F.col("since"))
        & (period < F.coalesce("until", period + 1)),
    )
    snapshots = states.join(league_periods, list(LEAGUE_KEY)).withColumn(
        "period", F.explode(effective_periods)
    )
    return snapshots.select(*PERIOD, "team_id", "n_played", "rating", "recent")


def with_form(snapshots: DataFrame) -> DataFrame:
    """Add the mean goals for, goals against and points over the ``recent`` scores."""
    metrics = (
        F.col("recent.gf"),
        F.col("recent.ga"),
        F.transform("recent", lambda score: league_points(score.gf, score.ga)),
    )
    sums = (
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
        for values in metrics
    )
    return snapshots.withColumns(
        {name: F.try_divide(total, F.size("recent")) for name, total in zip(FORM, sums)}
    )


def _aggregate_by_team_and_period(rated_matches: DataFrame, window: int) -> DataFrame:
    """Compute the match count, closing rating and last ``window`` scores (oldest first) per team and period."""
    group_keys = [*TEAM_KEY, "period"]
    delta = F.col("delta")
    post_match = rated_matches.withColumns(
        {
            "home_after": F.col("home_rating") + delta,
            "away_after": F.col("away_rating") - delta,
        }
    )
    team_matches = explode_sides(
        post_match,
        [*PERIOD, "kickoff_utc", "match_id"],
        {"after": ("rating", "opposing_rating")},
    )
    closing_rating = F.max_by(
        "rating", F.when(F.isnotnull("pts"), F.struct("kickoff_utc", "match_id"))
    )
    totals = team_matches.groupBy(*group_keys).agg(
        F.count("pts").alias("n_played"), closing_rating.alias("rating")
    )
    recency_window = Window.partitionBy(*group_keys).orderBy(
        *map(F.desc, ("kickoff_utc", "is_away", "match_id"))
    )
    ranked = team_matches.dropna(subset="pts").withColumn(
        "age", F.row_number().over(recency_window)
    )
    sorted_scores = F.sort_array(
        F.collect_list(F.struct("age", F.struct("gf", "ga").alias("score"))), asc=False
    )
    recent_scores = (
        ranked.where(F.col("age") <= window)
        .groupBy(*group_keys)
        .agg(sorted_scores["score"].alias("recent"))
    )
    return totals.join(recent_scores, group_keys, "left")

"""Goal-model samples and the scoring rates they imply for team pairings.

Rates depend only on the home and away teams, so callers deduplicate matches into pairings before joining samples.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.goals import RATE_COLS
from kickcast.functions.matches import SIDES, is_played
from kickcast.functions.numeric import integer_divide
from kickcast.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, salted_join
from kickcast.operators.ordering import with_group_position
from kickcast.session import materialize

FIT = ("fit_id",)
DRAW = ("chain_no", "draw_no")
SAMPLE = (*FIT, *DRAW)
MAX_THINNED_SAMPLES = 500
# A team draw has six numeric columns, about a quarter of the size of a match row.
TEAM_DRAW_WEIGHT = 0.25

# Number of consecutive draws in a chain that share a salt, and so a task, when joined to their fit's pairings.
_DRAWS_PER_SLICE = 128


@dataclass(frozen=True)
class Traces:
    """Model fits and their samples: ``draws`` has one row per sample, ``team_draws`` one per sample and team."""

    fits: DataFrame
    draws: DataFrame
    team_draws: DataFrame

    def of_kind(self, kind: str) -> "Traces":
        """Filter the fits by ``kind``, either ``posterior`` or ``prior``."""
        return replace(self, fits=self.fits.where(F.col("kind") == kind))

    def only(self, fits: DataFrame) -> "Traces":
        """Select a small subset of fits, filtering out all other samples before any further processing."""
        subset = replace(self, fits=fits)
        return Traces(
            fits, subset.restrict(self.draws), subset.restrict(self.team_draws)
        )

    def thinned(self, max_samples: int = MAX_THINNED_SAMPLES) -> "Traces":
        """Keep at most ``max_samples`` evenly spaced samples per fit, filtering ``team_draws`` before any shuffle."""
        draws = materialize(
            thin(self.restrict(self.draws), max_samples).select(*self.draws.columns)
        )
        sample_keys = broadcast_if_small(draws.select(*SAMPLE))
        return Traces(
            self.fits,
            draws,
            self.team_draws.join(sample_keys, list(SAMPLE), "left_semi"),
        )

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these fits. Avoids a shuffle unless there are too many fits to broadcast."""
        return rows.join(self._fit_ids, list(FIT), "left_semi")

    def league_draws(self) -> DataFrame:
        """Return ``draws`` with a null ``team_id``, so it has the same key columns as ``team_draws``."""
        return self.draws.withColumn("team_id", F.lit(None).cast("bigint"))

    def samples(self) -> DataFrame:
        """Return one row per sample, with a ``strengths`` map from team ID to attack and defence."""
        entry = F.struct("team_id", F.struct("attack", "defence"))
        strengths = self.team_draws.groupBy(*SAMPLE).agg(
            F.map_from_entries(F.collect_list(entry)).alias("strengths")
        )
        return self.draws.join(strengths, list(SAMPLE), "left")

    def training_matches(self, fixtures: DataFrame) -> DataFrame:
        """Return the played matches in each fit's league from before its cutoff."""
        return self._league_matches(fixtures.where(is_played())).where(
            F.col("kickoff_utc") < F.col("cutoff")
        )

    def coming_matches(self, fixtures: DataFrame) -> DataFrame:
        """Return the fixtures in each fit's league at or after its cutoff, played or not."""
        return self._league_matches(fixtures).where(
            F.col("kickoff_utc") >= F.col("cutoff")
        )

    @cached_property
    def _fit_ids(self) -> DataFrame:
        # Above the auto-broadcast threshold, Spark would otherwise sort all draws by fit in a fixed number of tasks.
        ids = self.fits.select(*FIT)
        return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids

    def _league_matches(self, fixtures: DataFrame) -> DataFrame:
        return self.fits.select(*FIT, "league_id", "cutoff", "half_life_days").join(
            fixtures, "league_id"
        )


def thin(draws: DataFrame, max_samples: int = MAX_THINNED_SAMPLES) -> DataFrame:
    """Keep at most ``max_samples`` evenly spaced samples per fit, including the first and the last.

    Adds ``sample_no``, the index in chain and draw order, and ``thin_no``, the index among the retained samples.
    """
    if max_samples < 1:
        raise ValueError(f"thinning must keep at least one sample, not {max_samples}")
    last_sample_index = F.greatest(F.col("group_size") - 1, F.lit(1))
    last_thinned_index = F.least(F.col("group_size"), F.lit(max_samples)) - 1
    thinned_index = integer_divide(
        F.col("position") * last_thinned_index + last_sample_index - 1,
        last_sample_index,
    )
    selected_position = integer_divide(
        thinned_index * last_sample_index, F.greatest(last_thinned_index, F.lit(1))
    )
    return (
        with_group_position(draws, FIT, DRAW)
        .where(selected_position == F.col("position"))
        .select(
            *draws.columns,
            thinned_index.cast("int").alias("thin_no"),
            F.col("position").alias("sample_no"),
        )
    )


def with_promotion(pairings: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_promoted`` and ``away_promoted`` from the teams table, defaulting to false for unknown teams."""
    for side in SIDES:
        promoted = teams.where("is_promoted").select(
            F.col("team_id").alias(f"{side}_team_id"),
            F.col("is_promoted").alias(f"{side}_promoted"),
        )
        pairings = pairings.join(promoted, f"{side}_team_id", "left")
    return pairings.fillna(False, ["home_promoted", "away_promoted"])


def sample_rates(samples: DataFrame, pairings: DataFrame) -> DataFrame:
    """Compute each pairing's ``lambda_home`` and ``lambda_away`` for every sample of its fit that has both teams.

    A salted join distributes long traces across tasks. Aggregate the result directly to avoid shuffling its rows.
    """
    joined = salted_join(
        samples, pairings, FIT, "chain_no", integer_divide("draw_no", _DRAWS_PER_SLICE)
    )
    rates = with_rates(joined).where(
        F.col("_home").isNotNull() & F.col("_away").isNotNull()
    )
    return rates.select(*pairings.columns, *DRAW, *RATE_COLS, "rho")


def with_rates(pairing_samples: DataFrame) -> DataFrame:
    """Add both scoring rates to joined sample and pairing rows. Rates are null if the sample lacks either team."""
    strengths = {
        f"_{side}": F.try_element_at("strengths", f"{side}_team_id") for side in SIDES
    }
    log_rates = F.col("home_adv") + _log_rate("home", "away"), _log_rate("away", "home")
    return pairing_samples.withColumns(strengths).withColumns(
        dict(zip(RATE_COLS, map(F.exp, log_rates)))
    )


def _log_rate(side: str, opponent: str) -> Column:
    penalty = F.coalesce(
        F.when(F.col(f"{side}_promoted"), F.col("promoted_penalty")), F.lit(0.0)
    )
    return (
        F.col("mu") + F.col(f"_{side}.attack") - F.col(f"_{opponent}.defence") + penalty
    )

"""MCMC convergence checks: a trace is published only if every diagnostic is non-null and meets its threshold."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.numeric import null_to_false
from kickcast.operators.diagnostics import chain_health, parameter_diagnostics
from kickcast.operators.samples import Traces

OK, GATED, FAILED = "ok", "gated", "failed"

# Thresholds that every parameter and chain must meet.
MAX_R_HAT = 1.01
MIN_ESS = 400
MIN_BFMI = 0.3


def convergence_gate(traces: Traces) -> DataFrame:
    """Return each fit's worst-case diagnostics and ``status``, with failed checks listed in ``reasons``."""
    parameter_stats = (
        parameter_diagnostics(traces)
        .groupBy("fit_id")
        .agg(
            _agg_if_no_nulls(F.max, "r_hat").alias("r_hat_max"),
            _agg_if_no_nulls(F.min, "ess_bulk").alias("ess_bulk_min"),
            _agg_if_no_nulls(F.min, "ess_tail").alias("ess_tail_min"),
        )
    )
    chain_stats = (
        chain_health(traces)
        .groupBy("fit_id")
        .agg(
            F.sum("n_divergent").alias("divergences"),
            _agg_if_no_nulls(F.min, "bfmi").alias("bfmi_min"),
        )
    )
    diagnostics = (
        traces.fits.select("fit_id")
        .join(parameter_stats, "fit_id", "left")
        .join(chain_stats, "fit_id", "left")
    )
    checks = {
        "r_hat": F.col("r_hat_max") < MAX_R_HAT,
        "ess_bulk": F.col("ess_bulk_min") > MIN_ESS,
        "ess_tail": F.col("ess_tail_min") > MIN_ESS,
        "divergences": F.col("divergences") == 0,
        "bfmi": F.col("bfmi_min") > MIN_BFMI,
    }
    return with_check_status(diagnostics.fillna(0, ["divergences"]), checks)


def with_check_status(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``status`` and comma-separated failure ``reasons``. A null check result counts as a failure."""
    reasons = F.concat_ws(
        ",", *(F.when(~null_to_false(passed), name) for name, passed in checks.items())
    )
    return df.withColumns(
        {"status": F.when(reasons == "", OK).otherwise(GATED), "reasons": reasons}
    )


def _agg_if_no_nulls(agg_func: Callable[[str], Column], column: str) -> Column:
    return F.when(F.count(column) == F.count("*"), agg_func(column))

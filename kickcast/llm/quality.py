"""Quality filtering by hierarchical empirical Bayes.

A document is scored on its own text and on the other documents from its host and path. The classifier's predicted
probabilities are summed per path and per host. A host's defect rate is shrunk towards the corpus rate, and a path's
towards its host's, with pseudo-counts estimated from the variance between hosts and between paths. That rate, computed
leave-one-out, replaces the training base rate as the document's prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm import text_classifier
from kickcast.llm.corpus import deduplicate_by_key, materialize
from kickcast.llm.text_classifier import DEFECT_LABELS, MAX_TRAINING_ROWS
from kickcast.operators.joins import broadcast_if_small, join_group_aggregates

# Minimum and maximum weight of a prior, in pseudo-counts.
_PRIOR_WEIGHT_RANGE = (2.0, 1e6)
# Clip priors away from 0 and 1 so that strong evidence in a text can outweigh any site's prior.
_MIN_PRIOR = 0.01


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL without ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``p_low_quality`` and ``p_toxic`` per ``doc_id``, with ``keep`` set if both are below ``threshold``.

    ``max_training_rows`` limits the labelled sample of :func:`text_classifier.train`; all other steps use every
    document. Null text is treated as empty, and texts may have any length. A null host or path forms its own group.
    Null and duplicate ids are handled by :func:`deduplicate_by_key`. Without labels every document is kept. Other
    columns are ignored, and empty input gives an empty result.
    """
    site_keys = [
        F.coalesce(key.cast("string"), F.lit("")).alias(name)
        for name, key in (("host", host), ("path", path))
    ]
    site_docs = deduplicate_by_key(docs.select("doc_id", "text", *site_keys))
    models = text_classifier.train(site_docs, labels, max_training_rows)
    evidence = materialize(
        text_classifier.predict_log_odds(site_docs, models), "quality-evidence"
    )
    posteriors = with_site_posteriors(
        evidence, {defect: model.base_rate for defect, model in models.items()}
    )
    score_cols = [f"p_{defect}" for defect in DEFECT_LABELS]
    return posteriors.select(
        "doc_id", (F.greatest(*score_cols) < threshold).alias("keep"), *score_cols
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **settings
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as ``keep``."""
    docs = deduplicate_by_key(docs)
    rejected = score_quality(docs, labels, host, path, **settings).where("not keep")
    return docs.join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )


def with_site_posteriors(
    evidence: DataFrame, base_rates: dict[str, float]
) -> DataFrame:
    """Add ``prior_<defect>`` and ``p_<defect>`` to rows with a ``host``, a ``path`` and each defect's log-odds.

    ``base_rates`` are the priors under which those log-odds were computed.
    """
    stat_names = ["n", *base_rates]
    sums = [
        F.sum(_sigmoid(F.col(defect))).alias(f"path_{defect}") for defect in base_rates
    ]
    path_stats = materialize(
        evidence.groupBy("host", "path").agg(F.count("*").alias("path_n"), *sums),
        "paths",
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in stat_names)
    )
    site_stats = join_group_aggregates(path_stats, host_stats, ["host"])
    scored = join_group_aggregates(evidence, site_stats, ["host", "path"])
    for defect, (corpus_rate, host_weight, path_weight) in _estimate_hyperparameters(
        site_stats, list(base_rates)
    ).items():
        path_sum = F.col(f"path_{defect}")
        host_sum = F.col(f"host_{defect}")
        effective_n = F.col("host_n") - F.col("path_n") + host_weight
        host_rate = (host_sum - path_sum + host_weight * corpus_rate) / effective_n
        # The host's rate is itself uncertain, so shrink less than the between-path variance alone would imply.
        prior_weight = F.greatest(
            effective_n * path_weight / (effective_n + path_weight + 1),
            F.lit(_PRIOR_WEIGHT_RANGE[0]),
        )
        path_rate = (path_sum - _sigmoid(F.col(defect)) + prior_weight * host_rate) / (
            F.col("path_n") - 1 + prior_weight
        )
        prior = F.least(F.greatest(path_rate, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
        log_likelihood_ratio = F.col(defect) - math.log(
            base_rates[defect] / (1 - base_rates[defect])
        )
        posterior = _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
        scored = scored.withColumns(
            {f"prior_{defect}": prior, f"p_{defect}": posterior}
        )
    return scored.drop(
        *(f"{level}_{name}" for level in ("host", "path") for name in stat_names)
    )


def _estimate_hyperparameters(
    site_stats: DataFrame, defects: list[str]
) -> dict[str, tuple[float, float, float]]:
    """Estimate each defect's corpus rate, host prior weight and path prior weight by the method of moments."""
    n = F.col("path_n").cast("double")
    host_n = F.col("host_n").cast("double")
    terms = {
        "docs": n,
        "paths": F.lit(1.0),
        "hosts": n / host_n,
        "host_squares": n * host_n,
        "nested": n * n / host_n,
    }
    for defect in defects:
        path_sum = F.col(f"path_{defect}")
        host_sum = F.col(f"host_{defect}")
        terms |= {
            defect: path_sum,
            f"by_path_{defect}": path_sum**2 / n,
            f"by_host_{defect}": path_sum * host_sum / host_n,
        }
    sums = site_stats.agg(
        *(
            F.coalesce(F.sum(term), F.lit(0.0)).alias(name)
            for name, term in terms.items()
        )
    ).first()
    n_docs, (min_weight, max_weight) = max(sums["docs"], 1.0), _PRIOR_WEIGHT_RANGE

    def estimate_weight(
        variance: float, ss_between: float, dof: float, size: float
    ) -> float:
        """Return the beta prior weight that explains how far the between-group sum of squares exceeds chance."""
        excess = ss_between - dof * variance
        return (
            min(max(variance * (size - dof) / excess - 1, min_weight), max_weight)
            if min(excess, dof) > 1e-9
            else max_weight
        )

    estimates = {}
    for defect in defects:
        rate = sums[defect] / n_docs
        host_ss = sums[f"by_host_{defect}"]
        path_ss = sums[f"by_path_{defect}"]
        variance = rate * (1 - rate)
        estimates[defect] = (
            rate,
            estimate_weight(
                variance,
                host_ss - n_docs * rate**2,
                sums["hosts"] - 1,
                n_docs - sums["host_squares"] / n_docs,
            ),
            estimate_weight(
                variance,
                path_ss - host_ss,
                sums["paths"] - sums["hosts"],
                n_docs - sums["nested"],
            ),
        )
    return estimates


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))

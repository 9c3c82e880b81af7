"""Brute-force reference implementations of the statistics and models that SQL cannot express."""

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

import numpy as np


def rps(probs: np.ndarray, outcomes: np.ndarray) -> float:
    """Return the mean ranked probability score."""
    errors = np.cumsum(np.asarray(probs) - np.eye(3)[outcomes], axis=1)
    return (errors[:, :2] ** 2).sum(axis=1).mean() / 2


def compute_diagnostics(chains: Sequence[Sequence[float]]) -> dict[str, float | None]:
    """Return R-hat and the bulk and tail effective sample sizes for one parameter."""
    if len({len(chain) for chain in chains}) > 1 or len(chains[0]) < 4:
        return dict.fromkeys(("r_hat", "ess_bulk", "ess_tail"))
    n = len(chains[0]) // 2
    split_chains = np.array(
        [half for chain in chains for half in (chain[:n], chain[-n:])]
    )
    normalised = _rank_normalise(split_chains)
    r_hats = [
        _r_hat(normalised),
        _r_hat(_rank_normalise(abs(split_chains - np.median(split_chains)))),
    ]
    tail_ess = [
        _effective_sample_size(1.0 * (split_chains <= np.quantile(chains, q)))
        for q in (0.05, 0.95)
    ]
    return {
        "r_hat": None if None in r_hats or len(chains) < 2 else max(r_hats),
        "ess_bulk": _effective_sample_size(normalised),
        "ess_tail": None if None in tail_ess else min(tail_ess),
    }


def _rank_normalise(chains: np.ndarray) -> np.ndarray:
    ranks = [
        (chains < value).sum() + ((chains == value).sum() + 1) / 2
        for value in chains.flat
    ]
    return np.reshape(
        [NormalDist().inv_cdf((rank - 0.375) / (chains.size + 0.25)) for rank in ranks],
        chains.shape,
    )


def _variances(chains: np.ndarray) -> tuple[float, float]:
    within = np.mean(
        [np.var(chain, ddof=1) if len(set(chain)) > 1 else 0 for chain in chains]
    )
    return within, within * (1 - 1 / chains.shape[1]) + np.var(
        chains.mean(axis=1), ddof=1
    )


def _r_hat(chains: np.ndarray) -> float | None:
    within, pooled = _variances(chains)
    return math.sqrt(pooled / within) if within else None


def _effective_sample_size(chains: np.ndarray) -> float | None:
    within, pooled = _variances(chains)
    if not pooled:
        return None
    n = chains.shape[1]
    centred = chains - chains.mean(axis=1, keepdims=True)

    def autocorrelation(lag: int) -> float:
        return (
            1
            - (within - (centred[:, : n - lag] * centred[:, lag:]).sum() / chains.size)
            / pooled
            if lag
            else 1
        )

    terms = []
    for lag in range(0, n - 1, 2):
        pair_sum = autocorrelation(lag) + autocorrelation(lag + 1)
        if pair_sum <= 0:
            break
        terms.append(min([pair_sum, *terms]))
    return chains.size / max(2 * sum(terms) - 1, 1 / math.log10(chains.size))


def logistic_probabilities(
    x_train: np.ndarray, outcomes: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit the logistic regression baseline by plain gradient descent and predict probabilities for ``x_test``."""
    medians = [
        np.nanmedian(column) if not np.isnan(column).all() else 0
        for column in x_train.T
    ]
    x_train, x_test = (
        np.where(np.isnan(values), medians, values) for values in (x_train, x_test)
    )
    scales = [column.std() if len(set(column)) > 1 else 1 for column in x_train.T]
    x_train, x_test = (
        np.insert((x - x_train.mean(axis=0)) / scales, 0, 1, axis=1)
        for x in (x_train, x_test)
    )
    classes = sorted(set(outcomes))
    weights = np.zeros((x_train.shape[1], len(classes)))

    def predict(design_matrix: np.ndarray) -> np.ndarray:
        odds = np.exp(design_matrix @ weights)
        return odds / odds.sum(axis=1, keepdims=True)

    step_size = 1 / (np.linalg.norm(x_train, 2) ** 2 / 2 + 1)
    gradient = np.inf
    while np.abs(gradient).max() > 1e-9:
        gradient = x_train.T @ (predict(x_train) - (outcomes[:, None] == classes))
        gradient[1:] += weights[1:]
        weights -= step_size * gradient
    return predict(x_test) @ np.eye(3)[classes]


def predict_isotonic(
    probs: np.ndarray, labels: np.ndarray, new_probs: np.ndarray
) -> np.ndarray:
    """Fit least-squares isotonic regression with the max-min formula and interpolate it at ``new_probs``."""
    knots = np.unique(probs)
    fitted = [
        max(
            min(labels[(probs >= low) & (probs <= high)].mean() for high in knots[i:])
            for low in knots[: i + 1]
        )
        for i in range(len(knots))
    ]
    return np.interp(new_probs, knots, fitted)


def boosted_probabilities(
    features: np.ndarray, outcomes: np.ndarray, n_iterations: int, depth: int
) -> np.ndarray:
    """Return in-sample probabilities from exact greedy boosting (learning rate 0.05, L2 penalty 1, no subsampling)."""

    def fit_tree(
        mask: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        remaining_depth: int,
    ) -> np.ndarray:
        def score_node(node: np.ndarray) -> float:
            return gradient[node].sum() ** 2 / (hessian[node].sum() + 1)

        splits = [
            (mask & goes_right, mask & ~goes_right)
            for column in features.T
            for threshold in [-np.inf, *np.unique(column[~np.isnan(column)])]
            for goes_right in (column > threshold, ~(column <= threshold))
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= 1
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            not remaining_depth
            or best_split is None
            or sum(map(score_node, best_split)) - score_node(mask) < 1e-6
        ):
            return mask * -0.05 * gradient[mask].sum() / (hessian[mask].sum() + 1)
        return sum(
            fit_tree(child, gradient, hessian, remaining_depth - 1)
            for child in best_split
        )

    one_hot = np.eye(3)[outcomes].T
    probs = np.broadcast_to(one_hot.mean(axis=1, keepdims=True), one_hot.shape)
    for _ in range(n_iterations):
        steps = [
            fit_tree(np.ones(len(features), bool), p - y, 2 * p * (1 - p), depth)
            for p, y in zip(probs, one_hot)
        ]
        probs = probs * np.exp(steps)
        probs /= probs.sum(axis=0)
    return probs.T


def sample_goal_posterior(
    matches: Sequence[Mapping],
    weights: Sequence[float],
    team_ids: Sequence[int],
    promoted: Sequence[int] = (),
) -> dict[str, np.ndarray]:
    """Sample the exact goal-model posterior using many random-walk Metropolis chains."""
    rng = np.random.default_rng(0)
    n_teams = len(team_ids)
    n_chains = 200
    home, away = (
        [team_ids.index(match[f"{side}_team_id"]) for match in matches]
        for side in ("home", "away")
    )
    home_goals, away_goals = (
        np.array([match[f"{side}_goals"] for match in matches])
        for side in ("home", "away")
    )

    def to_parameters(latent: np.ndarray) -> dict[str, np.ndarray]:
        mu, home_adv, rho, penalty, attack_scale, defence_scale = np.hsplit(
            latent[:, :6], 6
        )
        attack, defence = (
            part - part.mean(axis=1, keepdims=True)
            for part in np.hsplit(latent[:, 6:], 2)
        )
        return {
            "mu": 0.3 + 0.25 * mu,
            "home_adv": 0.2 + 0.15 * home_adv,
            "rho": 0.1 * rho,
            "offset": (-0.2 + 0.15 * penalty) * np.isin(team_ids, promoted),
            "attack": 0.5 * abs(attack_scale) * attack,
            "defence": 0.5 * abs(defence_scale) * defence,
        }

    def log_posterior(latent: np.ndarray) -> np.ndarray:
        params = to_parameters(latent)
        rate_home, rate_away = rates(params, home, away)
        log_poisson = (
            home_goals * np.log(rate_home)
            - rate_home
            + away_goals * np.log(rate_away)
            - rate_away
        )
        correction = np.log(
            _tau(home_goals, away_goals, rate_home, rate_away, params["rho"])
        )
        return (log_poisson + correction) @ weights - (latent**2).sum(axis=1) / 2

    state = rng.normal(0, 0.5, (n_chains, 6 + 2 * n_teams))
    logp, samples = log_posterior(state), []
    for step in range(3000):
        proposal = state + rng.normal(0, 0.2, state.shape)
        proposal_logp = log_posterior(proposal)
        accepted = np.log(rng.random(n_chains)) < proposal_logp - logp
        state = np.where(accepted[:, None], proposal, state)
        logp = np.where(accepted, proposal_logp, logp)
        if step >= 1000 and step % 40 == 0:
            samples.append(state)
    return to_parameters(np.concatenate(samples))


def rates(
    params: Mapping[str, np.ndarray], home: Sequence[int], away: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the home and away scoring rates for each sample and match."""
    base_log_rate = params["mu"] + params["attack"] + params["offset"]
    return (
        np.exp(
            base_log_rate[:, home] + params["home_adv"] - params["defence"][:, away]
        ),
        np.exp(base_log_rate[:, away] - params["defence"][:, home]),
    )


def outcome_probabilities(
    params: Mapping[str, np.ndarray], home: int, away: int
) -> list[float]:
    """Return one pairing's home, draw and away probabilities, averaged over the samples."""
    rate_home, rate_away = rates(params, [home], [away])
    i, j = np.indices((11, 11)).reshape(2, -1)
    factorials = np.array([math.factorial(goals) for goals in range(11)])
    cells = (
        rate_home**i
        / factorials[i]
        * rate_away**j
        / factorials[j]
        * _tau(i, j, rate_home, rate_away, params["rho"])
    )
    grid = (cells / cells.sum(axis=1, keepdims=True)).mean(axis=0)
    return [grid[i > j].sum(), grid[i == j].sum(), grid[i < j].sum()]


def _tau(
    i: np.ndarray,
    j: np.ndarray,
    rate_home: np.ndarray,
    rate_away: np.ndarray,
    rho: np.ndarray,
) -> np.ndarray:
    low_scores = [
        (i == 0) & (j == 0),
        (i == 0) & (j == 1),
        (i == 1) & (j == 0),
        (i == 1) & (j == 1),
    ]
    factors = [
        1 - rate_home * rate_away * rho,
        1 + rate_home * rho,
        1 + rate_away * rho,
        1 - rho,
    ]
    return np.maximum(np.select(low_scores, factors, 1.0), 1e-6)

"""Random sampling seeded by row hash, so results are deterministic across tasks and retries."""

import math

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def draw_uniform(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Return a row of ``n_draws`` uniform samples from [0, 1) for each 64-bit seed."""
    state = seeds.view(np.uint64)[:, None] + _INCREMENT * np.arange(
        1, n_draws + 1, dtype=np.uint64
    )
    state = (state ^ state >> np.uint64(30)) * _FIRST_MULTIPLIER
    state = (state ^ state >> np.uint64(27)) * _SECOND_MULTIPLIER
    return ((state ^ state >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53


def draw_poisson(means: np.ndarray, seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Return a row of ``n_draws`` Poisson samples for each (mean, seed) pair. Means must be positive."""
    uniform = draw_uniform(seeds, n_draws)
    draws = np.empty(uniform.shape, np.int64)
    for mean in np.unique(means).tolist():
        half_width = 10 * math.isqrt(mean) + 20
        outcomes = np.arange(max(mean - half_width, 0), mean + half_width)
        log_weights = np.concatenate([[0.0], np.cumsum(np.log(mean / outcomes[1:]))])
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = means == mean
        draws[mask] = outcomes[0] + np.searchsorted(
            cumulative / cumulative[-1], uniform[mask], side="right"
        )
    return draws

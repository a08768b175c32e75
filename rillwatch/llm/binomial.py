"""Exact confidence bounds for a binomial proportion."""

import numpy as np

BISECTION_STEPS = 50


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate, at confidence ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log(trials - counts[:-1]) - np.log(counts[1:]))
    )
    low, high = failures / trials, 1.0
    for _ in range(BISECTION_STEPS):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high

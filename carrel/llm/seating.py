"""Blocked Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Given a
new-table weight w, c customers occupy t tables with probability proportional to S(c, t) w^t, where
the generalised Stirling number S sums over all such arrangements (Teh, "A Bayesian interpretation
of interpolated Kneser-Ney", 2006). Each dish therefore needs one draw, whatever its customer count.
"""

import numpy as np

# The distribution is tabulated up to this many customers; above it, a saddle-point approximation
# is used.
MAX_TABULATED_CUSTOMERS = 512


def draw_table_weight(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary weight, which makes its dishes conditionally independent.

    Its mean, strength + discount * table_counts, is the new-table weight in the restaurant process.
    """
    return discount * rng.gamma(strength / discount + table_counts)


def draw_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and the new-table weight."""
    table_counts = np.minimum(customer_counts, 1)
    non_singletons = np.flatnonzero(customer_counts > 1)
    customer_counts = customer_counts[non_singletons]
    weights = np.maximum(weights[non_singletons], np.finfo(float).tiny)
    stirling = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    for bucket_max in (
        1 << bit for bit in range(1, MAX_TABULATED_CUSTOMERS.bit_length())
    ):
        dishes = np.flatnonzero(
            (customer_counts > bucket_max // 2) & (customer_counts <= bucket_max)
        )
        logits = stirling[customer_counts[dishes], : bucket_max + 1]
        logits += np.log(weights[dishes])[:, None] * np.arange(bucket_max + 1)
        cumulative_mass = np.cumsum(
            np.exp(logits - logits.max(axis=1, keepdims=True)), axis=1
        )
        draws = rng.random((len(dishes), 1)) * cumulative_mass[:, -1:]
        table_counts[non_singletons[dishes]] = (cumulative_mass <= draws).sum(axis=1)
    use_approx = customer_counts > MAX_TABULATED_CUSTOMERS
    table_counts[non_singletons[use_approx]] = _draw_approx_table_counts(
        customer_counts[use_approx], weights[use_approx], discount, rng
    )
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for customer counts c and table counts t up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for c in range(1, max_customers):
        table_counts = np.arange(1, c + 1)
        log_s[c + 1, table_counts] = log_s[c, table_counts] + np.log(
            c - discount * table_counts
        )
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    return log_s


def _draw_approx_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a binomial matched to the saddle-point mean and variance.

    Excluding the first customer's table, the table count is Poisson, conditional on all table sizes
    summing to the customer count. Sizes are exponentially tilted by z^size so that this constraint
    holds in expectation, and the tilt is found by bisection.
    """
    low = np.full(len(customer_counts), -60.0)
    high = np.full(len(customer_counts), 60.0)
    for _ in range(50):
        odds = np.exp((low + high) / 2)
        other_table_customers = weights * odds * (1 + odds) ** -discount
        exceeds_target = (
            other_table_customers + (1 - discount) * odds > customer_counts - 1
        )
        low = np.where(exceeds_target, low, np.log(odds))
        high = np.where(exceeds_target, np.log(odds), high)

    mean = weights / discount * -np.expm1(-discount * np.log1p(odds))
    size_variance = other_table_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    success_prob = np.maximum(
        other_table_customers / size_variance * other_table_customers / mean, 1e-6
    )
    trials = np.maximum(np.round(mean / success_prob), np.ceil(mean))
    return np.minimum(
        1 + rng.binomial(trials.astype(np.int64), mean / trials), customer_counts
    )

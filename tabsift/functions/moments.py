"""Sample size, mean and sum of squared deviations, stored as a struct ``(n, mean, squares)``.

These are the sufficient statistics for t-tests and ANOVA, and they can be pooled across samples
without loss of precision.
"""

EMPTY_MOMENTS_SQL = "struct(0L AS n, double(NULL) AS mean, 0D AS squares)"


def moments_sql(value: str) -> str:
    """Build an aggregate for the moments of a double; ``squares`` is exactly 0 if constant."""
    sum_squares = (
        f"IF(min({value}) < max({value}), var_pop({value}) * count({value}), 0D)"
    )
    return (
        f"struct(count({value}) AS n, avg({value}) AS mean, {sum_squares} AS squares)"
    )


def pooled_moments_sql(samples: str) -> str:
    """Build SQL that pools an array of sample moments (Chan, Golub and LeVeque 1979)."""
    delta = "(b.mean - a.mean)"
    weight = "(b.n / (a.n + b.n))"
    merged = (
        f"struct(a.n + b.n AS n, a.mean + {delta} * {weight} AS mean, "
        f"a.squares + b.squares + {delta} * {delta} * a.n * {weight} AS squares)"
    )
    return f"aggregate({samples}, {EMPTY_MOMENTS_SQL}, (a, b) -> IF(b.n = 0, a, IF(a.n = 0, b, {merged})))"


def pooled_equal_size_moments_sql(sample: str) -> str:
    """Build an aggregate that pools equal-sized samples without collecting them into an array."""
    mean = f"{sample}.mean"
    ss_between = f"IF(min({mean}) < max({mean}), var_pop({mean}) * sum({sample}.n), 0D)"
    ss_total = f"sum({sample}.squares) + {ss_between}"
    return f"struct(sum({sample}.n) AS n, avg({mean}) AS mean, {ss_total} AS squares)"


def variance_sql(sample: str) -> str:
    """Build SQL for the sample variance, which is null for fewer than two values."""
    return f"IF({sample}.n > 1, {sample}.squares / ({sample}.n - 1), NULL)"

"""Hypothesis tests: t-tests, Levene's test, one-way ANOVA and chi-square.

A single aggregation computes the moments of each sample, and the test statistics are column
expressions over those moments. Missing values are ignored. If a test is undefined (a sample has
fewer than two values, or the variance is zero), its statistic, p-value and decision are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from tabsift.functions.missing import nan_to_null_sql
from tabsift.functions.moments import (
    EMPTY_MOMENTS_SQL,
    moments_sql,
    pooled_moments_sql,
    variance_sql,
)
from tabsift.functions.probability import (
    chi_square_upper_tail,
    f_upper_tail,
    t_two_sided,
)
from tabsift.functions.sqltext import array_sql, double, quote, quote_all, text
from tabsift.operators.columns import melt, select_non_null_values, with_sql
from tabsift.operators.frequencies import add_missing_features
from tabsift.operators.joins import lookup_join
from tabsift.operators.quantiles import group_quantiles
from tabsift.workspace import create_literal_df, materialize

ALPHA = 0.05
T_TESTS = ("student", "welch")


def group_moments(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group, with the moments of its non-missing values in ``sample``."""
    values = select_non_null_values(df, by, column)
    return values.groupBy(*quote_all(by)).agg(expr(f"{moments_sql('value')} AS sample"))


def pairwise_t_tests(
    df: DataFrame,
    group: str,
    column: str,
    pairs: Sequence[tuple],
    tests: Sequence[str] = T_TESTS,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run two-sided t-tests of ``group_a`` minus ``group_b`` for each pair present in the data.

    ``student`` pools the variances and ``welch`` does not. If ``by`` is given, the tests run
    separately within each of its groups. No multiple-testing correction is applied.
    """
    group_type = df.schema[group].dataType
    samples = _group_moments_map(
        df, group, column, {g for pair in pairs for g in pair}, by
    )
    pairs_array = lit([list(pair) for pair in pairs]).cast(
        f"array<array<{group_type.simpleString()}>>"
    )
    sample_pairs = samples.withColumn("pair", explode(pairs_array)).selectExpr(
        *quote_all(by),
        "pair[0] AS group_a",
        "pair[1] AS group_b",
        "samples[pair[0]] AS a",
        "samples[pair[1]] AS b",
    )
    valid_pairs = sample_pairs.filter("a IS NOT NULL AND b IS NOT NULL")
    return _run_t_tests(valid_pairs, {name: _t_test_sql(name) for name in tests}, alpha)


def t_tests_against_rest(
    df: DataFrame,
    group: str,
    column: str,
    groups: Sequence,
    test: str = "welch",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided t-test of each listed group (a) minus the other listed groups pooled (b)."""
    group_type = df.schema[group].dataType
    groups_array = lit(list(groups)).cast(f"array<{group_type.simpleString()}>")
    other_samples = (
        f"map_values(map_filter(samples, (other, sample) -> other != {quote(group)}))"
    )
    sample_pairs = (
        _group_moments_map(df, group, column, groups)
        .withColumn(group, explode(groups_array))
        .selectExpr(
            quote(group),
            f"coalesce(samples[{quote(group)}], {EMPTY_MOMENTS_SQL}) AS a",
            f"{pooled_moments_sql(other_samples)} AS b",
        )
    )
    return _run_t_tests(sample_pairs, {test: _t_test_sql(test)}, alpha)


def t_tests_against_overall_mean(
    df: DataFrame, group: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-sample t-test of each group against the overall mean.

    ``verdict`` is ``higher``, ``lower`` or ``not significant``.
    """
    samples = materialize(group_moments(df, [group], column))
    overall_mean = double(_overall_mean(samples))
    standard_error = f"sqrt({variance_sql('sample')} / sample.n)"
    results = samples.selectExpr(
        quote(group),
        "sample.n AS n_values",
        "sample.mean",
        f"{overall_mean} AS overall_mean",
        f"try_divide(sample.mean - {overall_mean}, {standard_error}) AS statistic",
    ).withColumn("p_value", t_two_sided("statistic", "n_values - 1"))
    verdict = f"IF(p_value < {double(alpha)}, IF(statistic > 0, 'higher', 'lower'), 'not significant')"
    return with_sql(results, {"verdict": verdict})


def anova(df: DataFrame, group: str, column: str, alpha: float = ALPHA) -> DataFrame:
    """Run a one-way ANOVA for equality of group means and return a single row."""
    return anova_with_effect_size(df, group, column, alpha).drop("effect")


def anova_with_effect_size(
    df: DataFrame, group: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run ``anova`` and include ``effect``: eta squared, the between-group share of variance."""
    samples = materialize(group_moments(df, [group], column))
    overall_mean = double(_overall_mean(samples))
    sums = samples.selectExpr(
        "coalesce(sum(sample.n), 0) AS n_values",
        "count(1) AS n_groups",
        f"sum(sample.n * pow(sample.mean - {overall_mean}, 2)) AS between",
        "sum(sample.squares) AS within",
    ).selectExpr(
        "*", "n_groups - 1 AS dof_between", "n_values - n_groups AS dof_within"
    )
    statistic = "IF(n_groups > 1 AND within > 0, (between / dof_between) / (within / dof_within), NULL)"
    effect_size = f"nvl2({statistic}, between / (between + within), NULL) AS effect"
    results = sums.selectExpr(
        "n_values",
        "n_groups",
        f"{statistic} AS statistic",
        "dof_between",
        "dof_within",
        effect_size,
    )
    return _with_significance(
        results, f_upper_tail("statistic", "dof_between", "dof_within"), alpha
    )


def levene(df: DataFrame, group: str, column: str, alpha: float = ALPHA) -> DataFrame:
    """Run the median-centred Levene's test for equality of variances and return a single row."""
    return anova(_with_deviation(df, [group], column), group, "deviation", alpha)


def chi_square_tests(
    df: DataFrame, group: str, columns: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Compute Pearson's test of independence and Cramér's V between ``group`` and each feature.

    Rows with a missing group or value are excluded. ``group`` should have low cardinality; the
    features may have any cardinality.
    """
    string_exprs = {
        name: f"string({nan_to_null_sql(df.schema[name])})" for name in columns
    }
    cells = melt(
        with_sql(df, {"_group": quote(group)}), string_exprs, ["_group"]
    ).dropna()
    cells = materialize(
        cells.groupBy("feature", "_group", "value").agg(expr("count(1) AS seen"))
    )
    group_totals = cells.groupBy("feature", "_group").agg(expr("sum(seen) AS in_group"))
    group_totals = group_totals.selectExpr(
        "*", "sum(in_group) OVER (PARTITION BY feature) AS in_all"
    )
    expected = (
        "in_group / in_all * sum(seen) OVER (PARTITION BY feature, value) AS expected"
    )
    # Empty contingency cells have no row here, and each contributes just its expected count.
    # Expected counts sum to the row total, so the (seen - expected) term accounts for them.
    agg_exprs = (
        "sum(seen) AS n_values",
        "count(DISTINCT value) AS n_distinct",
        "count(DISTINCT _group) AS n_groups",
        "greatest(sum(pow(seen - expected, 2) / expected + (seen - expected)), 0) AS squares",
    )
    contingency = lookup_join(cells, group_totals, ["feature", "_group"]).selectExpr(
        "*", expected
    )
    sums = contingency.groupBy("feature").agg(*map(expr, agg_exprs))
    min_dof = "nullif(least(n_groups, n_distinct) - 1, 0)"
    statistics = sums.selectExpr(
        "feature",
        "n_values",
        "n_distinct",
        f"nvl2({min_dof}, squares, NULL) AS statistic",
        "nullif((n_groups - 1) * (n_distinct - 1), 0) AS dof",
        f"sqrt(squares / n_values / {min_dof}) AS cramers_v",
    )
    results = _with_significance(
        statistics, chi_square_upper_tail("statistic", "dof"), alpha
    )
    return add_missing_features(results, columns, zero=["n_values", "n_distinct"])


def compare_two_samples(
    df: DataFrame, column: str, conditions: Mapping[str, Column], alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's test and both t-tests for each condition, marking one t-test as ``chosen``.

    Each condition assigns a row to sample a (true), sample b (false) or neither (null), and its
    name is returned in ``question``. Welch's test is chosen when Levene's rejects equal
    variances, otherwise Student's.
    """
    assignments = df.select(
        expr(f"{quote(column)} AS _value"),
        *[condition.alias(name) for name, condition in conditions.items()],
    ).unpivot("_value", None, "question", "in_a")
    values = _with_deviation(assignments, ["question", "in_a"], "_value")
    names_df = create_literal_df(
        df.sparkSession, [[name] for name in conditions], "question string"
    )
    sample_exprs = {
        "a": "IF(in_a, value, NULL)",
        "b": "IF(NOT in_a, value, NULL)",
        "deviations_a": "IF(in_a, deviation, NULL)",
        "deviations_b": "IF(NOT in_a, deviation, NULL)",
    }
    grouped = values.unionByName(names_df, allowMissingColumns=True).groupBy("question")
    samples = grouped.agg(
        *[expr(f"{moments_sql(x)} AS {name}") for name, x in sample_exprs.items()]
    )

    # With two samples Levene's F is the square of Student's t on the deviations.
    tests = {"levene": _t_test_sql("student", "deviations_a", "deviations_b")}
    results = _run_t_tests(
        samples, tests | {name: _t_test_sql(name) for name in T_TESTS}, alpha
    )
    unequal_variances = (
        "any(test_name = 'levene' AND reject) OVER (PARTITION BY question)"
    )
    output_exprs = {
        "statistic": "IF(test_name = 'levene', pow(statistic, 2), statistic)",
        "chosen": f"test_name = IF({unequal_variances}, 'welch', 'student')",
    }
    return with_sql(results.drop("deviations_a", "deviations_b"), output_exprs)


def _group_moments_map(
    df: DataFrame, group: str, column: str, groups: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Build a ``samples`` map from group to moments, with at most ``len(groups)`` entries."""
    moments = group_moments(
        df.filter(expr(quote(group)).isin(*groups)), [*by, group], column
    )
    entries = f"sort_array(collect_list(struct({quote(group)}, sample)))"
    return moments.groupBy(*quote_all(by)).agg(
        expr(f"map_from_entries({entries}) AS samples")
    )


def _t_test_sql(test_name: str, a: str = "a", b: str = "b") -> tuple[str, str]:
    """Return SQL for the t statistic and degrees of freedom, given two samples' moments."""
    if test_name == "student":
        dof = f"({a}.n + {b}.n - 2)"
        squared_se = f"({a}.squares + {b}.squares) / {dof} * (1 / {a}.n + 1 / {b}.n)"
    elif test_name == "welch":
        squared_se_a, squared_se_b = (
            f"{variance_sql(sample)} / {sample}.n" for sample in (a, b)
        )
        squared_se = f"{squared_se_a} + {squared_se_b}"
        dof_denominator = f"pow({squared_se_a}, 2) / ({a}.n - 1) + pow({squared_se_b}, 2) / ({b}.n - 1)"
        dof = f"try_divide(pow({squared_se}, 2), {dof_denominator})"
    else:
        raise ValueError(f"unknown test {test_name!r}; choose from {T_TESTS}")
    is_defined = f"{a}.n > 1 AND {b}.n > 1 AND {a}.squares + {b}.squares > 0"
    statistic = f"try_divide({a}.mean - {b}.mean, sqrt({squared_se}))"
    return (
        f"IF({is_defined}, {statistic}, NULL)",
        f"IF({is_defined}, double({dof}), NULL)",
    )


def _run_t_tests(
    sample_pairs: DataFrame, tests: Mapping[str, tuple[str, str]], alpha: float
) -> DataFrame:
    """Expand the samples ``a`` and ``b`` into one result row per named ``_t_test_sql`` test."""
    result_structs = array_sql(
        f"struct({text(name)} AS test_name, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, "
        f"b.mean AS mean_b, {statistic} AS statistic, {dof} AS dof)"
        for name, (statistic, dof) in tests.items()
    )
    results = sample_pairs.selectExpr("* EXCEPT (a, b)", f"inline({result_structs})")
    return _with_significance(results, t_two_sided("statistic", "dof"), alpha)


def _with_significance(results: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return with_sql(
        results.withColumn("p_value", p_value), {"reject": f"p_value < {double(alpha)}"}
    )


def _overall_mean(samples: DataFrame) -> float | None:
    return samples.selectExpr("sum(sample.n * sample.mean) / sum(sample.n)").first()[0]


def _with_deviation(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return non-missing values with their absolute ``deviation`` from the exact group median."""
    medians = materialize(
        group_quantiles(df, by, column, {"_median": 0.5}).drop("n_values")
    )
    values = lookup_join(select_non_null_values(df, by, column), medians, by)
    return values.selectExpr(
        *quote_all(by), "value", "abs(value - _median) AS deviation"
    )

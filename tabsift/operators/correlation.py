"""Pearson and Spearman correlation between numeric columns."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from tabsift.functions.missing import number_sql
from tabsift.functions.probability import f_upper_tail
from tabsift.functions.sqltext import array_sql
from tabsift.operators.joins import lookup_join, union_all
from tabsift.operators.ordering import running_total, running_totals
from tabsift.workspace import run_concurrently, create_literal_df, materialize


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_correlations`` for all pairs of the given columns."""
    return pair_correlations(df, list(combinations(columns, 2)))


def pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], min_rows: int = 3
) -> DataFrame:
    """Compute Pearson and Spearman correlations and the Spearman p-value for each column pair.

    Each pair uses the rows where neither value is missing, and ties get their average rank. The
    statistics are null if there are fewer than ``min_rows`` rows or either column is constant.
    """
    pairs_sql = array_sql(
        f"struct({i} AS pair, {number_sql(a)} AS x, {number_sql(b)} AS y)"
        for i, (a, b) in enumerate(pairs)
    )
    points = df.selectExpr(f"inline({pairs_sql})").dropna()
    pearson_df = points.groupBy("pair").agg(
        expr("count(1) AS n_rows"), expr(f"{_pearson('x', 'y', min_rows)} AS pearson")
    )
    pearson_df = materialize(pearson_df)
    n_rows = dict(pearson_df.select("pair", "n_rows").collect())
    pairs_by_second = {}
    for i, (a, b) in enumerate(pairs):
        pairs_by_second.setdefault(b, {})[i] = a
    jobs = [
        partial(_rank_sums, df, firsts, b, n_rows)
        for b, firsts in pairs_by_second.items()
    ]
    rank_sums = union_all(run_concurrently(df.sparkSession, *jobs))
    totals = running_total(rank_sums, ["pair"], ["x"], col("n"), "through")
    rank = _centred_rank("through", "n", "n_rows")
    denominator_sq = f"sum(n * {rank} * {rank}) * sum(squares)"
    rho = f"greatest(-1D, least(1D, sum({rank} * ranks) / sqrt({denominator_sq})))"
    spearman_sql = (
        f"IF(n_rows >= {min_rows} AND {denominator_sq} > 0, {rho}, NULL) AS spearman"
    )
    ranked = totals.join(broadcast(pearson_df), "pair")
    stats = ranked.groupBy("pair", "n_rows", "pearson").agg(expr(spearman_sql))
    pair_names = create_literal_df(
        df.sparkSession,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair int, feature_a string, feature_b string",
    )
    r_squared = "pow(spearman, 2)"
    t_squared = f"IF({r_squared} = 1, double('inf'), (n_rows - 2) * {r_squared} / (1 - {r_squared}))"
    report = (
        pair_names.join(broadcast(stats), "pair", "left")
        .drop("pair")
        .fillna(0, ["n_rows"])
    )
    return report.withColumn("p_value", f_upper_tail(t_squared, "1", "n_rows - 2"))


def _rank_sums(
    df: DataFrame, firsts: dict[int, str], second: str, n_rows: dict[int, int]
) -> DataFrame:
    """Aggregate the count ``n`` and rank sums of ``second`` by ``pair`` and first-column value ``x``.

    All pairs share the second column, so it is sorted and joined back only once. Only its distinct
    values are ranked, so a heavily duplicated value is sorted as a single row.
    """
    x_exprs = [f"{number_sql(name)} AS x{i}" for i, name in firsts.items()]
    values = df.selectExpr(f"{number_sql(second)} AS y", *x_exprs).filter(
        "y IS NOT NULL"
    )
    counts = values.groupBy("y").agg(*[expr(f"count(x{i}) AS n{i}") for i in firsts])
    weights = {f"through{i}": col(f"n{i}") for i in firsts}
    totals = running_totals(counts.withColumn("all", lit(0)), ["all"], ["y"], weights)
    rank_exprs = [
        _centred_rank(f"through{i}", f"n{i}", f"{n_rows.get(i, 0)}L") for i in firsts
    ]
    rank_lookup = totals.selectExpr("y", *rank_exprs).toDF(
        "y", *[f"rank{i}" for i in firsts]
    )
    pairs_sql = array_sql(
        f"struct({i} AS pair, x{i} AS x, rank{i} AS rank)" for i in firsts
    )
    points = lookup_join(values, rank_lookup, ["y"]).selectExpr(f"inline({pairs_sql})")
    agg_exprs = "count(1) AS n", "sum(rank) AS ranks", "sum(rank * rank) AS squares"
    return (
        points.filter("x IS NOT NULL").groupBy("pair", "x").agg(*map(expr, agg_exprs))
    )


def _centred_rank(max_rank: str, n_ties: str, n_rows: str) -> str:
    """Build SQL for the average rank of ties ending at ``max_rank``, minus the overall mean rank."""
    return f"({max_rank} - ({n_ties} + {n_rows}) / 2)"


def _pearson(x: str, y: str, min_rows: int) -> str:
    """Build SQL for Pearson's r without ``corr``, which fails on constant columns in ANSI mode."""
    is_defined = (
        f"count(1) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y})"
    )
    coefficient = f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_defined}, greatest(-1D, least(1D, {coefficient})), NULL)"

"""P-values for the F, t and chi-square distributions.

Spark SQL has no built-ins for these, so they use the beta and gamma functions from Apache Commons
Math, which ships with every Spark distribution. They are intended for rows of aggregated
statistics. All arguments are SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-12

# Beyond this many degrees of freedom the distributions change by less than one part in a
# million, while the beta function's argument gets too close to 1 to be represented accurately.
_MAX_DOF = 1e9


def f_upper_tail(statistic: str, dof_between: str, dof_within: str) -> Column:
    """Return P(F >= statistic); 0 if below 1e-12, null if the statistic is null."""
    dfn = f"double({dof_between})"
    dfd = f"least(double({dof_within}), {_MAX_DOF}D)"
    p_value = (
        "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"{dfd} / ({dfd} + {dfn} * ({statistic})), {dfd} / 2, {dfn} / 2))"
    )
    is_valid = f"({statistic}) >= 0 AND ({dof_between}) > 0 AND ({dof_within}) > 0"
    return expr(
        f"CASE WHEN {is_valid} THEN IF({p_value} < {MIN_P_VALUE}, 0D, {p_value}) END"
    )


def t_two_sided(statistic: str, dof: str) -> Column:
    """Return P(|t| >= |statistic|); 0 if below 1e-12, null if the statistic is null."""
    return f_upper_tail(f"pow({statistic}, 2)", "1", dof)


def chi_square_upper_tail(statistic: str, dof: str) -> Column:
    """Return P(chi-square >= statistic); 0 if below 1e-12, null if either input is null."""
    p_value = (
        "double(java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
        f"double({dof}) / 2, double({statistic}) / 2))"
    )
    is_valid = f"({statistic}) >= 0 AND ({dof}) > 0"
    return expr(
        f"CASE WHEN {is_valid} THEN IF({p_value} < {MIN_P_VALUE}, 0D, {p_value}) END"
    )

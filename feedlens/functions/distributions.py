"""Tail probabilities computed with Apache Commons Math special functions, bundled with Spark.

Spark treats reflection calls as non-deterministic and rejects them inside aggregates, so project
these expressions to a column before aggregating them.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_reflect, when

from feedlens.functions import ColumnOrName, as_column

SIGNIFICANCE_LEVEL = 0.05


def _call_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method_name = qualified_name.split(".")
    return try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *(arg.cast("double") for arg in args),
    ).cast("double")


def student_two_sided_p(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Student's t statistic."""
    t_squared = F.pow(t, 2)
    dof = as_column(dof)
    half = lit(0.5)
    # Near t = 0 the tail formula's argument rounds to 1, so use the central probability instead.
    central_prob = _call_special_function(
        "Beta.regularizedBeta", try_divide(t_squared, dof + t_squared), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta.regularizedBeta", try_divide(dof, dof + t_squared), dof / 2, half
    )
    return when(t_squared < 1, 1 - central_prob).otherwise(tail_prob)


def normal_two_sided_p(z: ColumnOrName) -> Column:
    """Return twice the standard normal upper-tail probability, capped at 1."""
    z = as_column(z)
    return when(z <= 0, 1.0).otherwise(
        _call_special_function("Erf.erfc", z / math.sqrt(2))
    )


def normal_quantile(probability: float) -> float:
    return NormalDist().inv_cdf(probability)


def chi_square_p(chi2: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, or null if ``dof`` is not positive."""
    dof = as_column(dof)
    return when(
        dof > 0,
        _call_special_function("Gamma.regularizedGammaQ", dof / 2, as_column(chi2) / 2),
    )


def log_gamma(x: Column) -> Column:
    return _call_special_function("Gamma.logGamma", x)


def is_significant(
    p_value: ColumnOrName, alpha: Column | float = SIGNIFICANCE_LEVEL
) -> Column:
    """Return whether a p-value is significant at ``alpha``. A null p-value is not significant."""
    return coalesce(as_column(p_value) <= alpha, lit(False))

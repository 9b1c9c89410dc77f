"""Aggregate expressions for regression metrics.

`error` is the actual value minus the prediction. Null inputs are ignored, so a metric can be
restricted to a subset of rows by passing an expression that is null for the rest.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_double

_MAPE_EPSILON = 2.0**-52


def r2(actual: str, error: str) -> Column:
    """Compute R-squared as a percentage, or null for fewer than two rows.

    A constant target has zero variance, and scores 100 if every prediction is exact, otherwise 0.
    """
    return expr(f"""CASE
            WHEN count({error}) < 2 THEN NULL
            WHEN min({actual}) = max({actual}) THEN IF(max(abs({error})) = 0, 100, 0)
            ELSE 100 * (1 - try_divide(avg(({error}) * ({error})), var_pop({actual})))
        END""")


def mae(error: str) -> Column:
    """Compute the mean absolute error."""
    return expr(f"avg(abs({error}))")


def rmse(error: str) -> Column:
    """Compute the root mean squared error."""
    return expr(f"sqrt(avg(({error}) * ({error})))")


def mape(actual: str, error: str) -> Column:
    """Compute the mean absolute percentage error, using an epsilon to avoid division by zero."""
    divisor = f"greatest(abs({actual}), {sql_double(_MAPE_EPSILON)})"
    return expr(f"100 * avg(abs({error}) / {divisor})")


def error_metrics(actual: str, error: str) -> list[Column]:
    """Return the aggregate columns `mae`, `rmse` and `mape`."""
    return [
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        mape(actual, error).alias("mape"),
    ]


def zero_below(value: str, tolerance: float) -> Column:
    """Zero out values with a magnitude below `tolerance` to suppress floating-point noise."""
    return expr(f"IF(abs({value}) < {sql_double(tolerance)}, 0D, {value})")

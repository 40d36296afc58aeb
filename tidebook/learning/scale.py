"""Log-scale helpers. Amounts are modelled in log space because their errors grow with their magnitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EXPONENT = 700.0


def safe_exp(log_value: Column) -> Column:
    """Exponentiate `log_value`, clipping it first so the result stays finite and positive for extreme predictions."""
    return F.exp(clip(log_value, _MAX_EXPONENT))


def clip(value: Column, bound: float) -> Column:
    """Clip `value` to the range [-bound, bound]."""
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))


def log_error(estimate: Column, actual: Column) -> Column:
    """Return the absolute log error, which is equal for over- and underestimates by the same factor."""
    return F.abs(F.log(estimate) - F.log(actual))

"""Error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, when

# Floating-point sums vary in their last digits with row order. Round before comparing so that this noise cannot break
# ties: model-level errors are compared at 12 decimal places, individual scores at 9.
ERROR_DECIMALS = 12
SCORE_DECIMALS = 9


def rmse(error: Column | str) -> Column:
    """Return the root mean square of the non-null errors, or null if there are none."""
    return sqrt(avg(F.pow(error, 2)))


def strict_rmse(error: Column | str) -> Column:
    """Return the RMSE, or null if any error is null, so unscored rows cannot make a model look more accurate."""
    return when(count(error) == count("*"), rmse(error))

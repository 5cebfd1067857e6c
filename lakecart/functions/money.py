"""Money aggregation that does not depend on partition order.

Amounts are stored as doubles.  Summing doubles in whatever order the
shuffle delivers partial sums gives results that differ in the last bits
from run to run, which can flip a value band sitting on a boundary.  Each
amount is therefore summed as a wide decimal, where addition is exact and
order-free, and only the total is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for 1e27 in whole units while keeping 10 fractional digits,
# well below the precision a double carries for money amounts.
SUM_TYPE = "decimal(38,10)"


def money_sum(amount: Column | str) -> Column:
    """Sum of the non-NULL amounts as a double; NULL when there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(SUM_TYPE)).cast("double")


def money_avg(amount: Column | str) -> Column:
    """Mean of the non-NULL amounts; NULL when there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.try_divide(money_sum(amount), F.count(amount).cast("double"))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` places."""
    return F.round(value, scale)

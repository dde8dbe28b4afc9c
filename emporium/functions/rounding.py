"""Exact half-away-from-zero rounding of ratios.

Spark's ``avg`` of a decimal and decimal division both round the quotient to a
fixed scale first; rounding that again to two places can move a value that lies
just below a half-cent boundary across it once a group holds more than about a
million rows. :func:`div_round_half_up` rounds the exact quotient instead, using
only decimal arithmetic, so the result does not depend on group size,
partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def div_round_half_up(num: Column, den: Column, scale: int) -> Column:
    """Round ``num / den`` half away from zero to ``scale`` places, exactly.

    ``num`` is a non-negative integer or decimal with at most ``scale`` places
    (a sum of money, a count); ``den`` is a count. Returns DECIMAL(38, scale);
    NULL when either side is NULL or ``den`` is zero.

    With ``u = num * 10**scale`` the rounded value is ``floor((2u + den) /
    (2 den))``. The decimal quotient is itself rounded at six places, which
    can lift a value lying just below an integer onto it, so the floor is
    corrected by one exact integer comparison.
    """
    u = (num * F.lit(10**scale)).cast(_WIDE)
    d = F.nullif(den.cast(_WIDE), F.lit(0).cast(_WIDE))
    top = u * 2 + d
    two_d = d * 2
    q0 = F.floor(top / two_d).cast(_WIDE)
    q = q0 - F.when(q0 * two_d > top, 1).otherwise(0)
    return (q / F.lit(10**scale)).cast(f"decimal(38,{scale})")


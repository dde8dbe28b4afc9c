"""Column-expression helpers shared by every layer."""

from emporium.functions.rounding import div_round_half_up
from emporium.functions.calendar import month_start_date, month_start_ts
from emporium.functions.draws import seeded_uniform, weighted_choice

__all__ = [
    "div_round_half_up",
    "month_start_date",
    "month_start_ts",
    "seeded_uniform",
    "weighted_choice",
]

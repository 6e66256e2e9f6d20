"""Exact decimal money rules shared by both payout reports.

Rates are decimal literals, never Python floats: a float literal would turn
the whole expression into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(19,5)"

# Share of an order's total kept as the processing fee, and share of tips paid
# to the courier.
PROCESSING_FEE_RATE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")

# Courier pay tiers: (upper bound of the monthly mean rating, exclusive;
# percent of each delivery's order sum; floor per delivery). The last tier has
# no upper bound. Percents share one scale so a CASE over them never rounds.
COURIER_TIERS = (
    (Decimal("4"), Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    (None, Decimal("0.10"), Decimal("200")),
)


def dec(value: Decimal | str) -> Column:
    return F.lit(Decimal(value))


def measure(col: Column) -> Column:
    """Cast to the mart's decimal(19,5)."""
    return col.cast(MEASURE_TYPE)


def processing_fee(total: Column) -> Column:
    return total * dec(PROCESSING_FEE_RATE)


def restaurant_reward(total: Column, bonus_paid: Column) -> Column:
    """What the restaurant is owed; negative when bonuses exceed 75% of the bill."""
    return total - bonus_paid - processing_fee(total)


def tier_index(rating_sum: Column, deliveries: Column) -> Column:
    """0-3: which tier a group's exact mean rating falls in.

    Compares ``rating_sum < bound * deliveries`` in exact decimals, so a mean of
    4.89999 stays below 4.9 (a rounded average would not).
    """
    expr = F.lit(len(COURIER_TIERS) - 1)
    tenths = rating_sum.cast("bigint") * F.lit(10)
    for i in reversed(range(len(COURIER_TIERS) - 1)):
        bound_tenths = int(COURIER_TIERS[i][0] * 10)
        expr = F.when(tenths < F.lit(bound_tenths) * deliveries, F.lit(i)).otherwise(expr)
    return expr


def tier_pick(index: Column, values: list[Column]) -> Column:
    """Choose ``values[index]``."""
    expr = values[-1]
    for i in reversed(range(len(values) - 1)):
        expr = F.when(index == i, values[i]).otherwise(expr)
    return expr


def delivery_pay(total_sum: Column, tier: int) -> Column:
    """Pay for one delivery in a tier: the percent of its order sum, at least the floor."""
    _, percent, floor = COURIER_TIERS[tier]
    return F.greatest(total_sum * dec(percent), dec(floor).cast("decimal(19,4)"))


def mean_rating(rating_sum: Column, deliveries: Column) -> Column:
    """Mean rating rounded half-up to 5 places, from an exact division."""
    # floor((2 * 10^5 * sum + n) / 2n) is the half-up rounding of sum / n at 5
    # places; the remainder is removed first so the division is exact.
    scaled = rating_sum.cast("bigint") * F.lit(200000) + deliveries.cast("bigint")
    divisor = deliveries.cast("bigint") * F.lit(2)
    whole = (scaled - F.pmod(scaled, divisor)).cast("decimal(38,0)") / divisor.cast("decimal(38,0)")
    return (whole.cast("decimal(30,0)") / F.lit(Decimal(100000))).cast(MEASURE_TYPE)

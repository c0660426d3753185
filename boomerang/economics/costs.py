"""Cost assumptions and the net gain formula for each policy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from boomerang.evaluation.thresholds import ALL_CUSTOMERS
from boomerang.functions.numbers import ratio


@dataclass(frozen=True)
class Costs:
    """Cost assumptions, with amounts in rupees. Any field can be a Column to evaluate a different scenario per row.

    Every gain is linear in three aggregates over the flagged orders: `flagged_count`, `flagged_returns`
    and `kept_value` (the value of those not returned). A single pass over the orders is therefore
    enough to evaluate any number of scenarios.
    """

    return_cost: float | Column = 1150.0
    call_cost: float | Column = 45.0
    # The fraction of returns that a confirmation call prevents.
    prevention_rate: float | Column = 0.35
    # The fraction of held orders that customers cancel, and the margin lost on one that would not have been returned.
    cancel_rate: float | Column = 0.12
    margin: float | Column = 0.15
    monthly_orders: float | Column = 700.0

    def call_gain(self) -> Column:
        """Compute the savings from returns prevented by calls, minus the cost of the calls."""
        return self.prevented_cost() - self.call_cost * col("flagged_count")

    def hold_gain(self) -> Column:
        """Compute the savings from returns avoided by cancellations, minus the margin lost on other cancellations."""
        return self.cancel_rate * (
            self.return_cost * col("flagged_returns") - self.margin * col("kept_value")
        )

    def hold_call_gain(self) -> Column:
        """Compute the net gain from holding and calling. Calls only prevent returns on orders that aren't cancelled."""
        call_savings = (1 - self.cancel_rate) * self.prevented_cost()
        return self.hold_gain() + call_savings - self.call_cost * col("flagged_count")

    def prevented_cost(self) -> Column:
        """Compute the cost of the returns that calls prevent."""
        return self.prevention_rate * self.return_cost * col("flagged_returns")

    def break_even(self) -> Column:
        """Compute the return probability at which a call breaks even."""
        return lit(self.call_cost / (self.prevention_rate * self.return_cost))

    def monthly(self, total: Column | str) -> Column:
        """Scale a total over `order_count` orders to a typical month."""
        total = col(total) if isinstance(total, str) else total
        return ratio(total * self.monthly_orders, "order_count", if_empty=0)


@dataclass(frozen=True)
class Policy:
    """An action's gain function and the membership flag of the orders it applies to."""

    gain: Callable[[Costs], Column]
    audience: str


# Ties go to the policy listed first.
POLICIES = {
    "call": Policy(Costs.call_gain, ALL_CUSTOMERS),
    "hold": Policy(Costs.hold_gain, ALL_CUSTOMERS),
    "hold_call": Policy(Costs.hold_call_gain, ALL_CUSTOMERS),
    "call_non_members": Policy(Costs.call_gain, "N"),
    "hold_non_members": Policy(Costs.hold_gain, "N"),
}

"""Daily fraud limits and the alert cooldown, shared by the batch and streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column


@dataclass(frozen=True)
class FraudLimits:
    """Count and amount thresholds per account and UTC day, and the minimum interval between an account's alerts.

    `mark_lifetime` is the TTL of an account's last-alert timestamp in the cooldown store.
    """

    count: int = 1
    amount: Decimal = Decimal(10_000)
    cooldown: timedelta = timedelta(hours=24)
    mark_lifetime: timedelta = timedelta(hours=48)

    def __post_init__(self) -> None:
        if self.count < 0:
            raise ValueError("the count limit cannot be negative")
        if self.mark_lifetime < self.cooldown:
            raise ValueError(
                "marks must live at least as long as the cooldown they enforce"
            )

    def passed_by(self, count: Column, amount: Column) -> Column:
        """Return whether `count` or `amount` strictly exceeds its limit."""
        return (count > self.count) | (amount > self.amount)


DEFAULT_LIMITS = FraudLimits()

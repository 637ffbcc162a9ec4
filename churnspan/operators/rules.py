"""Business rules for building the customer mart."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MartRules:
    """Parameters that define a valid purchase, the onboarding window and churn.

    ``undone_statuses`` identify reversed purchases. Matching is exact, including case and whitespace.
    Onboarding runs from ``lookback_days`` before the first valid purchase through ``window_days`` after it.
    If ``lookback_days`` is None, all earlier page events and cancelled items are included.
    ``night_hours`` are hours of the day in UTC. ``first_day_hours`` is the exclusive upper bound of the first day.
    A buyer enters the mart ``followup_days`` after the first purchase, and is labelled as churned after
    ``inactive_days`` without a purchase.
    """

    undone_statuses: tuple[str, ...] = ("Cancelled", "Returned")
    window_days: int = 30
    lookback_days: int | None = None
    night_hours: tuple[int, ...] = (0, 1, 2, 3, 4)
    first_day_hours: int = 25
    inactive_days: int = 90
    followup_days: int = 90

    def __post_init__(self):
        days = (
            self.window_days,
            self.lookback_days or 0,
            self.inactive_days,
            self.followup_days,
        )
        if min(*days, self.first_day_hours) < 0 or not set(self.night_hours) <= set(
            range(24)
        ):
            raise ValueError(f"Rules out of range: {self}")


DEFAULT_RULES = MartRules()

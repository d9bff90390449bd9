"""User-configurable settings and their defaults."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from tidebook.errors import ConfigurationError


@dataclass(frozen=True)
class ChartSettings:
    """Baseline date, rolling mean window in rows, and lookback in years for recent charts."""

    anchor: date = date(2017, 6, 1)
    window: int = 4
    years: int = 5

    def __post_init__(self) -> None:
        if self.window < 1 or self.years < 1:
            raise ConfigurationError("window and years must be at least 1")


@dataclass(frozen=True)
class Tolerance:
    """Allowed gap between component sum and total: ``absolute + relative * |total|`` dollars."""

    absolute: Decimal = Decimal("1000")
    relative: Decimal = Decimal("0.005")


@dataclass(frozen=True)
class RetryPolicy:
    """Timeout in seconds, maximum attempts per request, and exponential backoff base."""

    timeout: float = 60
    attempts: int = 3
    backoff: float = 1.5

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ConfigurationError("attempts must be at least 1")

    def pause_after(self, attempt: int) -> float:
        """Return the backoff delay in seconds after the given failed attempt (1-based)."""
        return float(self.backoff**attempt)

    def waited_before(self, attempt: int) -> float:
        """Return the cumulative backoff in seconds before the given attempt starts."""
        return float(
            sum(self.pause_after(prior_attempt) for prior_attempt in range(1, attempt))
        )


DEFAULT_CHART_SETTINGS = ChartSettings()
DEFAULT_TOLERANCE = Tolerance()
DEFAULT_RETRY_POLICY = RetryPolicy()

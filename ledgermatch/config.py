"""Parameters of the reconciliation, with the business defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReconConfig:
    """Every tunable threshold of the reconciliation in one place.

    The defaults are the business rules: a payment matches a deposit within
    three calendar days when the amounts differ by at most the larger of $1 and
    1% of the expected amount; a month is within tolerance when bank and ledger
    totals differ by at most $100; five fraud rules fire at fixed thresholds; the
    risk-flag export holds at most 200,000 rows.
    """

    match_days: int = 3
    abs_tol: float = 1.00
    rel_tol: float = 0.01
    monthly_tol: float = 100.0
    high_amount: float = 5000.0
    high_velocity: float = 0.80
    geo_anomaly: float = 0.80
    spend_deviation: float = 0.80
    rapid_repeat: float = 30.0
    high_tier_rules: int = 3
    medium_tier_rules: int = 2
    sample_rows: int = 200_000
    sample_seed: int = 42
    # A (day, amount) cell of the tolerance join is split into blocks of this many
    # payments by this many deposits once it holds more pairs than one such block.
    hot_cell_rows: int = 20_000

    def __post_init__(self) -> None:
        if self.match_days < 0:
            raise ValueError("match_days must be >= 0")
        if self.abs_tol < 0 or self.rel_tol < 0:
            raise ValueError("tolerances must be >= 0")
        if self.sample_rows < 0:
            raise ValueError("sample_rows must be >= 0")

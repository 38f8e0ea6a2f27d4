"""Generation settings shared by every table generator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Month weights of the seasonal day sampler, January to December: spring and autumn are busiest.
SEASONAL_MONTH_WEIGHTS = (0.7, 0.7, 1.4, 1.4, 1.0, 0.9, 0.8, 0.8, 1.0, 1.4, 1.3, 0.6)

# Base row counts at scale 1, per generated table.
BASE_ROWS = {
    "dim_customers": 500_000,
    "dim_vehicles": 600_000,
    "fact_work_orders": 5_000_000,
    "fact_work_order_items": 15_000_000,
    "fact_sales_transactions": 30_000_000,
    "fact_sales_items": 90_000_000,
    "fact_invoices": 35_000_000,
    "fact_payments": 35_000_000,
    "fact_inventory_movements": 50_000_000,
    "fact_appointments": 5_000_000,
    "fact_purchase_orders": 500_000,
    "fact_purchase_order_items": 2_000_000,
    "fact_customer_feedback": 2_000_000,
    "fact_loyalty_program": 500_000,
    "fact_employee_schedules": 3_000_000,
}

SUPPLIER_ROWS = 300


@dataclass(frozen=True)
class GenConfig:
    """Immutable settings of one warehouse build.

    ``scale`` multiplies the base row counts; every value is a pure function of
    ``(seed, tag, key)``, so the same config gives the same rows on any cluster shape.
    ``rows_per_partition`` sizes the ``spark.range`` splits of generated facts.
    """

    scale: float = 0.01
    seed: int = 42
    start: dt.date = dt.date(2020, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)  # exclusive
    month_weights: tuple = SEASONAL_MONTH_WEIGHTS
    rows_per_partition: int = 2_000_000
    chain_name: str = "MotoPunkt"
    chain_domain: str = "motopunkt.example"
    base_rows: dict = field(default_factory=lambda: dict(BASE_ROWS))

    def __post_init__(self):
        if not self.scale > 0:
            raise ValueError(f"scale must be positive, got {self.scale}")
        if self.end <= self.start:
            raise ValueError("end must be after start")
        if len(self.month_weights) != 12 or any(w < 0 for w in self.month_weights):
            raise ValueError("month_weights needs 12 non-negative weights")

    def rows(self, table: str) -> int:
        """``floor(base * scale)`` computed exactly (no float drift such as 62,999,999)."""
        from fractions import Fraction

        return int(Fraction(self.base_rows[table]) * Fraction(str(self.scale)))

    def partitions_for(self, n: int) -> int:
        return max(1, -(-n // self.rows_per_partition))

    def with_(self, **kw) -> "GenConfig":
        return replace(self, **kw)

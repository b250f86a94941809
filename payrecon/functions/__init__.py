"""Column expressions shared by the operators: exact percentages, money totals and
the posting rules (commission rate by tier, commission, net payout, status)."""

from payrecon.functions.metrics import (
    DEFAULT_RATE,
    STATUSES,
    TIER_RATES,
    count_status,
    discrepancy_value,
    money_sum,
    percent,
    status_is,
)
from payrecon.functions.posting import (
    commission_amount,
    commission_rate_for_tier,
    net_payout,
    posting_status,
    sale_month,
    utc_date,
)

__all__ = [
    "DEFAULT_RATE",
    "STATUSES",
    "TIER_RATES",
    "commission_amount",
    "commission_rate_for_tier",
    "count_status",
    "discrepancy_value",
    "money_sum",
    "net_payout",
    "percent",
    "posting_status",
    "sale_month",
    "status_is",
    "utc_date",
]

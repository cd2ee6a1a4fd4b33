"""Domain constants of the monitoring rules.

The values are the defaults of the detection rules and reports; operators take
them as keyword arguments so a compliance team can tune them per deployment.
"""

from __future__ import annotations

# Transaction types that count as cash for the cash rules.
CASH_TYPES: tuple[str, ...] = ("Cash Deposit", "Cash Withdrawal")

# Counterparty countries treated as high-risk jurisdictions.
HIGH_RISK_COUNTRIES: tuple[str, ...] = ("Cayman Islands", "Panama", "Nigeria")

# Round cash amounts (CAD) that trigger the round-amount rule.
ROUND_AMOUNTS: tuple[int, ...] = (5000, 10000, 15000, 20000, 25000, 50000)

# Large cash transaction reporting threshold and the structuring window below it.
REPORTING_THRESHOLD = 10000
STRUCTURING_WINDOW = 500

# Amount above which a high-risk-jurisdiction transaction is flagged.
HIGH_RISK_AMOUNT_FLOOR = 5000

# Alert amount above which an alert counts as high value.
HIGH_VALUE_ALERT = 10000

# Flag reasons, in the order the rules are tried (first match wins).
REASON_ROUND_AMOUNT = "ROUND_AMOUNT_CASH"
REASON_STRUCTURING = "STRUCTURING"
REASON_HIGH_RISK = "HIGH_RISK_JURISDICTION"

# Alert statuses.
STATUS_ESCALATED = "Escalated to FINTRAC"
STATUS_UNDER_REVIEW = "Under Review"
STATUS_CLOSED = "Closed - No Action"

# Risk score points: onboarding rating base, PEP, and the caps of the
# behaviour, jurisdiction and escalation parts.
RATING_BASE_POINTS = {"Low": 10, "Medium": 40, "High": 70}
PEP_POINTS = 20
BEHAVIOUR_CAP = 30
JURISDICTION_POINTS_PER_TXN = 3
JURISDICTION_CAP = 15
ESCALATION_POINTS_PER_ALERT = 10
ESCALATION_CAP = 20
SCORE_CAP = 100

# Risk tiers in ascending order.
RISK_TIERS: tuple[str, ...] = ("Low", "Medium", "High", "Critical")

# Rolling velocity defaults.
VELOCITY_WINDOW_DAYS = 7
VELOCITY_THRESHOLD_COUNT = 5

# Interquartile-range fences of the amount outlier rule.
IQR_LOWER = 1.5
IQR_UPPER = 3.0

# Drift monitoring: PSI bins and thresholds, and relative-change thresholds
# per metric (WARNING at the threshold, CRITICAL above twice it).
PSI_BUCKETS = 10
PSI_WARNING = 0.2
PSI_CRITICAL = 0.3
PSI_ZERO_SHARE = 0.0001
DRIFT_THRESHOLDS: tuple[tuple[str, float], ...] = (
    ("flag_rate", 0.05),
    ("structuring_rate", 0.30),
    ("amount_mean", 0.20),
)

# Service paging limits.
MAX_PAGE_SIZE = 100
DEFAULT_TXN_PAGE_SIZE = 25
DEFAULT_ALERT_PAGE_SIZE = 50

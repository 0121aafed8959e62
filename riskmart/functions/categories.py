"""Expressions that bin amounts, hours and balance changes into categorical bands."""

from riskmart.functions.calendar import period_of_day

# Exclusive upper bound of each amount band; the unbounded top band is VERY_HIGH.
AMOUNT_BANDS = {"MICRO": 1_000, "LOW": 50_000, "MEDIUM": 200_000, "HIGH": 1_000_000}
# Labels for the six-hour periods of the day, as used in association rules.
TIME_BANDS = ("LATE_NIGHT", "MORNING", "AFTERNOON", "EVENING")


def amount_band(amount: str) -> str:
    """Bin an amount into a band. Null, negative and NaN amounts fall through to VERY_HIGH."""
    when_clauses = (
        f"WHEN {amount} >= 0 AND {amount} < {bound} THEN '{name}'"
        for name, bound in AMOUNT_BANDS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'VERY_HIGH' END"


def time_band(step: str) -> str:
    return period_of_day(step, TIME_BANDS)


def balance_direction(delta: str) -> str:
    """Classify the direction of a balance change. A null or NaN delta maps to UNCHANGED."""
    return f"CASE signum({delta}) WHEN -1 THEN 'DECREASE' WHEN 1 THEN 'INCREASE' ELSE 'UNCHANGED' END"


def depletion_band(old_balance: str, new_balance: str) -> str:
    """Classify how much an account was depleted. Both balances must be non-negative."""
    return f"""CASE
        WHEN {old_balance} = 0 THEN IF({new_balance} = 0, 'ZERO_BALANCE', 'DEPOSIT')
        WHEN {new_balance} = 0 THEN 'FULL_DRAIN'
        WHEN {new_balance} <= {old_balance} * 0.1D THEN 'HEAVY_DRAIN'
        ELSE 'PARTIAL' END"""


def label_name(label: str) -> str:
    """Map a label to FRAUD or LEGIT. A null label stays null and is never treated as legitimate."""
    return (
        f"CASE WHEN {label} = 1 THEN 'FRAUD' WHEN {label} IS NOT NULL THEN 'LEGIT' END"
    )

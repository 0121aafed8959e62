"""Domain types, constants and validation helpers shared by all jobs."""

from typing import NamedTuple


class TransactionType(NamedTuple):
    type_key: int
    type_name: str
    type_code: str
    risk_weight: float
    is_cashout: bool
    description: str


# Seed rows for the transaction type dimension of a new warehouse.
STANDARD_TYPES = (
    TransactionType(
        1, "PAYMENT", "PM", 0.125, False, "A customer settles a merchant's bill"
    ),
    TransactionType(
        2, "TRANSFER", "TF", 0.75, False, "Money moves between two wallets"
    ),
    TransactionType(
        3, "CASH_OUT", "CO", 0.875, True, "An agent exchanges wallet money for notes"
    ),
    TransactionType(4, "DEBIT", "DB", 0.25, False, "Wallet money is sent on to a bank"),
    TransactionType(
        5, "CASH_IN", "CI", 0.0625, False, "An agent exchanges notes for wallet money"
    ),
)
TYPE_NAMES = tuple(tx_type.type_name for tx_type in STANDARD_TYPES)

# Event time is measured in steps; a step is a 1-based hour index.
MAX_VALID_STEP = 100_000

# Sources have no transaction id, so these columns form the deduplication key for replayed transactions.
SIGNATURE_COLUMNS = (
    "step_number",
    "type_name",
    "amount",
    "orig_balance_delta",
    "dest_balance_delta",
    "is_fraud_actual",
)


class InsufficientDataError(Exception):
    """Raised when a training or mining job has too little data to produce a meaningful result."""


def require_between(name: str, value: float, low: float, high: float) -> None:
    """Raise ``ValueError`` if a setting is outside ``[low, high]``."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, not {value}")


def require_one_of(name: str, value: object, choices) -> None:
    """Raise ``ValueError`` if a setting is not in ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")

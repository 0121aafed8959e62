"""The eight model features. Labels, accounts, time and previous predictions are deliberately excluded."""

from riskmart.domain import TYPE_NAMES

MONEY_FEATURES = ("amount", "orig_balance_delta", "dest_balance_delta")

# Maps each feature name, as stored in saved models, to its expression over a transaction or a fact joined to its type.
FEATURES = {name: name for name in MONEY_FEATURES} | {
    f"type_{name}": f"IF(type_name = '{name}', 1D, 0D)" for name in TYPE_NAMES
}

"""Decision tree impurity measures, computed from the fraction of fraud in a node."""


def gini(share: str) -> str:
    return f"(2 * {share} * (1 - {share}))"


def entropy(share: str) -> str:
    """Return binary entropy in bits. Spark's ``log2(0)`` is null, so a pure node coalesces to 0."""
    return f"coalesce(-{share} * log2({share}) - (1 - {share}) * log2(1 - {share}), 0)"


IMPURITIES = {"gini": gini, "entropy": entropy}


def weighted_impurity(criterion: str, fraud_weight: str, legit_weight: str) -> str:
    """Return a node's impurity multiplied by its total weight, or 0 for an empty node."""
    total_weight = f"({fraud_weight} + {legit_weight})"
    return f"coalesce({total_weight} * {IMPURITIES[criterion](f'try_divide({fraud_weight}, {total_weight})')}, 0)"

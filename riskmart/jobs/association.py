"""Mine the top association rules from the warehouse and log them as a run."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmart.domain import InsufficientDataError
from riskmart.jobs.runs import MiningInput, log_run, new_run_id
from riskmart.operators.rules import (
    MEASURES,
    RuleSettings,
    count_baskets,
    get_top_rules,
)
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize

MIN_ROWS = 20


class AssociationRun(NamedTuple):
    rules: DataFrame
    report: dict


def mine_rules(
    warehouse: Warehouse, settings: RuleSettings | None = None
) -> AssociationRun:
    """Mine the top 30 rules and save a report, even if no rules match.

    Raises ``InsufficientDataError`` without saving anything if the mining input has fewer than 20 rows.
    """
    settings = settings or RuleSettings()
    with warehouse.load() as load:
        mining_input = MiningInput.of(warehouse)
        quality = mining_input.quality()
        if quality["unique_rows"] < MIN_ROWS:
            raise InsufficientDataError(f"Mining rules needs {MIN_ROWS} mining rows")
        rules_df = materialize(
            get_top_rules(count_baskets(mining_input.rows), settings)
        )
        ranked_rules = sorted(rules_df.collect(), key=lambda rule: rule.rank_no)
        results = {
            "settings": asdict(settings),
            "quality": quality,
            "matching_rules": ranked_rules[0].matching_rules if ranked_rules else 0,
            "rules": [
                {name: rule[name] for name in ("rule_id", *MEASURES)}
                for rule in ranked_rules
            ],
        }
        return AssociationRun(
            rules_df, log_run(load, new_run_id("rules"), "association", results)
        )

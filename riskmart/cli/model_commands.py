"""Commands for model training and data mining."""

from argparse import Namespace

from pyspark.sql import SparkSession

from riskmart.cli.common import (
    add_command,
    add_settings_arguments,
    print_json,
    parse_settings,
)
from riskmart.jobs import association, clustering, runs, training
from riskmart.jobs.model_card import build_model_card
from riskmart.operators.rules import RuleSettings
from riskmart.operators.training import TreeSettings
from riskmart.sources.warehouse import Warehouse


def register(subparsers) -> None:
    train_parser = add_command(subparsers, "train", _train, "warehouse")
    add_settings_arguments(train_parser, TreeSettings())
    for parser in (
        train_parser,
        add_command(subparsers, "restore", _restore, "warehouse"),
    ):
        parser.add_argument(
            "--model-folder", help="by default a folder inside the warehouse"
        )
    add_command(subparsers, "activate", _activate, "warehouse").add_argument(
        "run_id", nargs="?"
    )
    add_command(subparsers, "model-card", _show_model_card, "warehouse")
    add_command(subparsers, "cluster", _cluster, "warehouse").add_argument(
        "-k", type=int, default=3
    )
    add_settings_arguments(
        add_command(subparsers, "rules", _mine_rules, "warehouse"), RuleSettings()
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate, save and activate a decision tree for fraud detection."""
    settings = parse_settings(options, TreeSettings)
    print_json(
        training.train(
            Warehouse(spark, options.warehouse), settings, options.model_folder
        ).report
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the latest run's saved model, or retrain if it is stale or unreadable."""
    action, tree = training.restore_or_train(
        Warehouse(spark, options.warehouse), options.model_folder
    )
    print_json({"action": action, "model_version": tree and tree.version})


def _activate(spark: SparkSession, options: Namespace) -> None:
    """Activate an earlier run's model for scoring, or revert to the latest if no run id is given."""
    runs.activate(Warehouse(spark, options.warehouse), options.run_id)


def _show_model_card(spark: SparkSession, options: Namespace) -> None:
    """Show the active model's version, holdout metrics and train/test split, without training or scoring."""
    print_json(build_model_card(Warehouse(spark, options.warehouse)).first().asDict())


def _cluster(spark: SparkSession, options: Namespace) -> None:
    """Cluster transactions by behaviour and save the assignments."""
    print_json(
        clustering.cluster_transactions(
            Warehouse(spark, options.warehouse), options.k
        ).report
    )


def _mine_rules(spark: SparkSession, options: Namespace) -> None:
    """Mine and save the top association rules."""
    settings = parse_settings(options, RuleSettings)
    print_json(
        association.mine_rules(Warehouse(spark, options.warehouse), settings).report
    )

"""Delivery-delay analytics and prediction for online marketplaces, on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from latecast.models import tuning
from latecast.models.boosting import FINAL_BOOSTING, BoostedTrees
from latecast.models.examples import build_final_dataset
from latecast.plans.end_to_end import run_all_stages, summarize_stages
from latecast.plans.etl import run_etl, write_consolidated
from latecast.plans.exploration import run_exploration
from latecast.plans.ingest import Staging
from latecast.plans.model_report import write_model_report
from latecast.plans.processing import Processed, write_processed
from latecast.plans.refresh import ConsolidatedStore
from latecast.plans.scoring import Forecaster, export_scores
from latecast.plans.training import (
    compare_exploratory_models,
    compare_final_models,
    tune_final_model,
)
from latecast.queries.catalog import all_queries
from latecast.session import build_session
from latecast.sources.shop import Shop
from latecast.sources.tables import read_table, write_table


def ingest(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Load a batch of CSV files into source tables, skipping datasets that are already loaded."""
    staging = Staging(spark, output)
    staging.ingest(delivery)
    return staging.column_summary()


def etl(
    spark: SparkSession, delivery: str, output: str, staging: str | None = None
) -> None:
    """Load a batch of CSV files and write the consolidated table."""
    run_etl(spark, delivery, output, staging)


def consolidate(spark: SparkSession, tables: str, output: str) -> None:
    """Join the source tables and write the consolidated table."""
    write_consolidated(Shop.from_folder(spark, tables), output)


def explore(spark: SparkSession, consolidated: str, output: str) -> None:
    """Write data profiles and late-rate reports for a consolidated table."""
    run_exploration(read_table(spark, consolidated), output)


def features(spark: SparkSession, consolidated: str, output: str) -> None:
    """Write the processed table that the final models train on."""
    write_processed(read_table(spark, consolidated), output)


def compare_exploratory(
    spark: SparkSession,
    consolidated: str,
    trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
) -> DataFrame:
    """Compare the candidate classifiers on the exploratory features."""
    return compare_exploratory_models(read_table(spark, consolidated), trees, trials)


def compare_final(
    spark: SparkSession, processed: str, trees: int | None = None
) -> DataFrame:
    """Compare the candidate classifiers on the final features."""
    return compare_final_models(read_table(spark, processed), trees)


def _load_and_validate_training_data(
    spark: SparkSession, processed: str, model: str
) -> Processed:
    """Read the processed table, failing fast before a long fit if it is empty or the model path is in use."""
    Forecaster.require_vacant(spark, model)
    processed_table = Processed.read(spark, processed)
    if processed_table.rows.isEmpty():
        raise ValueError(f"There are no delivered items to train on in {processed}")
    return processed_table


def train(
    spark: SparkSession, processed: str, model: str, trees: int | None = None
) -> None:
    """Fit the final model with its tuned hyperparameters and save it with its best threshold."""
    processed_table = _load_and_validate_training_data(spark, processed, model)
    dataset = build_final_dataset(processed_table.rows)
    fitted_model = BoostedTrees.fit(
        dataset.training_set(), FINAL_BOOSTING.at_most(trees)
    )
    Forecaster.around(fitted_model, processed_table).with_best_threshold(
        dataset.test
    ).save(spark, model)


def tune(
    spark: SparkSession,
    processed: str,
    model: str,
    trees: int | None = None,
    trials: int = tuning.HOLDOUT_TRIALS,
) -> DataFrame:
    """Tune the final model's hyperparameters and save the best model with its best threshold."""
    processed_table = _load_and_validate_training_data(spark, processed, model)
    dataset = build_final_dataset(processed_table.rows)
    search = tune_final_model(dataset, trees, trials)
    Forecaster.around(search.winner, processed_table).with_best_threshold(
        dataset.test
    ).save(spark, model)
    return search.table(spark)


def evaluate(spark: SparkSession, processed: str, model: str, output: str) -> DataFrame:
    """Write a saved model's test metrics, curves, feature importances and attributions."""
    return write_model_report(
        read_table(spark, processed), Forecaster.load(spark, model).model, output
    )["scorecard"]


def export(spark: SparkSession, processed: str, model: str, output: str) -> None:
    """Export every processed item with its delay probability as CSV."""
    export_scores(
        read_table(spark, processed), Forecaster.load(spark, model).model, output
    )


def forecast(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str,
    threshold: float | None = None,
) -> None:
    """Write a delay probability for every undelivered item."""
    forecaster = Forecaster.load(spark, model)
    if threshold is not None:
        forecaster = replace(forecaster, threshold=threshold)
    write_table(forecaster.score_open_items(Shop.from_folder(spark, tables)), output)


def run(
    spark: SparkSession, tables: str, output: str, trees: int | None = None
) -> DataFrame:
    """Run all stages from the source tables to the scored export, skipping completed stages."""
    return summarize_stages(
        run_all_stages(spark, tables, output, FINAL_BOOSTING.at_most(trees))
    )


def refresh(spark: SparkSession, tables: str, changes: str, output: str) -> DataFrame:
    """Merge new deliveries and reviews into a consolidated store, creating it on the first run."""
    catalog = Shop.from_folder(spark, tables)
    updates = Shop.from_folder(spark, changes)
    store = ConsolidatedStore(spark, output)
    store.create(catalog)
    store.merge(catalog, updates["shop_orders"], updates["order_reviews"])
    return store.read().groupBy("change_kind").count()


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    trees: int | None = None,
    trials: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a predefined query. With --output, its result and any artifacts are written there."""
    query_fn = all_queries()[name]
    query_params = inspect.signature(query_fn).parameters
    cli_options = {"trees": trees, "trials": trials, "files_per_batch": files_per_batch}
    options = {
        option: value for option, value in cli_options.items() if value is not None
    }
    if unsupported_flags := [
        _to_cli_flag(option) for option in options if option not in query_params
    ]:
        raise ValueError(f"{name} takes no {' or '.join(unsupported_flags)}")
    result_df = query_fn(
        spark,
        tables,
        **options,
        **({"output": output} if "output" in query_params else {}),
    )
    return result_df if output is None else write_table(result_df, f"{output}/result")


COMMANDS: Sequence[Callable[..., DataFrame | None]] = (
    ingest,
    etl,
    consolidate,
    explore,
    features,
    compare_exploratory,
    compare_final,
    train,
    tune,
    evaluate,
    export,
    forecast,
    run,
    refresh,
    query,
)

# argparse settings for each command parameter. Parameters with a default become optional flags.
_ARGUMENTS = {
    "delivery": {"help": "folder of CSV files, or one with a source_files table"},
    "staging": {
        "help": "folder for the typed tables and the quarantine (default: beside the output)"
    },
    "tables": {"help": "folder of the source tables"},
    "changes": {
        "help": "folder with new rows of shop_orders and order_reviews; earlier ones must be in tables"
    },
    "consolidated": {"help": "path of a consolidated table"},
    "processed": {"help": "path of a processed table"},
    "model": {"help": "folder of a stored model"},
    "output": {"help": "where to write"},
    "name": {
        "help": "one of the queries listed below",
        "choices": sorted(all_queries()),
        "metavar": "name",
    },
    "trees": {"help": "fit no more trees than this, for a quick run", "type": int},
    "trials": {
        "help": "number of settings to try (default: 25 with cross-validation, else 50)",
        "type": int,
    },
    "files_per_batch": {
        "help": "most files in one batch of a stream (default: all that wait)",
        "type": int,
    },
    "threshold": {
        "help": "probability from which an item is called late (default: the stored one)",
        "type": float,
    },
}
_MAX_DISPLAY_ROWS = 50


def _to_cli_flag(param_name: str) -> str:
    return f"--{param_name.replace('_', '-')}"


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="latecast", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, or else all local cores)",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name, **_ARGUMENTS[param.name])
            else:
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    default=param.default,
                    **_ARGUMENTS[param.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of the DataFrame it returns, if any."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latecast").setLevel(logging.INFO)

    spark_conf = {
        key: value
        for key, _, value in (entry.partition("=") for entry in args.pop("conf"))
    }
    spark = build_session(args.pop("master"), spark_conf)
    command = args.pop("command")
    result_df = command(spark, **args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)

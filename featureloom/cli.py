"""Command-line interface: run any job by name, or audit, attach or drop a store."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from featureloom.functions.times import now
from featureloom.plans import (
    models,
    monitoring,
    sales,
    selection,
    serving,
    store,
    streams,
    transactions,
    transforms,
)
from featureloom.plans.defaults import DEFAULT_AS_OF
from featureloom.schemas import STRING, schema_of
from featureloom.session import get_session
from featureloom.sources.datasets import create_local_df
from featureloom.store.feature_store import FeatureStore
from featureloom.store.setup import audit

_JOB_MODULES = (
    store,
    transactions,
    sales,
    serving,
    monitoring,
    transforms,
    selection,
    models,
    streams,
)
_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    dict: json.loads,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def verify(
    spark: SparkSession, location: str, *, namespace: str | None = None
) -> DataFrame:
    """Report whether a store's namespace, tables and views exist in the catalog. Read-only."""
    return audit(FeatureStore(spark, location, namespace))


def attach(
    spark: SparkSession, location: str, *, namespace: str | None = None
) -> DataFrame:
    """Register an existing store in the catalog and return the same report as verify."""
    return audit(FeatureStore(spark, location, namespace).attach())


def drop(
    spark: SparkSession, location: str, *, namespace: str | None = None
) -> DataFrame:
    """Drop a store's views, tables and namespace, and list the folders that may now be deleted."""
    orphaned_folders = FeatureStore(spark, location, namespace).drop()
    return create_local_df(spark, zip(orphaned_folders), schema_of(folder=STRING))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    commands = {"verify": verify, "attach": attach, "drop": drop} | discover_jobs()
    options = vars(_build_parser(commands).parse_args(argv))
    command = commands[options.pop("command")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("featureloom").setLevel(logging.INFO)
    result_df = command(get_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)


def _build_parser(
    commands: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(prog="featureloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in commands.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--result", help="write the returned rows to a new Parquet folder"
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=_resolve_default(parameter),
                    help=(
                        "default: now"
                        if parameter.default is DEFAULT_AS_OF
                        else "default: %(default)s"
                    ),
                    **_argparse_options(parameter.annotation),
                )
            else:
                subparser.add_argument(parameter.name)
    return parser


def _resolve_default(parameter: inspect.Parameter) -> Any:
    """Return the default, replacing ``DEFAULT_AS_OF`` with the current time (None if optional)."""
    if parameter.default is not DEFAULT_AS_OF:
        return parameter.default
    return None if NoneType in get_args(parameter.annotation) else now()


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type annotation."""
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*"}
    return {"type": _ARG_PARSERS.get(annotation, annotation)}

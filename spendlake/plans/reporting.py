"""Discover reports and run them against a lake's stored layers.

Inputs are injected based on the report's parameter names:

    star, fact   the registered gold tables
    silver       the silver table
    raw          the bronze extract that silver was built from
    lines        that extract converted to silver rows, with the action as a string
"""

from collections.abc import Callable, Mapping
from datetime import date
from fractions import Fraction
from inspect import Parameter, getmembers, getmodule, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators.silver import to_silver, with_action
from spendlake.operators.star import Star
from spendlake.plans.chains import Lake
from spendlake.reports import (
    audit,
    budget,
    consistency,
    estimates,
    identity,
    learning,
    questions,
    repairs,
    spellings,
)
from spendlake.sources.bronze import EXTRACT_DATE, read_day
from spendlake.sources.tables import MissingTableError

_REPORT_MODULES = (
    audit,
    budget,
    consistency,
    estimates,
    identity,
    learning,
    questions,
    repairs,
    spellings,
)
_OPTION_TYPES = (int, float, str, Fraction)


class OptionError(ValueError):
    """Raised when report options are missing, unknown or invalid."""


def _raw(spark: SparkSession, lake: Lake) -> DataFrame:
    day = lake.open_silver(spark).table.current().properties.get(EXTRACT_DATE)
    extract = read_day(spark, lake.bronze, date.fromisoformat(day)) if day else None
    if extract is None:
        raise MissingTableError(
            f"{lake.bronze} lacks the extract that silver was made from"
        )
    return extract


_LAYER_LOADERS: Mapping[str, Callable[[SparkSession, Lake], DataFrame | Star]] = {
    "star": lambda spark, lake: Star.from_catalog(spark, lake.gold_database),
    "fact": lambda spark, lake: Star.from_catalog(spark, lake.gold_database).fact,
    "silver": lambda spark, lake: lake.open_silver(spark).table.read(),
    "raw": _raw,
    "lines": lambda spark, lake: to_silver(with_action(_raw(spark, lake))),
}


def _is_supported_parameter(parameter: Parameter) -> bool:
    return parameter.name in _LAYER_LOADERS or parameter.annotation in _OPTION_TYPES


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the reports that take only layers and scalar options, keyed by name."""
    return {
        name: report
        for module in _REPORT_MODULES
        for name, report in getmembers(module, isfunction)
        if getmodule(report) is module
        and not name.startswith("_")
        and all(map(_is_supported_parameter, signature(report).parameters.values()))
    }


def run_report(
    spark: SparkSession, lake: Lake, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Run the named report. Options are passed as strings, e.g. {"year": "2025"}."""
    report = discover_reports()[name]
    parameters = signature(report).parameters
    layers = {
        key: _LAYER_LOADERS[key](spark, lake)
        for key in parameters
        if key in _LAYER_LOADERS
    }
    try:
        signature(report).bind(**layers, **options)
        parsed_options = {
            key: parameters[key].annotation(value) for key, value in options.items()
        }
    except (TypeError, ValueError) as error:
        raise OptionError(f"{name}: {error}") from error
    return report(**layers, **parsed_options)

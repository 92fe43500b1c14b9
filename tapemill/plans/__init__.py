"""Predefined plans over a directory of input datasets, each a function of (spark, data_dir).

Plans that write tables or checkpoints use a fresh warehouse under `spark.checkpoint.dir`.
A `NAME.sql` file next to a plan holds its DuckDB reference query; tests compare the two results.
The query reads datasets by name, and the trades decoded from their messages as `topic_trades` and
`frame_trades`.
"""

import inspect
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_OPTION_PARSERS = {
    str: str,
    int: int,
    datetime: datetime.fromisoformat,
    str | None: str,
    datetime | None: lambda text: datetime.fromisoformat(text) if text else None,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def catalog() -> dict[str, Plan]:
    """Discover all plans and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def get_plan_options(plan: Plan) -> dict[str, type]:
    """Return a plan's optional parameters, such as `symbol`, mapped to their types."""
    parameters = inspect.signature(plan).parameters.values()
    return {p.name: p.annotation for p in parameters if p.default is not p.empty}


def parse_options(plan: Plan, assignments: Iterable[str]) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for a plan."""
    option_types = get_plan_options(plan)
    raw_options = dict(assignment.split("=", 1) for assignment in assignments)
    if unknown := raw_options.keys() - option_types.keys():
        raise ValueError(
            f"{plan.__name__} takes {sorted(option_types)}, not {sorted(unknown)}"
        )
    return {
        name: _OPTION_PARSERS[option_types[name]](value)
        for name, value in raw_options.items()
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no SQL equivalent."""
    sql_file = files(plan.__module__) / f"{plan.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

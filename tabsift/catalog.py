"""Job discovery and the DuckDB reference queries that independently define job results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tabsift import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions defined in ``module`` that take ``spark, data_dir`` first."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def list_sql_files() -> dict[str, Path]:
    """Return SQL file paths by name. Each holds a job's reference query or a shared subquery."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_duckdb_sql(name: str) -> str:
    """Render the named query over the table views, inlining each ``{{other}}`` as a subquery."""
    template = list_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_duckdb_sql(match[1])}\n)", template
    )

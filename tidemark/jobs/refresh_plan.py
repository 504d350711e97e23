"""Rebuild catalog tables from their source views."""

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tidemark.operators.columns import union_by_position
from tidemark.sources.catalog import CatalogTable

log = logging.getLogger(__name__)


class RefreshFailed(Exception):
    """Raised when ``target`` fails to refresh. ``refreshed`` lists the tables already overwritten."""

    def __init__(self, target: str, refreshed: Sequence[str]) -> None:
        super().__init__(f"{target} could not be refreshed, and the plan stopped there")
        self.target = target
        self.refreshed = list(refreshed)


def refresh_tables(
    spark: SparkSession, plan: Mapping[str, Sequence[str]], database: str | None = None
) -> list[str]:
    """Overwrite each table in ``plan``, in order, with the union of its views, matching columns by position.

    Unqualified names are resolved in ``database``. If a view is missing, has a different column count or fails on
    read, its table is left unchanged and the plan is aborted. Returns the names of the refreshed tables.
    """

    def qualify_name(name: str) -> str:
        return f"{database}.{name}" if database and "." not in name else name

    if targets_without_views := [target for target, views in plan.items() if not views]:
        raise ValueError(f"No views are given for {', '.join(targets_without_views)}")
    refreshed = []
    for target, views in plan.items():
        table = CatalogTable(spark, qualify_name(target))
        try:
            table.replace(
                union_by_position(
                    [spark.table(qualify_name(view)) for view in views], table.schema
                )
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            raise RefreshFailed(target, refreshed) from error
        log.info("Refreshed %s from %d views", table.name, len(views))
        refreshed.append(target)
    return refreshed

"""Tests that every plan with a reference SQL query returns the same columns and rows as that query."""

import importlib
import pkgutil

import pytest

from tests.support import assert_matches_sql
from tidemark import plans


def discover_plans_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.endswith("_sql"):
            sql_module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            plan_module = importlib.import_module(
                f"{plans.__name__}.{module_info.name.removesuffix('_sql')}"
            )
            for name, sql in vars(sql_module).items():
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and hasattr(plan_module, name.lower())
                ):
                    yield pytest.param(
                        getattr(plan_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize(("plan", "sql"), list(discover_plans_with_sql()))
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)

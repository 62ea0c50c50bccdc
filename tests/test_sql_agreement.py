"""Check that each feed query with a companion SQL file returns the same result as that SQL."""

import importlib
import inspect
from pathlib import Path

import pytest

import daylake
from tests.support import assert_agrees_with_sql, sql_file

PACKAGES = ("catalog", "maintenance", "models", "monitoring", "plans", "reports")


def find_package_files(pattern):
    return sorted(
        file
        for package in PACKAGES
        for file in Path(daylake.__file__).with_name(package).glob(pattern)
    )


def find_queries_with_sql():
    queries = []
    for file in find_package_files("[a-z]*.py"):
        module = f"daylake.{file.parent.name}.{file.stem}"
        functions = inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        queries += [
            query
            for _, query in functions
            if query.__module__ == module and sql_file(query).exists()
        ]
    return queries


def test_every_sql_file_has_a_matching_query():
    assert sorted(map(sql_file, find_queries_with_sql())) == find_package_files("*.sql")


@pytest.mark.parametrize(
    "query", find_queries_with_sql(), ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_agrees_with_sql(spark, query, any_dir)

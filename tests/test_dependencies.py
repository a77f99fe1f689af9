import itertools
import random
from collections import Counter

import pytest

from innkeep.operators.dependencies import closure, find_dependencies, third_normal_form
from innkeep.plans import staff
from innkeep.sources.tables import read_table
from tests.conftest import data_dir


def all_sets(columns, rows, percent=2):
    """Every column set against every other column."""
    rows, good = set(rows), {}
    for width in range(1, len(columns)):
        for names in itertools.combinations(range(len(columns)), width):
            for column in set(range(len(columns))) - set(names):
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[k] for k in names), Counter())[row[column]] += 1
                out = len(rows) - sum(max(c.values()) for c in groups.values())
                if 100 * out <= percent * len(rows) and not any(c == column and set(part) < set(names) for part, c in good):
                    good[names, column] = out
    return {(tuple(columns[k] for k in names), columns[column]): out for (names, column), out in good.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staff_dependencies_equal_a_search_of_all_sets(spark, folder):
    sheet = read_table(spark, data_dir(folder), "staff_assignments")
    expected = all_sets(sheet.columns, map(tuple, sheet.collect()))
    got = {(tuple(r.determinant.split(",")), r.dependent): r.exceptions for r in staff.staff_dependency_discovery(spark, data_dir(folder)).collect()}
    assert got == expected


def test_made_up_tables(spark):
    draw = random.Random(8)
    for percent in (0, 2, 10):
        rows = [(k % 7, draw.choice(["a", "b", None]), (k % 7) // 2, draw.randint(0, 3), "same") for k in range(90)]
        rows = [(a, b, c if draw.random() > 0.03 else None, d, e) for a, b, c, d, e in rows]
        table = spark.createDataFrame(rows, "a int, b string, c int, d int, e string")
        assert find_dependencies(table, percent) == all_sets(table.columns, rows, percent)
    assert find_dependencies(table.where("false")) == {}


def test_relations_keep_dependencies_and_join_back(spark):
    columns = ("employee", "name", "job", "title", "city")
    found = [(("employee",), "name"), (("employee",), "city"), (("job",), "title"), (("employee", "job"), "title")]
    assert third_normal_form(columns, found) == [("employee", "name", "city"), ("job", "title"), ("employee", "job")]
    assert third_normal_form(columns, []) == [columns]
    chained = [(("employee",), "job"), (("job",), "title"), (("employee",), "title"), (("title",), "job")]
    relations = third_normal_form(columns, chained)
    assert any({"employee", "name", "city"} <= set(r) for r in relations) and closure(("employee",), chained) == {"employee", "job", "title"}

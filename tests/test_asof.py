import random

import pytest

from innkeep.operators.asof import as_of_join


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_as_of_join_equals_brute_force(spark, slices):
    draw = random.Random(slices)
    keys = [None, 1, 1, 1, 1, 1, 2, 3, 4]  # one key has most rows and versions
    rows = [(k, draw.choice(keys), draw.choice([None, *range(60)])) for k in range(300)]
    versions = list({(key, at): (key, at, f"v{key}-{at}") for key, at in ((draw.choice(keys), draw.choice([None, *range(60)])) for _ in range(120))}.values())
    expected = []
    for number, key, at in rows:
        valid = [v for v in versions if None not in (key, at, v[0], v[1]) and v[0] == key and v[1] <= at]
        best = max(valid, key=lambda v: v[1], default=(None, None, None))
        expected.append((number, key, at, best[1], best[2]))
    got = as_of_join(spark.createDataFrame(rows, "number long, key long, at long"), spark.createDataFrame(versions, "key long, since long, name string"),
                     "key", "at", "since", ["since", "name"], slices)
    assert sorted(map(tuple, got.collect())) == expected
    none = spark.createDataFrame([], "key long, since long, name string")
    assert as_of_join(spark.createDataFrame(rows, "number long, key long, at long"), none, "key", "at", "since", ["name"]).where("name is null").count() == 300

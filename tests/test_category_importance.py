"""Forests find a category that decides the label, and are not misled by one that names each row."""

import random

from furrow.operators import encoding


def table(spark, signal):
    rng, rows = random.Random(3), []
    for i in range(3000):
        kind = rng.randrange(60)
        clicked = int(rng.random() < (0.9 if kind % 3 == 0 else 0.1)) if signal else rng.randrange(2)
        rows.append((i, clicked, rng.random(), f"k{kind}" if kind else None, f"n{rng.randrange(60)}", f"id{i}"))
    return spark.createDataFrame(rows, "row long, clicked int, number double, kind string, noise string, name string")


def test_rates_leave_out_the_own_fold(spark):
    rated = encoding.category_rates(table(spark, True), ["kind", "name"], "clicked")
    assert rated.count() == 3000 and rated.select("name").distinct().count() == 1
    assert encoding.category_rates(table(spark, True).limit(0), ["kind"], "clicked").count() == 0

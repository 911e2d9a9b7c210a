"""Names found inside texts, against comparing every pair."""

import random

from ecoledger.operators.containment import join_contained
from ecoledger.plans.places import project_places


def test_finds_what_comparing_all_pairs_finds_without_a_product(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("ab_% é漢") for _ in range(n))
    texts = [(i, text(rng.randrange(30))) for i in range(200)] + [(500, None), (501, ""), (7, "ab")]
    names = [text(rng.randrange(1, 9)) for _ in range(120)] + [None, ""]
    frame = spark.createDataFrame(texts, "id int, text string")
    got = join_contained(frame, spark.createDataFrame([(n,) for n in names], "name string"))
    expected = {(i, t, n) for i, t in texts for n in names if t and n and n in t}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_places_of_a_project(spark):
    mapping = spark.createDataFrame([("North-2", "North"), ("South-1", "South")], "plant_name string, site string")
    projects = spark.createDataFrame([(1, "North-2", "Pumps at North-2 and South-1"), (2, "Gone", "Gone with Southern wind"),
                                      (3, "North-2", "LED")], "project_id long, plant string, title string")
    got = {(r.project_id, r.kind, r.name): (r.widest, r.own) for r in project_places(projects, mapping).collect()}
    assert got == {(1, "plant", "North-2"): (True, True), (1, "site", "North"): (False, True),
                   (1, "plant", "South-1"): (True, False), (1, "site", "South"): (False, False),
                   (2, "site", "South"): (True, False)}

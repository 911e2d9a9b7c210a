"""Plants that were renamed or merged learn from their whole past."""

import datetime as dt

from ecoledger.plans.forecast import FEATURE_COLUMNS
from ecoledger.plans.succession import SUCCESSION, last_names, successor_training_history


def month(y, m):
    return dt.date(y, m, 1)


def test_names_are_followed_in_time(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}", month(2000 + i, 1)) for i in range(20)]
    back = [("A", "B", month(2022, 1)), ("B", "A", month(2023, 1)), ("X", "Y", month(2023, 1)), ("Y", "Z", month(2022, 1)),
            ("F", "G", month(2021, 1)), ("F", "H", month(2022, 1)), (None, "B", month(2022, 1))]
    found = {r.old: r.last for r in last_names(spark.createDataFrame(chain + back, SUCCESSION)).collect()}
    assert found == {**{f"n{i:02}": "n20" for i in range(20)}, "A": "A", "B": "A", "X": "Y", "Y": "Z", "F": "G"}


def test_a_plant_renamed_twice_and_a_merger(spark):
    def row(plant, m, factory, temperature=None, revenue=1.0):
        known = {"factory": factory, "ac": 1.0, "average_temperature": temperature, "revenue": revenue, "production_qty": 1.0}
        return (plant, m, *[known.get(c) for c in FEATURE_COLUMNS])
    features = spark.createDataFrame(
        [row("P1", month(2023, 1), 5.0), row("P2", month(2023, 2), 6.0), row("P", month(2023, 3), 7.0),
         row("Q", month(2023, 3), 3.0, 20.0), row("R", month(2023, 3), 4.0, 10.0), row("R", month(2023, 1), 0.0),
         row("P", month(2023, 4), 8.0, revenue=None), row("P2", month(2022, 12), None)],
        "plant string, period_start date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    successions = spark.createDataFrame([("P1", "P2", month(2023, 2)), ("P2", "P", month(2023, 3)), ("Q", "R", month(2023, 3))],
                                        SUCCESSION)
    got = {(r.plant, r.period_start.month): (r.factory, r.average_temperature, r.sources)
           for r in successor_training_history(features, successions).collect()}
    assert got == {("P", 1): (5.0, None, ["P1"]), ("P", 2): (6.0, None, ["P2"]), ("P", 3): (7.0, None, []),
                   ("R", 3): (7.0, 15.0, ["Q"])}

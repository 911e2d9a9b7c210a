"""Merging feeds into existing plant-month facts, on rows built here."""

import datetime as dt

from ecoledger.plans import reconcile

FACTS = "plant string, period_start date, amount double, source string"
BILLS = "plant string, period_start date, amount double"
JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def rows(df):
    return sorted((r.plant, r.period_start, r.amount, r.source) for r in df.collect())


def test_protected_merge(spark):
    existing = spark.createDataFrame([
        ("A", JAN, 1.0, "report"), ("B", JAN, 2.0, "indicator"), ("C", JAN, 3.0, "meter"),
        ("A", FEB, 4.0, "indicator"), ("B", FEB, 5.0, "report")], FACTS)
    feed = spark.createDataFrame([("A", JAN, 10.0, "meter"), ("B", JAN, 20.0, "meter"),
                                  ("D", JAN, 40.0, "meter"), ("D", MAR, None, "meter")], FACTS)
    got = rows(reconcile.protected_merge(existing, feed))
    assert got == sorted([
        ("A", JAN, 1.0, "report"),      # protected: the feed's row is ignored
        ("B", JAN, 20.0, "meter"),      # replaced
        ("D", JAN, 40.0, "meter"),      # new in a delivered month
        # C's January is removed: not protected and missing from the feed
        ("A", FEB, 4.0, "indicator"), ("B", FEB, 5.0, "report"),  # February not delivered
        ("D", MAR, None, "meter")])


def test_override_if_positive_and_insert_missing(spark):
    existing = spark.createDataFrame([("A", JAN, 1.0, "meter"), ("B", JAN, 2.0, "meter"),
                                      ("C", JAN, 3.0, "meter"), ("D", JAN, None, "meter")], FACTS)
    bills = spark.createDataFrame([("A", JAN, 9.0), ("B", JAN, 0.0), ("C", JAN, -1.0), ("D", JAN, 4.0),
                                   ("E", JAN, 5.0), ("X", JAN, 6.0), ("A", FEB, 7.0)], BILLS)
    over = reconcile.override_if_positive(existing, bills)
    assert rows(over) == sorted([("A", JAN, 9.0, "bill"), ("B", JAN, 2.0, "meter"), ("C", JAN, 3.0, "meter"),
                                 ("D", JAN, 4.0, "bill")])
    merged = reconcile.insert_missing(over, bills, exclude=("X",))
    assert rows(merged) == sorted(rows(over) + [("E", JAN, 5.0, "bill"), ("A", FEB, 7.0, "bill")])

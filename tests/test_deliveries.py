"""Deliveries checked against earlier ones, all at once or one by one."""

from ecoledger import jobs
from tests.tables import write_tables


def feed(batches):
    """Finance rows (site, period, revenue) per delivery; the other columns stay alike."""
    return {"finance_feed": [(batch, site, "P", period, revenue, 1.0, None, 1.0)
                             for batch, rows in batches.items() for site, period, revenue in rows]}


BATCHES = {1: [("A", "202401", 1.0), ("B", "202401", 1.0)], 2: [("A", "2024-01-05", None), ("C", "x", None), ("a", "202402", 2.0)],
           3: [(None, "7", None), ("D", " 2024/02/30 ", 1.0), ("12", "20240102", 1.0)], 4: [("E", "new", 1.0)]}
SITE = {(2, "site"): (0, [], ["C", "a"]), (3, "site"): (1, ["number"], ["12", "D"]), (4, "site"): (0, [], [])}


def findings(rows):
    return {(r.batch_id, r.field): (r.new_nulls, r.new_kinds, r.new_values) for r in rows.collect()}


def test_each_delivery_is_checked_against_those_before_it(spark, tmp_path):
    got = findings(jobs.check_deliveries(spark, write_tables(spark, feed(BATCHES)), feeds=["finance_feed"]))
    assert len(got) == 3 * 7
    assert {k: v for k, v in got.items() if k[1] == "site"} == SITE
    assert [got[b, "period"] for b in (2, 3, 4)] == [(0, ["date", "text"], []), (0, [], []), (0, [], [])]
    assert [got[b, "revenue"] for b in (2, 3, 4)] == [(2, [], []), (0, [], []), (0, [], [])]
    assert got[2, "dlnum"] == (0, [], [])

    out, one_by_one = str(tmp_path / "out"), {}
    for last in (1, 3, 4, 4):
        root = write_tables(spark, feed({b: rows for b, rows in BATCHES.items() if b <= last}))
        new = findings(jobs.check_deliveries(spark, root, out, ["finance_feed"]))
        assert not set(new) & set(one_by_one)
        one_by_one |= new
    assert one_by_one == got


def test_lists_end_after_a_hundred_values(spark):
    batches = {1: [(f"s{i}", "1", 1.0) for i in range(100)], 2: [("new", "1", 1.0)], 3: [("newer", "1", 1.0)]}
    got = findings(jobs.check_deliveries(spark, write_tables(spark, feed(batches)), feeds=["finance_feed"]))
    assert (got[2, "site"][2], got[3, "site"][2]) == (["new"], [])

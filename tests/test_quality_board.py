"""The data-quality job over all months with meter data."""

import datetime as dt

from ecoledger import jobs
from tests.tables import write_tables


def days(first, count):
    return [(20240801, "S", "P", "用電量", (first + dt.timedelta(days=i)).isoformat(), 5.0) for i in range(count)]


def test_open_months_are_counted_and_full_boards_written(spark, tmp_path):
    out = str(tmp_path / "board")
    root = write_tables(spark, {
        "plant_mapping": [("C1", "P", "S", "A", "factory", True, "Town")],
        # February complete, March missing, April partial, May complete, June missing, July partial
        "daily_meter": days(dt.date(2024, 2, 1), 29) + days(dt.date(2024, 4, 1), 3) + days(dt.date(2024, 5, 1), 31)
        + days(dt.date(2024, 7, 1), 1),
        "indicator_feed": [("P", 131, 2024, "3", v, dt.datetime(2024, 8, 1)) for v in ["7"]],
        "saving_projects": [(1, "P", 2024, 4, 10.0, False, "lights")]})
    for _ in range(2):
        got = jobs.quality_board(spark, root, out).collect()
        rows = {(r.board, r.item, r.period_start.month): (r.status, r.months_open) for r in got}
        assert len(rows) == len(got)
        power = {k[2]: v for k, v in rows.items() if k[:2] == ("meter", "用電量")}
        assert power == {3: (1, 1), 4: (3, 2), 6: (1, 1), 7: (3, 2)}
        assert {k[2]: v[1] for k, v in rows.items() if k[:2] == ("bill", "131")} == {2: 1, 4: 1, 5: 2, 6: 3, 7: 4}
        assert {k[2]: v[1] for k, v in rows.items() if k[:2] == ("feed", "savings")} == {2: 1, 3: 2, 5: 1, 6: 2, 7: 3}
        boards = spark.read.parquet(f"{out}/boards")
        assert {(r.board, r["count"]) for r in boards.groupBy("board").count().collect()} == {
            ("meter", 18), ("feed", 36), ("bill", 18)}
        lineage = spark.read.parquet(f"{out}/lineage").where("bo = 'ALL' and item = 'electricity'").collect()
        assert {r.period_start.month: r.source for r in lineage} == {2: "meter", 3: "indicator", 4: "meter", 5: "meter",
                                                                     7: "meter"}


def test_no_meter_data_gives_no_board(spark, tmp_path):
    assert jobs.quality_board(spark, write_tables(spark, {}), str(tmp_path / "b")).count() == 0

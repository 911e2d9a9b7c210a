"""A late correction arriving on the stream restates its year."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ecoledger.sources.tables import SCHEMAS
from ecoledger.streaming.restatement import stream_late_restate
from tests.tables import write_tables

MAP = [("C1", "P", "S", "A", "factory", True, "Town")]
FIRST = dt.datetime(2023, 4, 5, 8, 0)
LATER = dt.datetime(2024, 2, 1, 9, 0)


def test_late_correction_restates_its_year(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP,
        "indicator_feed": [("P", 131, 2023, "3", "1000", FIRST), ("P", 131, 2023, "4", "700", FIRST)],
        "yearly_config": [("S", 2023, "emission_factor", 0.5, "kg/kWh", None, None)],
    })
    base = tempfile.mkdtemp(prefix="late-")
    # made-up late delivery: March 2023 corrected to 2500 kWh
    late = spark.createDataFrame([("P", 131, 2023, "M3", "2,500", LATER)], SCHEMAS["indicator_feed"])
    late.write.parquet(f"{base}/incoming")
    summary = stream_late_restate(spark, root, f"{base}/incoming", f"{base}/out", f"{base}/ckpt",
                                  as_of=dt.date(2024, 7, 15))
    raw = {(r.plant, r.period_start): r.amount
           for r in spark.read.parquet(f"{base}/out/published/raw/electricity").collect()}
    assert raw[("P", dt.date(2023, 3, 1))] == 2500.0 and raw[("P", dt.date(2023, 4, 1))] == 700.0
    years = {r[0] for r in summary.select(F.year("period_start")).distinct().collect()}
    assert years == {2023}
    # a second poll with nothing new restates nothing more and keeps the result
    again = stream_late_restate(spark, root, f"{base}/incoming", f"{base}/out", f"{base}/ckpt",
                                as_of=dt.date(2024, 7, 15))
    assert again.count() == summary.count()

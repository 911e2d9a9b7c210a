"""Jobs that can be stated as plain SQL, compared with that SQL run by DuckDB
over the same tables."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from ecoledger import jobs
from ecoledger.plans.allocation import HEADCOUNT_RATIOS_SQL
from ecoledger.plans.carbon import EMISSION_FACTORS_SQL, SCOPE2_GROSS_SQL, SCOPE2_NET_SQL
from ecoledger.plans.equipment import (BACKUP_MACHINE_SQL, CLEAN_MACHINE_HOURS_SQL, CLEAN_TELEMETRY_SQL,
                                       HOURLY_MACHINE_STATE_SQL, HOURLY_METER_DELTA_SQL, MACHINE_EFFICIENCY_SQL,
                                       MACHINE_UTILISATION_SQL, NEAREST_SERVICE_READINGS_SQL, PEAK_LOAD_HOURS_SQL,
                                       SERVICE_UPLIFT_SQL, SERVICE_WINDOWS_SQL)
from ecoledger.plans.facts import ELECTRICITY_SQL
from ecoledger.plans.headcount import HEADCOUNT_SNAPSHOT_SQL, MONTHLY_MEAN_HEADCOUNT_SQL, REPORTING_PLANT_SQL
from ecoledger.plans.places import PROJECT_PLACES_SQL
from ecoledger.plans.quality import BILL_STATUS_SQL, COMPARED_SOURCES_SQL, INFER_SOURCE_SQL, METER_COMPLETENESS_SQL
from ecoledger.plans.reconcile import EXPIRED_PROJECTS_SQL, ROLL_FORWARD_CONFIG_SQL
from ecoledger.plans.staging import (MONTH_TO_DATE_SQL, STAGED_ELECTRICITY_SQL, STAGED_PRODUCTION_SQL,
                                     STAGED_RENEWABLES_SQL, STAGED_REVENUE_SQL, STAGED_SHIPMENTS_SQL,
                                     STAGED_WATER_SQL)
from ecoledger.sources.indicators import INDICATOR_FACTS_SQL, LENIENT_NUMBER_SQL, PARSE_PERIOD_SQL
from ecoledger.sources.meters import BILLING_CYCLE_SQL, DAILY_METERS_SQL
from ecoledger.sources.workbooks import MONTHLY_REPORT_SQL

CASES = {
    "clean_telemetry_rows": (CLEAN_TELEMETRY_SQL, ["device_id", "channel", "evt_ms"]),
    "hourly_machine_state": (HOURLY_MACHINE_STATE_SQL, ["machine_uid", "hour_start"]),
    "hourly_meter_delta": (HOURLY_METER_DELTA_SQL, ["machine_uid", "hour_start"]),
    "machine_efficiency": (MACHINE_EFFICIENCY_SQL, ["machine_uid", "hour_start"]),
    "ingest_daily_meters": (DAILY_METERS_SQL, ["site", "plant", "consumetype", "day"]),
    "month_to_date": (MONTH_TO_DATE_SQL, ["plant", "day"]),
    "expire_projects": (EXPIRED_PROJECTS_SQL, ["project_id"]),
    "clean_machine_hours": (CLEAN_MACHINE_HOURS_SQL, ["machine_uid", "hour_start"]),
    "machine_utilisation": (MACHINE_UTILISATION_SQL, ["machine_uid"]),
    "service_windows": (SERVICE_WINDOWS_SQL, ["service_id", "day"]),
    "peak_load_hours": (PEAK_LOAD_HOURS_SQL, ["machine_uid", "hour_start"]),
    "nearest_service_readings": (NEAREST_SERVICE_READINGS_SQL, ["service_id", "at"]),
    "assign_reporting_plant": (REPORTING_PLANT_SQL, ["emplid", "site", "plant", "location"]),
    "service_uplift": (SERVICE_UPLIFT_SQL, ["service_id"]),
    "parse_period": (PARSE_PERIOD_SQL, ["indicatoryear", "indicatormonth"]),
    "lenient_number": (LENIENT_NUMBER_SQL, ["value_text"]),
    "headcount_snapshot": (HEADCOUNT_SNAPSHOT_SQL, ["site", "plant", "day"]),
    "expand_emission_factors": (EMISSION_FACTORS_SQL, ["plant", "year"]),
    "monthly_mean_headcount": (MONTHLY_MEAN_HEADCOUNT_SQL, ["site", "plant", "period_start"]),
    "roll_forward_config": (ROLL_FORWARD_CONFIG_SQL, ["site", "year", "kind"]),
    "billing_cycle_sum": (BILLING_CYCLE_SQL, ["site", "plant", "consumetype", "period_start"]),
    "backup_machine": (BACKUP_MACHINE_SQL, ["machine_uid", "peer_uid"]),
    "allocation_ratios": (HEADCOUNT_RATIOS_SQL, ["site", "plant", "period_start"]),
    "ingest_indicator_feed": (INDICATOR_FACTS_SQL, ["plant", "indicatorid", "period_start"]),
    "bill_status": (BILL_STATUS_SQL, ["plant", "indicatorid", "period_start"]),
    "meter_completeness": (METER_COMPLETENESS_SQL, ["plant", "consumetype", "period_start"]),
    "ingest_monthly_report": (MONTHLY_REPORT_SQL, ["plant", "metric", "period_start"]),
    "reconcile_electricity": (ELECTRICITY_SQL, ["plant", "period_start"]),
    "stage_electricity": (STAGED_ELECTRICITY_SQL, ["bo", "site", "plant", "period_start"]),
    "scope2_gross": (SCOPE2_GROSS_SQL, ["plant", "period_start"]),
    "scope2_net": (SCOPE2_NET_SQL, ["plant", "period_start"]),
    "stage_water": (STAGED_WATER_SQL, ["bo", "site", "plant", "period_start"]),
    "stage_revenue": (STAGED_REVENUE_SQL, ["bo", "site", "plant", "period_start"]),
    "stage_shipments": (STAGED_SHIPMENTS_SQL, ["bo", "site", "plant", "period_start"]),
    "stage_production": (STAGED_PRODUCTION_SQL, ["bo", "site", "plant", "period_start"]),
    "stage_renewables": (STAGED_RENEWABLES_SQL, ["bo", "site", "plant", "period_start", "category"]),
    "compare_sources": (COMPARED_SOURCES_SQL, ["plant", "metric", "period_start"]),
    "project_places": (PROJECT_PLACES_SQL, ["project_id", "kind", "name"]),
    "infer_source": (INFER_SOURCE_SQL, ["plant", "period_start"]),
}
TABLES = ("telemetry", "machines", "daily_meter", "saving_projects", "services", "indicator_feed", "employees",
          "yearly_config", "plant_mapping", "report_cells", "finance_feed")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield con
    con.close()


def normalise(df: pd.DataFrame, key) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object and len(out[c].dropna()) and hasattr(out[c].dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(key, na_position="first").reset_index(drop=True)


# Too few equal-power peers in the small tables: compared on sf0.1 as well.
MAY_BE_EMPTY = {"backup_machine"}


def compare(spark, duck, root, name):
    sql, key = CASES[name]
    got = getattr(jobs, name)(spark, root)
    got = normalise(got.toPandas(), key)
    want = normalise(duck.execute(sql).df()[list(got.columns)], key)
    assert len(got) == len(want)
    assert len(got) > 0 or name in MAY_BE_EMPTY
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            np.testing.assert_allclose(g.astype(float), w.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True,
                                       err_msg=c)
        else:
            assert g.astype(str).tolist() == w.astype(str).tolist(), c
    return len(got)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, duck, root, name):
    compare(spark, duck, root, name)


def test_backup_machine_on_larger_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    for name in ("telemetry", "machines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    assert compare(spark, con, root, "backup_machine") > 0
    con.close()

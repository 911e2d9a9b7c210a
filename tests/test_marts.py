"""All marts on one small organisation; every figure is worked by hand.

Plant P shares site S with Q, plant R has site T to itself. Its figures are
chosen so that each metric has another value.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ecoledger.plans import carbon, kpis, marts
from ecoledger.plans.facts import Facts
from ecoledger.sources.tables import Lake
from tests.tables import write_tables

TS = dt.datetime(2024, 3, 5)
JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def told(plant, month, **figures):
    ids = {"power": 131, "solar": 130, "certificates": 132, "green": 133, "water": 2, "heat": 140, "scope1": 150, "burnt": 67,
           "buried": 68, "hazardous": 24, "kitchen": 69, "resource": 23, "factory": 173, "dorm": 174}
    return [(plant, ids[name], 2023, str(month), str(value), TS) for name, value in figures.items()]


def sold(code, period, revenue, shipped):
    return (20240301, "S", code, period, revenue, shipped, 1.0, 1.0)


@pytest.fixture(scope="module")
def organisation(spark):
    made = [(0, 3, "Jan"), (1, 0, "2023"), (1, 1, "產量-前段"), (1, 3, "300"), (2, 1, "產量-後段"), (2, 3, "100")]
    return Facts(Lake(spark, write_tables(spark, {
        "plant_mapping": [("C1", "P", "S", "A", "factory", True, None), ("C2", "Q", "S", "A", "factory", True, None),
                          ("C3", "R", "T", "B", None, True, None)],
        "yearly_config": [("S", 2023, "emission_factor", 0.5, "kg/kWh", None, None),
                          ("S", 2023, "renewable_target", 0.4, "share", None, None)],
        "indicator_feed": told("P", 1, power=1000, solar=100, certificates=50, green=150, water=2000, heat=0.1, scope1=5,
                               factory=1500, dorm=500)
        + told("P", 2, power=3000) + told("Q", 1, power=1000) + told("S", 1, scope1=8)
        + told("R", 1, burnt=3, buried=1, hazardous=2, kitchen=4, resource=10),
        "finance_feed": [sold("C1", "202301", 4e6, 2000.0), sold("C1", "202302", 1e6, 500.0), sold("C1", "202201", 2e6, 1000.0),
                         sold("C3", "202301", 5e6, 1000.0), sold("C3", "202201", 1e6, 250.0)],
        "report_cells": [("uploads/2024-03-01/monthly_report_1.xlsx", plant, *cell) for plant in "PR" for cell in made],
        "employees": [(20230115, "S", "P", f"p{i}", "L", "11", None, TS) for i in range(4)]
        + [(20230115, "T", "R", f"r{i}", "L", "11", None, TS) for i in range(2)]})))


def figures(rows, plant, month=JAN):
    rows = rows.where((F.col("plant") == plant) & (F.col("bo") != "ALL") & (F.col("period_start") == F.lit(month)))
    return {r.metric: (r.amount, r.ytm_amount) for r in rows.collect()}


def same(**amounts):
    """In January the year-to-month figure equals the month's."""
    return {name: (pytest.approx(value), pytest.approx(value)) for name, value in amounts.items()}


def test_summary(organisation):
    rows = marts.mart_summary(organisation)
    assert figures(rows, "P") == same(
        revenue=4, water=2, electricity=1.1, water_intensity=0.5, electricity_intensity=0.275, electricity_per_unit=2.75,
        solar_percent=100 / 1100, green_energy_percent=50 / 1100, green_electricity_percent=150 / 1100, grid_percent=800 / 1100,
        carbon_emission=0.5)
    february = figures(rows, "P", FEB)
    assert february["electricity"] == (3.0, pytest.approx(4.1))
    assert february["electricity_intensity"] == (3.0, pytest.approx(4.1 / 5))
    assert february["electricity_per_unit"] == (None, None)
    top = rows.where((F.col("bo") == "ALL") & (F.col("site") == "ALL") & (F.col("period_start") == F.lit(JAN)))
    assert {r.metric: r.amount for r in top.collect()}["revenue"] == 9.0


def test_energy_renewables_and_electricity(organisation):
    assert figures(marts.mart_energy(organisation), "P") == same(revenue=4, water=2000, electricity=1100, invoice_qty=2000, ASP=2000)
    assert figures(marts.mart_renewable(organisation), "P") == same(
        electricity=1100, solar_energy=100, green_energy=50, green_electricity=150, renewable_energy_percent=300 / 1100,
        green_energy_forecast=0.4 * 1100 - 100 - 150)
    # At last year's price of 2000 the shipments are worth 4 million.
    assert figures(marts.mart_electricity(organisation), "P") == same(
        electricity=1100, revenue=4, ASP=2000, invoice_qty=2, electricity_intensity=1.1 / 4, electricity_recovery=1.1 / 4)
    assert figures(marts.mart_unit_electricity(organisation), "P") == same(electricity=1100, production_qty=400,
                                                                           electricity_per_unit=2.75)


def test_water_and_waste(organisation):
    assert figures(marts.mart_water(organisation), "P") == same(
        water=2000, factory=1500, dorm=500, revenue=4, ASP=2000, invoice_qty=2, manpower=4, water_intensity=0.5, water_recovery=0.5,
        water_manpower=500)
    waste = marts.mart_waste(organisation)
    # At last year's price of 4000 the shipments are worth 4 million.
    assert figures(waste, "R") == same(
        unrecyclable_general=4, unrecyclable_hazardous=2, recyclable_general=4, recyclable_hazardous=10, waste=20, recycling_rate=0.7,
        waste_intensity=4, waste_recovery=5, recycl_prd=25, kitchen_manpower=2, revenue=5, ASP=5000, invoice_qty=1, manpower=2,
        prod_qty=400)
    assert waste.where(F.col("period_start") == F.lit(FEB)).isEmpty()


def test_carbon_and_decarbonisation(organisation):
    tonnes = {(r.plant, r.period_start): r.tonnes for r in carbon.scope1_allocate(organisation).collect()}
    assert tonnes == {("P", JAN): pytest.approx(9), ("Q", JAN): pytest.approx(4)}  # the site's 8 t by equal scope 2
    assert figures(marts.mart_carbon(organisation), "P") == same(**{
        "electricity.total": 1100, "electricity.carbon_emission": 900, "electricity.solar_energy": 100, "electricity.green_energy": 50,
        "electricity.green_electricity": 150, "electricity.green_energy_forecast": 0, "carbon_emission.scope1": 9,
        "carbon_emission.scope2": 0.5, "carbon_emission.total": 9.5, "carbon_emission.carbon_emission_coef": 0.5})
    assert figures(marts.mart_decarbonisation(organisation), "P") == same(
        electricity=1100 / 1e8, scope1=9, scope2=0.5, solar_percent=100 / 11, green_energy_percent=50 / 11,
        green_electricity_percent=150 / 11, total_percent=300 / 11)
    total = {r.plant: r.amount for r in kpis.total_electricity(organisation).where("bo = 'A' AND period_start = '2023-01-01'").collect()}
    assert total == {"P": 1100.0, "Q": 1000.0, "ALL": 2100.0}

"""Vocabulary of the feeds and default job parameters.

The label values below are the exact texts the upstream feeds and
workbooks use; they must match byte for byte.
"""

from __future__ import annotations

import datetime as dt

# Kinds of the daily meter feed (``consumetype``).
METER_ELECTRICITY = "用電量"  # electricity, kWh
METER_WATER = "用水量"  # water, m3
METER_SOLAR = "太陽能發電"  # on-site solar generation, kWh
METER_KINDS = (METER_ELECTRICITY, METER_WATER, METER_SOLAR)

# Sub-meter loads of the daily meter feed -> load name used by baselines:
# air conditioning, compressed air, production, base load.
LOAD_LABELS = {"空調": "ac", "空壓": "ap", "生產": "production", "基礎": "base"}
LOADS = ("ac", "ap", "production", "base")

# Monthly-report workbook items -> metric.  The two production stages
# (front end, back end) are summed into one production figure.
REPORT_ITEMS = {
    "用電量": "electricity",
    "用水量": "water",
    "營收": "revenue",
    "出貨量": "shipments",
    "人數": "headcount",
    "產量-前段": "production",
    "產量-後段": "production",
}
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Waste workbook class labels -> (waste_class, waste_type): general waste
# (incinerated and landfilled), hazardous waste, kitchen waste, resource
# waste.  Resource waste is filed as recyclable/hazardous by convention.
WASTE_LABELS = {
    "一般廢棄物(焚化&掩埋)": ("unrecyclable", "general"),
    "有害廢棄物": ("unrecyclable", "hazardous"),
    "一般廢棄物(廚餘)": ("recyclable", "general"),
    "資源廢棄物": ("recyclable", "hazardous"),
}

# Indicator ids of the monthly indicator feed.
IND_ELECTRICITY = 131
IND_WATER = 2
IND_SOLAR = 130
IND_CERTIFICATES = 132
IND_GREEN_PURCHASE = 133
IND_HEAT = 140
IND_SCOPE1 = 150
IND_FACTORY_ELECTRICITY = 171
IND_DORM_ELECTRICITY = 172
IND_FACTORY_WATER = 173
IND_DORM_WATER = 174
IND_TECH_SAVING = 201
IND_DIGITAL_SAVING = 202
# Waste indicator ids -> (waste_class, waste_type).
WASTE_INDICATORS = {
    67: ("unrecyclable", "general"),
    68: ("unrecyclable", "general"),
    189: ("unrecyclable", "general"),
    24: ("unrecyclable", "hazardous"),
    69: ("recyclable", "general"),
    23: ("recyclable", "hazardous"),
}
# Renewable indicator ids -> renewable category.
RENEWABLE_INDICATORS = {
    IND_SOLAR: "solar_energy",
    IND_CERTIFICATES: "green_energy",
    IND_GREEN_PURCHASE: "green_electricity",
}

# Word that introduces a reduction percentage in target texts ("down").
REDUCTION_WORD = "下降"

# Source precedence of competing monthly feeds, highest first.
SOURCE_RANK = {"report": 3, "indicator": 2, "meter": 1}

# Organisation label used for subtotal rows.
ALL = "ALL"

# Default parameters.
DEFAULT_AS_OF = dt.date(2024, 7, 15)
DEFAULT_CUTOFF_DAY = 12
DEFAULT_START_MONTH = dt.date(2022, 1, 1)
SOLAR_ALWAYS_ADDED_UNTIL = dt.date(2021, 12, 1)
EMITTING_DEDUCTION_FROM = dt.date(2022, 1, 1)
LOCAL_OFFSET_HOURS = 8
ENERGY_PRICE = 0.8

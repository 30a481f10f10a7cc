"""Names, orders and constants shared across the package."""

from __future__ import annotations

# Pollutant components of an air reading, in table order.
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# Weather measures and land-use counts of a reading.
WEATHER = ["temperature", "humidity", "wind_speed"]
COUNTS = ["roads_count", "industrial_count", "agriculture_count", "dumps_count"]

# The 18 model features, in the order the scaler and the models use them.
FEATURES = [
    "hour", "day_of_week", "month", "temperature", "humidity", "wind_speed",
    "roads_count", "industrial_count", "agriculture_count", "dumps_count",
    "co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2",
]

# What the features are called in reports.
FEATURE_NAMES = {
    "hour": "Hour of Day",
    "day_of_week": "Day of Week",
    "month": "Month",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "wind_speed": "Wind Speed",
    "roads_count": "Road Density",
    "industrial_count": "Industrial Density",
    "agriculture_count": "Agricultural Density",
    "dumps_count": "Waste Sites",
    "co": "Carbon Monoxide",
    "nh3": "Ammonia",
    "no": "Nitric Oxide",
    "no2": "Nitrogen Dioxide",
    "o3": "Ozone",
    "pm10": "PM₁₀",
    "pm2_5": "PM₂.₅",
    "so2": "Sulfur Dioxide",
}

CALENDAR = ["hour", "day_of_week", "month"]

# A site is identified by this triple; names alone are not unique.
SITE_KEY = ["name", "latitude", "longitude"]

TARGET = "pollution_source"
TEST_SHARE = 0.2
SEED = 42

# Labels the rules can assign, in rule order.
RULE_SOURCES = ["Industrial", "Vehicular", "Agricultural Burning", "Natural/Low", "Mixed/Other"]
# All sources, including the one only ever drawn at random by the history augmentation.
ALL_SOURCES = RULE_SOURCES + ["Construction Dust"]
FALLBACK_SOURCE = "Mixed/Other"

# Scenario input ranges (low, high) and defaults, per feature.
FEATURE_RANGES = {
    "hour": (0.0, 23.0),
    "day_of_week": (0.0, 6.0),
    "month": (1.0, 12.0),
    "temperature": (-30.0, 50.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 30.0),
    **{f: (0.0, 1.0) for f in COUNTS + ["co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2"]},
}
FEATURE_DEFAULTS = {
    "hour": 12.0,
    "day_of_week": 3.0,
    "month": 6.0,
    "temperature": 20.0,
    "humidity": 50.0,
    "wind_speed": 5.0,
    **{f: 0.3 for f in COUNTS + ["co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2"]},
}
DEFAULT_SEASON = "Summer"

# Scenario features that arrive already on a 0..1 scale and skip the scaler.
PRESCALED = COUNTS + ["co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2"]

# Representative month of each season, for scenarios.
SEASON_MONTH = {"Winter": 1, "Spring": 4, "Summer": 7, "Fall": 10}

# Months of each season for the season check of scenario validation.
SEASON_MONTHS = {
    "Winter": [12, 1, 2],
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Fall": [9, 10, 11],
}

# Radius of the map-feature search square, metres, and the Earth radius used to
# turn it into degrees.
SEARCH_RADIUS_M = 2000.0
EARTH_RADIUS_M = 6371009.0

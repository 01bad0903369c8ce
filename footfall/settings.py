"""Shop-specific constants shared across jobs."""

import datetime as dt

SHOP_TIMEZONE = "Asia/Tehran"

# Default business date. Scheduled runs always pass an explicit date.
DEFAULT_RUN_DATE = dt.date(2021, 4, 10)

# Number of days before the run date that are held out of model training for evaluation.
HELD_OUT_DAYS = 26

DESKTOP_HOST = "www.shop.example"
MOBILE_HOST = "mobile.shop.example"
AD_NETWORK_HOST = "ads.example"

# Tracker goal IDs for a completed order and a customer's first order.
ORDER_GOAL_ID = 12
NEW_CUSTOMER_GOAL_ID = 18

# Supply roots, root category, warehouses and delivery cities of the grocery ("fresh") business.
FRESH_SUPPLY_ROOTS = ("HC", "BC", "PC", "DF", "FF")
FRESH_ROOT_CATEGORY = "food-beverage"
FRESH_WAREHOUSE_IDS = (29, 36)
FRESH_CITY_IDS = (1698, 1623)

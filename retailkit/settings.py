"""Business constants of the retail pipeline.

Every job takes these as defaults, so a caller can override any of them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

# Header line of every customer landing file, in field order.
CUSTOMER_HEADER = "customer_id,name,email,phone,gender,date_of_birth,age,country,created_at"

# Header line of every product landing file, in field order.
PRODUCT_HEADER = "product_id,product_name,category,price,currency,stock_quantity,availability_status"

CUSTOMER_FIELDS = CUSTOMER_HEADER.split(",")
PRODUCT_FIELDS = PRODUCT_HEADER.split(",")

# Files received before this instant form the initial load; later files are arrivals.
INITIAL_LOAD_END = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The first of two scheduled refreshes sees the files received before this instant.
REFRESH_SPLIT = datetime(2025, 7, 1, tzinfo=timezone.utc)

# First of the 31 days whose revenue is forecast.
FORECAST_START = date(2025, 12, 1)

# Restocking is planned for the days after this instant, and repeat orders are predicted after the second.
RESTOCK_START = datetime(2025, 12, 1, tzinfo=timezone.utc)
PREDICT_START = datetime(2025, 10, 1, tzinfo=timezone.utc)

# Customers without a record or order since this instant count as inactive.
ACTIVE_SINCE = datetime(2025, 1, 1, tzinfo=timezone.utc)

# An order that stays pending for longer than this raises an alert.
PENDING_WAIT = timedelta(days=7)

# Defaults written by validation in place of missing values.
UNKNOWN = "UNKNOWN"
UNKNOWN_EMAIL = "unknown@mail.com"
UNKNOWN_PHONE = "0000000000"

# Inclusive age range a customer must fall in; the batch path labels others with this text.
MIN_AGE = 18
MAX_AGE = 100
NOT_ELIGIBLE = "not elgible"

# Sentinel customer id in order documents that stands for "no customer".
INVALID_CUSTOMER = "INVALID"

# Incremental order merges convert this currency at this rate and relabel every row.
CONVERSION_RATES = {"USD": 83.0}
TARGET_CURRENCY = "INR"

# Cleaned order statuses the KPIs look for.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
PENDING = "PENDING"
RETURNED = "RETURNED"

# Catalog status of a product that cannot be sold.
OUT_OF_STOCK = "Out of Stock"

# Age bands of the customer revenue report: (label, lowest age, highest age or None).
AGE_BANDS = [
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
]

# Money is summed as this decimal so totals do not depend on row order.
MONEY_SUM_TYPE = "decimal(38,10)"

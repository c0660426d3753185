"""Business rules and dataset constants, used by operators as overridable defaults."""

from datetime import date

from boomerang.functions.times import Period

# The system of record. Other sources re-deliver some of its orders.
PREFERRED_SOURCE = "crm"

# Placeholder postal code for orders with no address.
NO_ADDRESS_PINCODE = "000000"

# Order values in this month were recorded in paise instead of rupees.
MISPRICED_PERIOD = Period(date(2025, 10, 1), date(2025, 11, 1))
MISPRICED_FACTOR = 100

# Out-of-time validation: models are always evaluated on orders placed after their training data.
FIT_PERIOD = Period(None, date(2026, 4, 1))
EARLY_STOPPING_PERIOD = Period(date(2026, 1, 1), date(2026, 4, 1))
VALIDATION_PERIOD = Period(date(2026, 4, 1), date(2026, 7, 1))
BACKTEST_PERIOD = Period(date(2025, 11, 1), date(2026, 7, 1))

# Minimum return probability that triggers a call to the customer before dispatch.
CALL_THRESHOLD = 0.12

SEED = 42

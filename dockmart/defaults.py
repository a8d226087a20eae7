"""Default sites and time ranges for jobs. Callers can override them."""

from datetime import date, datetime

from dockmart.domain import Site, Yard
from dockmart.functions.periods import ChangeWindow, DayRange

MAIN_SITE = Site(depot="001", activity="100")
OWN_YARD = Yard(site="1", depot="4")

# Lookback from a load's high-water mark, to catch late-arriving rows.
SAFETY_HOURS = 4

REPORT_DAY = date(2025, 9, 8)
ORDER_DATE_RANGE = DayRange(date(2025, 7, 14), date(2025, 9, 7))
DEMAND_DAYS = DayRange(date(2025, 8, 11), date(2025, 9, 7))
BACKFILL_DAYS = DayRange(date(2025, 8, 11), date(2025, 8, 24))

MONTH_WINDOW = ChangeWindow(datetime(2025, 8, 1), datetime(2025, 8, 31, 23, 59, 59))
RECOMPUTE_WINDOW = ChangeWindow(datetime(2025, 8, 25), datetime(2025, 8, 28))
LEGACY_BILLING_WATERMARK = datetime(2025, 8, 1)
RISK_TRAINING_END = datetime(2025, 8, 25)

# Replays load up to each of these landing times before catching up to the present.
REPLAY_CUTOFFS = (datetime(2025, 8, 7, 12), datetime(2025, 8, 21, 12))

# Filters for the targeted reload replay, and the column to widen before reloading.
RELOAD_BRANDS = ("OLM",)
RELOAD_ORDERS = ("6000010004",)
CORRECTED_COLUMN_WIDTHS = {"erp_carrier": 10}

# The first and last runs of the hourly journal load.
FIRST_HOURLY_RUN = datetime(2025, 7, 14)
LAST_HOURLY_RUN = datetime(2025, 9, 15)

"""Default ids and dates for job parameters."""

TRIP = "0001.01.001"
ROUTE = "MX1"
VEHICLE = "V0001-0101"
HUB = "000000001"

# Time ranges for history queries.
TRIP_SINCE = "2025-03-07 00:00:00+00:00"
SINCE = "2025-03-07 06:00:00+00:00"
UNTIL = "2025-03-09 18:00:00+00:00"

# Date range for timetable expansion, and the travel date for journey planning.
FIRST_DAY = "2025-03-06"
LAST_DAY = "2025-03-12"
TRAVEL_DAY = "2025-03-10"

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
CUTOFF = "2025-03-10 00:00:00+00:00"

# A store's initial timetable is loaded from archives fetched before this timestamp.
FIRST_REFRESH = "2025-03-09 00:00:00+00:00"

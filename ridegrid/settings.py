"""Constants shared by the jobs: time format, analysis window and bucket width."""

# Raw date-time text must match this pattern exactly (wall clock, no offset).
TRIP_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Inclusive calendar years kept for analysis; pickups outside are outliers.
FIRST_YEAR = 2015
LAST_YEAR = 2020

# Width of the near-real-time demand buckets, in seconds (10 minutes).
BUCKET_SECONDS = 600

# Outlier rules: trips of at most this many seconds, or faster than this speed, are dropped.
MIN_TRIP_SECONDS = 60
MAX_SPEED_MPH = 50

# Category tags used by the merged pickup table.
FHV = "FHV"
GREEN = "Green"
YELLOW = "Yellow"
CATEGORIES = (FHV, GREEN, YELLOW)

"""Column names and feature sets shared by all jobs."""

SERIES_KEYS = ("series_id",)
RUN_KEYS = ("run_id",)

LAG_COLUMNS = ("lag_1", "lag_2", "lag_3", "lag_4", "lag_5")
TARGET = "price_change"

# Feature columns, in the order the models expect.
BASE_FEATURES = ("lag_1", "change_prev", "rolling_mean")
EXTENDED_FEATURES = (
    *LAG_COLUMNS,
    "change_prev",
    "pct_change",
    "rolling_mean",
    "rolling_std",
)
FEATURE_SETS = {"base": BASE_FEATURES, "extended": EXTENDED_FEATURES}

# A feature table row is clean when all of these columns are non-null.
MEASURE_COLUMNS = ("value", *EXTENDED_FEATURES, "price", TARGET)
FEATURE_TABLE_COLUMNS = ("row_idx", "ts", *MEASURE_COLUMNS)

# For feeds imported from CSV, flags whether all of a row's extra columns are populated.
EXTRAS_COMPLETE = "extras_complete"
# Per-feed equivalent of that flag: null when the extras are incomplete, so the row is dropped.
EXTRAS_COLUMN_BY_FEED = {"signal": "signal_extras", "price": "price_extras"}

OUTCOME_COLUMNS = ("actual", "predicted", "residual")

"""Names and defaults shared across the library."""

# The eight numeric profile features, in model order.
BASE_NUMERIC_FEATURES = [
    "txn_d7", "value_d7", "txn_d14", "value_d14",
    "first_p2m_day", "cat_diversity", "p2m_ratio", "city_tier",
]

# The five features derived from the 7- and 14-day activity.
DERIVED_FEATURES = [
    "txn_d14_per_day", "value_d14_per_txn", "txn_acceleration",
    "log_value_d7", "log_value_d14",
]

# The churn model's 14 inputs in model order.
MODEL_FEATURES = BASE_NUMERIC_FEATURES + ["has_first_p2m_d14"] + DERIVED_FEATURES

# Columns of the per-user payment rollup.
USER_FEATURE_COLUMNS = [
    "txn_d7", "value_d7", "txn_d14", "value_d14", "has_first_p2m_d14",
    "first_p2m_day", "cat_diversity", "p2m_ratio", "total_txn", "total_value",
]

PROFILE_COLUMNS = ["city_tier", "age_group", "archetype", "churned"]

# "Never paid a merchant" marker for first_p2m_day.
NEVER_DAY = 999
EARLY_WINDOW_DAYS = 14
DAY_CUTOFFS = [14, 30, 60, 90, 180, 365]

# Category words that mark a person-to-person transfer when the merchant flag is absent.
P2P_WORDS = ["p2p", "transfer", "send", "peer"]

ARCHETYPES = ["Power User", "Regular", "Occasional", "Dormant"]
UNKNOWN = "Unknown"

SEGMENTS = ["Persuadable", "Sure Thing", "Lost Cause", "Sleeping Dog"]
TIER_LABELS = {1: "Tier 1 (Metro)", 2: "Tier 2", 3: "Tier 3"}

# Campaign defaults.
DEFAULT_OFFER_COST = 20.0
DEFAULT_BUDGET = 30000.0
DEFAULT_RESPONSE_RATE = 0.67
UPLIFT_THRESHOLD = 0.60
TREATED_SHARE = 0.40

# Experiment design defaults.
ALPHA = 0.05
POWER = 0.80
EFFECT = 0.05
DAILY_USERS = 500

"""Codes from the bank's feeds that are used in business rules. They are always matched exactly."""

# Bank transfer channels.
WIRE_CHANNELS = ("wire", "instant")

# Card purchase channels.
CARD_CHANNELS = ("pos", "online")

# Categories that make a transaction significant regardless of its amount.
WATCHED_CATEGORIES = (
    "real_estate",
    "legal_services",
    "crypto_exchange",
    "salary_advance",
    "investment",
)

# Categories that represent transfers or income rather than spending.
NON_SPENDING_CATEGORIES = (
    "internal_transfer",
    "salary_income",
    "b2b_transfer",
    "investment",
)

SALARY_CATEGORY = "salary_income"

# Keywords in the (Italian) names of the app's mortgage and investment screens.
MORTGAGE_SCREEN_KEYWORDS = ("mutui", "simulazione")
INVESTMENT_SCREEN_KEYWORDS = ("investimenti", "fondi")

# Categories that the app assigns to its features.
FEATURE_CATEGORIES = ("essential", "exploratory", "commercial")

# Customer defaults, used until a master record overrides them.
DEFAULT_SEGMENT = "retail"
DEFAULT_PATTERN = "ordinary"

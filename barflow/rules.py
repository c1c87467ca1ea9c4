"""Trading strategy constants."""

from datetime import date

# Start date for bar downloads.
HISTORY_START = date(2018, 1, 1)

# A bar is labelled "up" when the next close rises by more than this fraction.
UP_THRESHOLD = 0.002

# Fraction of each symbol's rows, oldest first, used for training.
TRAIN_FRACTION = 0.8

# Number of recent bars the daily run uses to compute features.
LIVE_LOOKBACK_BARS = 120

# Minimum "up" probability for a BUY signal, and the default probability for a symbol without a score.
BUY_THRESHOLD = 0.60
DEFAULT_CONFIDENCE = 0.5

# Position size tiers as (minimum confidence, percent of cash), highest tier first.
SIZE_TIERS = ((0.70, 10), (0.65, 7), (0.60, 5))

# A position is sold once its unrealized P&L, as a fraction of cost basis, reaches either threshold.
STOP_LOSS = -0.02
TAKE_PROFIT = 0.05

# Parameters applied to every submitted order.
ORDER_TYPE = "market"
TIME_IN_FORCE = "gtc"

# An order in any other status counts as open.
CLOSED_STATUSES = ("filled", "canceled", "expired", "rejected")

# Initial cash balance of every account; returns are measured against it.
STARTING_CASH = 100000.0

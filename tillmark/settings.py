"""Business constants used as parameter defaults."""

from datetime import datetime

# Lifetime value = net revenue * frequency * lifespan in years.
CLV_FREQUENCY = 1
CLV_LIFESPAN = 3

# Upper bound on predicted lifetime value, in currency units.
MAX_CLV = 160_000.0

# A purchase has "high returns" when more than this many units were returned.
HIGH_RETURNS_THRESHOLD = 1

# Model evaluation: random seed, holdout fraction, cross-validation folds, neighbours used in oversampling.
SEED = 42
TEST_FRACTION = 0.3
NUM_FOLDS = 3
NUM_NEIGHBOURS = 5

# As-of timestamps for recency in the built-in queries: the end of the purchase history and the end of the feed.
HISTORY_AS_OF = datetime(2023, 12, 31, 12)
FEED_AS_OF = datetime(2024, 3, 1, 12)

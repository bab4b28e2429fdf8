"""Business requirements and conventions shared across jobs."""

# Requirements: decline precision, monthly customer loss in roubles, and throughput in transactions per second.
MIN_PRECISION = 0.95
MONTHLY_LOSS_LIMIT = 500_000
NORMAL_RATE = 50
PEAK_RATE = 400

# Cleaning: the sentinel id for unknown customers, and the outlier fence in interquartile ranges above q3.
UNKNOWN_CUSTOMER_ID = -9999
FENCE_WIDTH = 3.0

# A model without a tuned threshold declines transactions whose fraud probability is strictly above this.
DEFAULT_THRESHOLD = 0.5

# Model training and comparison.
DAILY_EXPERIMENT = "card-fraud"
SEED = 42
TEST_FRACTION = 0.3
VALIDATION_FRACTION = 0.2
BOOTSTRAP_REPLICATES = 100
SIGNIFICANCE_LEVEL = 0.05

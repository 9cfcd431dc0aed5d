"""The time-based split between the training period and the holdout period used to evaluate models."""

from datetime import datetime

HOLDOUT_START = datetime(2026, 3, 31)

"""Models trained on the data lake. Each runs its expensive steps as Spark aggregations."""

# Default train/test split: train on data before 2025-04-14 (UTC) and test on the rest.
DEFAULT_SPLIT_TIME = 1_744_588_800

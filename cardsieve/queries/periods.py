"""Default dates for the queries, fixed so that results are reproducible."""

from datetime import UTC, datetime

# Earlier transactions are the baseline for drift and the training data for models.
BASELINE_END = datetime(2024, 1, 22, tzinfo=UTC)

# Default load timestamp for export lines that do not have one.
LOAD_TIME = datetime(2024, 2, 5, tzinfo=UTC)

# Registration timestamp for newly trained models, also used to derive their version.
RELEASE_TIME = datetime(2024, 2, 19, tzinfo=UTC)

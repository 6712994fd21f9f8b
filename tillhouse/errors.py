"""Non-retryable errors caused by invalid batch data."""


class BatchRefused(Exception):
    """Raised when a batch violates a constraint of its target. No rows are loaded."""


class AmbiguousMerge(BatchRefused):
    """Raised when multiple source rows match the same target row."""


def describe(error: Exception) -> str:
    """Format an exception for the run log."""
    return f"{type(error).__name__}: {error}"

"""Errors raised when a job's data quality checks fail."""


class DataCheckError(RuntimeError):
    """Raised when a job's input or output is inconsistent. Nothing is published."""


def check(condition: bool, message: str) -> None:
    """Raise ``DataCheckError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise DataCheckError(message)

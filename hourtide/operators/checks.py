"""Data quality checks that raise an error or warn when a DataFrame of violations is non-empty."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame

MAX_EXAMPLES_SHOWN = 20


def _format_examples(problems: DataFrame) -> str:
    rows = problems.limit(MAX_EXAMPLES_SHOWN + 1).collect()
    examples = sorted(
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in rows
    )
    return "; ".join(examples[:MAX_EXAMPLES_SHOWN]) + (
        "; and more" if len(rows) > MAX_EXAMPLES_SHOWN else ""
    )


def fail_if_any(
    problems: DataFrame, message: str, error: type[Exception] = ValueError
) -> None:
    """Raise ``error`` with example rows if ``problems`` is non-empty."""
    if examples := _format_examples(problems):
        raise error(f"{message}: {examples}")


def warn_if_any(problems: DataFrame, message: str) -> None:
    """Emit a warning with example rows if ``problems`` is non-empty."""
    if examples := _format_examples(problems):
        warnings.warn(f"{message}: {examples}", stacklevel=3)

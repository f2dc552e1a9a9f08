"""Errors raised for input that cannot be loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class InputError(ValueError):
    """Raised when input violates the file format or a table constraint."""


class LoadRejected(InputError):
    """Raised when a load finds invalid records. The stored tables are left unchanged."""

    def __init__(self, errors: Sequence[str], source_rows: Mapping[str, int]) -> None:
        super().__init__("Load rejected: " + "; ".join(errors))
        self.faults = tuple(errors)
        self.source_rows = dict(source_rows)

"""Fault injection helper that fails a job immediately after one of its writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cartlens.sources.tables import Table

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after_write(table: str, label: str) -> Iterator[None]:
    """Inject a failure after a matching write and assert that the block raises it.

    A write matches if its table path ends with ``table`` and its label starts with ``label``.
    """
    original_write = Table._write

    def write_then_fail(self: Table, df, written_label: str) -> None:
        original_write(self, df, written_label)
        if self.path.endswith(table) and written_label.startswith(label):
            raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield

"""Fault injection helpers that simulate a job crash before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfcast.sources import versions
from shelfcast.sources.folders import create_marker


@contextmanager
def dying_before_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure between writing a version of ``table`` and committing it."""
    with _inject_commit_failure(table, commit_first=False):
        yield


@contextmanager
def dying_after_commit(table: str) -> Iterator[None]:
    """Inject and expect a failure immediately after a version of ``table`` is committed."""
    with _inject_commit_failure(table, commit_first=True):
        yield


@contextmanager
def _inject_commit_failure(table: str, commit_first: bool) -> Iterator[None]:
    def mock_create_marker(spark, marker_path: str) -> None:
        should_fail = f"/{table}/" in marker_path
        if commit_first or not should_fail:
            create_marker(spark, marker_path)
        if should_fail:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(versions, "create_marker", mock_create_marker)
        yield

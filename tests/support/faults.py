"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tapemill.sources.folder import HadoopFolder


@contextmanager
def stopped_at_commit(of: str, after: bool = False) -> Iterator[None]:
    """Inject a failure at the first commit under the path `of` and assert that the block raises.

    The failure occurs just before the commit, or just after it if `after` is true.
    """
    original_move = HadoopFolder.move

    def move_with_failure(folder: HadoopFolder, name: str, target: str) -> bool:
        if not folder.path.startswith(of):
            return original_move(folder, name, target)
        if after:
            original_move(folder, name, target)
        raise OSError("stopped for the test")

    with patch.object(HadoopFolder, "move", move_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

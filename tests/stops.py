"""Fault injection: fail a job after its data is written but before the commit is published."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tillcast.sources import files


@contextmanager
def stopped_before_commit(table: str, commit: int = 1):
    """Inject a failure at the given commit (1-based) to a table and assert that the block raises it."""
    original_publish = files.publish_text
    attempts = count(1)

    def publish_or_fail(spark, folder, name, text):
        if f"/{table}/" in folder and next(attempts) == commit:
            raise OSError("stopped for the test")
        original_publish(spark, folder, name, text)

    with patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

"""Fault injection that fails a job after its output is written but before it is marked complete."""

from contextlib import contextmanager

import pytest

from tillmark.sources import files


@contextmanager
def stopped_before_completing(path_part: str):
    """Fail the first marker write whose path contains `path_part` and assert that the block raises."""
    original_write_text = files.write_text

    def failing_write(spark, path, text):
        if path_part in path:
            raise RuntimeError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_text", failing_write)
        yield

"""Fault injection helpers that simulate a job crashing at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from blockweir.sources.files import Folder


@contextmanager
def stopped_at(table: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a write to ``table`` commits, and assert that the enclosed job raises it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target = table in folder.path
        if after_publishing or not is_target:
            original_publish(folder, name, text)
        if is_target:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def roll_back_last_log_entry(*log_dirs: Path) -> None:
    """Delete the latest entry of each checkpoint or file sink log, simulating a crash before it was written."""
    for log_dir in log_dirs:
        last_batch_id = max(
            int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
        )
        for name in (
            str(last_batch_id),
            f"{last_batch_id}.crc",
            f".{last_batch_id}.crc",
        ):
            (log_dir / name).unlink(missing_ok=True)

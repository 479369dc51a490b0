"""Fault injection helpers that crash a job at every commit point."""

from collections.abc import Callable
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tillstream.storage.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crash_after(commits: int):
    """Let the first `commits` renames succeed and fail the rest. Every commit is a rename."""
    remaining_commits = iter(range(commits))
    original_move = Folder.move

    def move_or_crash(folder, source, target):
        if next(remaining_commits, None) is None:
            raise SimulatedCrash
        original_move(folder, source, target)

    with patch.object(Folder, "move", move_or_crash):
        yield


def run_with_simulated_crashes(
    job: Callable[[], object], commits_per_run: int = 1
) -> int:
    """Retry `job` until done, crashing after `commits_per_run` commits; return the crash count."""
    for crash_count in range(100):
        try:
            with crash_after(commits_per_run):
                job()
            return crash_count
        except SimulatedCrash:
            continue
        except StreamingQueryException as error:
            if SimulatedCrash.__name__ not in str(error):
                raise
    raise AssertionError("the job makes no progress between crashes")

"""Helpers for measuring a job's disk usage."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Event
from urllib.parse import urlparse

from amparo.sources.workspace import get_shared_folder


def measure_peak_disk_usage(spark, job) -> int:
    """Run ``job`` and return the peak observed bytes used by its shuffle files and staged tables."""
    shuffle_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    directories = [*shuffle_dirs, urlparse(get_shared_folder(spark).uri).path]
    existing_files = _list_files(directories)
    stop_event = Event()

    def poll_disk_usage() -> int:
        peak = 0
        while not stop_event.wait(0.05):
            peak = max(
                peak,
                sum(map(_get_file_size, _list_files(directories) - existing_files)),
            )
        return peak

    with ThreadPoolExecutor() as pool:
        peak_future = pool.submit(poll_disk_usage)
        try:
            job()
        finally:
            stop_event.set()
    return peak_future.result()


def _list_files(directories) -> set[str]:
    entries = (entry for directory in directories for entry in os.walk(directory))
    return {
        os.path.join(parent, name) for parent, _, names in entries for name in names
    }


def _get_file_size(path: str) -> int:
    with suppress(FileNotFoundError):
        return os.path.getsize(path)
    return 0

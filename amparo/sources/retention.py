"""Retention of an output's table folders once no current version references them."""

import re
from collections.abc import Collection

from amparo.sources.files import ManagedFolder, SharedPath

# Readers may still be using a version until this many newer versions have been published.
GRACE_VERSIONS = 16

SUPERSEDED = "_superseded"

_FOLDER_NAME = re.compile("[0-9]{10}-[0-9a-f]{32}")


class RetentionManager:
    """Creates and tracks the table folders of one run. A run only deletes folders it created."""

    def __init__(self, root: SharedPath):
        self._root = root
        self._own: dict[str, ManagedFolder] = {}
        self._last_listed: dict[str, int] = {}

    def new_folder(self, table: str, version: int) -> str:
        """Create an empty data folder for a table and return its path relative to the output."""
        folder = ManagedFolder(self._root / table, f"{version:010d}")
        name = f"{table}/{folder.path.uri.rpartition('/')[2]}"
        self._own[name], self._last_listed[name] = folder, version
        return name

    def abandon(self, version: int) -> None:
        """Delete the folders written for a version that will not be published."""
        self._remove(
            [name for name, last in self._last_listed.items() if last == version]
        )

    def expire(self, version: int, referenced: Collection[str]) -> None:
        """Record the folders a new version references and delete those past the grace period."""
        self._last_listed.update(dict.fromkeys(self._own.keys() & referenced, version))
        cutoff_version = version - GRACE_VERSIONS
        self._remove(
            [name for name, last in self._last_listed.items() if last < cutoff_version]
        )

    def set_aside(self, table: str, referenced: Collection[str]) -> None:
        """Archive a table's superseded exports so readers that ignore manifests do not see them."""
        for name in filter(_FOLDER_NAME.fullmatch, (self._root / table).names()):
            if f"{table}/{name}" not in referenced:
                (self._root / SUPERSEDED / table).make_folder()
                (self._root / table / name).move_to(
                    self._root / SUPERSEDED / table / name
                )

    def _remove(self, names: list[str]) -> None:
        for name in names:
            self._own.pop(name).remove()
            del self._last_listed[name]

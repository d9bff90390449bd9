"""Crash-safe directory updates using staged writes and a commit marker.

Spark's overwrite mode clears the target before writing. Instead, new files are staged in a sibling
directory, ``_NAME.writes``, and a marker file commits the list of renames that publish them. A crash
before the commit leaves the target untouched; after it, the next caller completes the renames.
Replaced data is retained under ``_NAME.writes``, hidden from readers.
"""

import json
import uuid
from datetime import UTC, datetime

from tidebook.sources.folders import Folder

_PENDING_MARKER_FILE = "pending.json"


class Staging:
    """The staging area for writes to one target path."""

    def __init__(self, target: Folder) -> None:
        self.parent, self.name = target.split()
        self.writes = f"_{self.name}.writes"

    def complete(self) -> None:
        """Apply the remaining renames of a committed write. Safe to retry if interrupted."""
        marker_path = f"{self.writes}/{_PENDING_MARKER_FILE}"
        if not self.parent.exists(marker_path):
            return
        manifest = json.loads(self.parent.read_text(marker_path))
        for staged_path, target_path, backup_path in manifest["renames"]:
            if self.parent.exists(staged_path):
                if backup_path and not self.parent.exists(backup_path):
                    self.parent.move(target_path, backup_path)
                self.parent.move(staged_path, target_path)
        self.parent.move(marker_path, f"{manifest['write']}/done.json")


class StagedWrite:
    """Files staged under ``path`` and the renames that publish them on commit."""

    def __init__(self, staging: Staging) -> None:
        self._staging, self._renames = staging, []
        self._own = (
            f"{staging.writes}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.path = f"{staging.parent.path}/{self._own}/new"

    def add(self, relative_path: str) -> None:
        """Queue a move of a staged file or directory to the same relative path in the target."""
        self._renames.append(
            (
                f"{self._own}/new/{relative_path}",
                f"{self._staging.name}/{relative_path}",
                None,
            )
        )

    def swap(self, relative_path: str = "", keep_as: str | None = None) -> None:
        """Like :meth:`add`, but back up any existing data at the target path.

        If ``keep_as`` is set, the existing data is moved into the staged output under that name.
        """
        target_path = f"{self._staging.name}/{relative_path}"
        backup_path = (
            f"{self._own}/new/{keep_as}"
            if keep_as
            else f"{self._own}/old/{relative_path}"
        )
        target_exists = self._staging.parent.exists(target_path)
        self._renames.append(
            (
                f"{self._own}/new/{relative_path}",
                target_path,
                backup_path if target_exists else None,
            )
        )

    def commit(self) -> None:
        """Write the commit marker, then apply the queued renames."""
        parent = self._staging.parent
        temp_marker_path = f"{self._own}/{_PENDING_MARKER_FILE}"
        parent.write_text(
            temp_marker_path, json.dumps({"write": self._own, "renames": self._renames})
        )
        parent.move(temp_marker_path, f"{self._staging.writes}/{_PENDING_MARKER_FILE}")
        self._staging.complete()

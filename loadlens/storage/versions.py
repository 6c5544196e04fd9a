"""Atomic commits to an output directory.

Spark's overwrite mode deletes before it writes, so a job that fails midway leaves no readable data. Instead, each write
goes to a new subdirectory, and a small numbered manifest then records which subdirectories are current::

    _versions/0000000002.json        {"poll_date=2025-02-03": ["write=v5f0c..."]}
    write=v5f0c.../poll_date=2025-02-03/part-....parquet

Readers see the state either before or after a commit, and a DataFrame stays pinned to the snapshot it was created from.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from loadlens.storage.location import HadoopPath, OwnedPath

# Placeholder partition name for unpartitioned output.
UNPARTITIONED = ""

# Retention period for superseded files, so readers that started before a commit can finish.
GRACE_SECONDS = 3_600

# Maps each partition folder name to the write folders that contain its files, oldest first.
type Writes = dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    """A snapshot of an output directory. Version 0 is the state before the first commit."""

    number: int
    writes: Writes


class VersionedFolder:
    """A single-writer output directory. If two writers commit from the same base version, the second fails."""

    def __init__(self, location: HadoopPath) -> None:
        self.location = location
        self._log = location / "_versions"
        self._replaced_at: dict[OwnedPath, float | None] = {}
        self._known: Version | None = None

    def _entry(self, version_number: int) -> HadoopPath:
        return self._log / f"{version_number:010d}.json"

    def current(self) -> Version:
        """Return the latest version, listing the commit log only if the cached version is stale or missing."""
        cached = self._known
        if (
            cached is None
            or self._entry(cached.number + 1).exists()
            or not self._entry(cached.number).exists()
        ):
            if (name := self._log.last_name("*.json")) is None:
                return Version(0, {})
            self._known = Version(
                int(name.removesuffix(".json")),
                json.loads((self._log / name).read_text()),
            )
        return self._known

    def new_write(self) -> OwnedPath:
        """Allocate a write folder that is invisible to readers until a commit references it."""
        folder = self.location.new_folder("write=v")
        self._replaced_at[folder] = None
        return folder

    def commit(self, base: Version, writes: Writes) -> None:
        """Commit ``writes`` as the next version after ``base``."""
        manifest = self._entry(base.number + 1).create_text(
            json.dumps(writes, sort_keys=True)
        )
        self._known = Version(base.number + 1, writes)
        self._remove_own_replaced_files(
            in_use={name for names in writes.values() for name in names}
        )
        self._replaced_at[manifest] = None

    def _remove_own_replaced_files(self, in_use: set[str]) -> None:
        """Delete superseded files after the retention period, so long-running streams do not accumulate them.

        Files written by earlier runs are never deleted.
        """
        now = time.monotonic()
        for path, replaced_at in list(self._replaced_at.items()):
            if path.name in in_use:
                continue
            if replaced_at is None:
                self._replaced_at[path] = now
            elif now - replaced_at >= GRACE_SECONDS:
                path.remove()
                del self._replaced_at[path]

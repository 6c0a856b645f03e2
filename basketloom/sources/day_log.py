"""A write-ahead log of changed days, so downstream jobs can find them without scanning any data.

A write logs its days before it starts (`announce`) and commits when it finishes (`settle`). An interrupted write may
have changed some of its days, so its entry is kept and committed along with the next successful write.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from basketloom.sources.storage import Folder

_ANNOUNCED, _SETTLED = "announced", "settled"
_LABEL_MARKER = "#"


class DayLog:
    """A change log stored as one small file per entry, with IDs starting at 1. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def announce(self, days: Collection[date], label: str = "") -> int:
        """Log the days that a write is about to change, and return the new entry's ID."""
        entry_id = self._last(_ANNOUNCED) + 1
        self._folder.write_note(
            f"{_ANNOUNCED}/{entry_id}",
            "\n".join([*map(str, sorted(days)), _LABEL_MARKER + label]),
        )
        return entry_id

    def settle(self, message: str = "") -> None:
        """Commit all pending entries, recording that no logged write is still in progress."""
        if (entry_id := self._last(_ANNOUNCED)) > self.settled():
            self._folder.write_note(f"{_SETTLED}/{entry_id}", message)

    def settled(self) -> int:
        """Return the ID of the last committed entry, or 0 if there is none."""
        return self._last(_SETTLED)

    def remark(self) -> str | None:
        """Return the latest commit message, or None if nothing has been committed."""
        entry_id = self.settled()
        return self._folder.read_note(f"{_SETTLED}/{entry_id}") if entry_id else None

    def days(self, after_id: int, through_id: int) -> set[date]:
        """Return the days logged between `after_id` (exclusive) and `through_id` (inclusive)."""
        if through_id < after_id:
            raise ValueError(
                f"{self._folder.path} ends at entry {through_id}, but entry {after_id} has been read before"
            )
        return {
            day
            for entry_id in range(after_id + 1, through_id + 1)
            for day in self._entry(entry_id)[0]
        }

    def entries(self, after_id: int) -> list[tuple[set[date], str]]:
        """Return the days and label of every entry after `after_id`, whether committed or not."""
        return [
            self._entry(entry_id)
            for entry_id in range(after_id + 1, self._last(_ANNOUNCED) + 1)
        ]

    def unsettled_days(self) -> set[date]:
        """Return the days logged by interrupted or in-progress writes."""
        return self.days(self.settled(), self._last(_ANNOUNCED))

    def _entry(self, entry_id: int) -> tuple[set[date], str]:
        days, _, label = self._folder.read_note(f"{_ANNOUNCED}/{entry_id}").partition(
            _LABEL_MARKER
        )
        return set(map(date.fromisoformat, days.split())), label

    def _last(self, state: str) -> int:
        return max(
            (int(name) for name in self._folder.names(state) if name.isdigit()),
            default=0,
        )

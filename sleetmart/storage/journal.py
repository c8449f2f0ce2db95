"""An append-only journal of start and finish events for load commands."""

import threading
from typing import NamedTuple

from sleetmart.storage.files import Folder

STARTED = "started"
FINISHED = "finished"
DROPPED = "dropped"


class JournalEntry(NamedTuple):
    """An event recorded for a command during a load attempt."""

    sequence: int
    attempt: int
    command: str
    event: str


class Journal:
    """A command event log. Each entry is encoded in the name of an empty file, so writes are atomic."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._writing = threading.Lock()

    def entries(self) -> list[JournalEntry]:
        """Return all entries, oldest first."""
        fields = (name.split("-") for name in self.folder.names() if name[0].isdigit())
        return sorted(
            JournalEntry(int(sequence), int(attempt), *rest)
            for sequence, attempt, *rest in fields
        )

    def latest(self) -> dict[str, JournalEntry]:
        """Return the latest entry for each command."""
        return {entry.command: entry for entry in self.entries()}

    def next_attempt(self) -> int:
        """Return the next attempt number."""
        return max((entry.attempt for entry in self.entries()), default=0) + 1

    def record(self, attempt: int, command: str, event: str) -> None:
        """Append an entry."""
        with self._writing:
            self.folder.mark(f"{len(self.entries()):06d}-{attempt}-{command}-{event}")

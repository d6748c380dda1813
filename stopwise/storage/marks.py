"""Commit markers, which track the last batch committed to the tables in a directory.

A plain append duplicates rows when a failed batch is replayed, and a plain overwrite loses a
partition if interrupted. Instead, Spark writes each batch to a staging directory, ``begun.json``
records the target paths, the files are moved there, and ``done.json`` commits them. While either
marker is being written, the other is intact. The next writer completes any interrupted commit.
"""

import json
import posixpath
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError

from stopwise.storage.files import Folder

_BEGUN, _DONE = "begun.json", "done.json"

# Exceptions that Hadoop raises when reading a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class CommitMarker(NamedTuple):
    """Commit metadata: the batch ``number`` and each input's ``progress`` as of that batch.

    ``moves`` maps each directory in ``staging`` to the target path prefix for its files.
    ``replaced`` lists the directories that the batch supersedes.
    """

    number: int
    progress: dict[str, Any]
    staging: str
    moves: dict[str, str]
    replaced: list[str]


class BatchMark:
    """The commit markers in ``directory``. Their size depends on the last batch, not the tables."""

    def __init__(self, directory: Folder):
        self._folder = directory

    def last(self) -> CommitMarker:
        """Return the marker of the last batch visible to readers, or batch 0 if there is none."""
        if not self._folder.exists(_DONE):
            return CommitMarker(0, {}, "", {}, [])
        return self._load(_DONE) or self._load(_BEGUN)

    def has_passed(self, batch_number: int) -> bool:
        """Return whether a batch after ``batch_number`` has started committing."""
        begin_marker = self._load(_BEGUN)
        return begin_marker is not None and begin_marker.number > batch_number

    def resume(self) -> CommitMarker:
        """Complete any interrupted commit and return the last marker. For the writer's use only."""
        begin_marker = self._load(_BEGUN)
        if begin_marker and begin_marker != self._load(_DONE):
            self._finish(begin_marker)
        return begin_marker or self.last()

    def commit(self, marker: CommitMarker) -> None:
        """Commit a batch's staged files. The batch is durable once ``begun.json`` is written."""
        self._folder.write_text(_BEGUN, json.dumps(marker._asdict()))
        self._finish(marker)

    def _finish(self, marker: CommitMarker) -> None:
        def move_files(source_dir: str, target_prefix: str) -> None:
            self._folder.create(posixpath.dirname(target_prefix))
            for name in self._folder.children(source_dir):
                self._folder.move(f"{source_dir}/{name}", target_prefix + name)

        with ThreadPoolExecutor() as pool:
            list(pool.map(move_files, marker.moves, marker.moves.values()))
        self._folder.write_text(_DONE, json.dumps(marker._asdict()))
        self._folder.free(marker.staging)

    def _load(self, name: str) -> CommitMarker | None:
        if not self._folder.exists(name):
            return None
        try:
            return CommitMarker(**json.loads(self._folder.read_text(name)))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return None
            raise

"""Take a lock-free, per-task snapshot of the committed state of a database that a solver may be writing to.

A write-ahead log (WAL) holds committed changes that are not yet in the main file. A rollback journal undoes changes
that a running or crashed solver has written to the main file but not committed. In both modes, a page is logged before
it changes in the main file, so even a torn copy of the main file can be recovered from a later copy of the same log.

A log is identified by its header, where SQLite writes new random values whenever it restarts the log. These are
compared before and after copying, so concurrent appends do not invalidate the snapshot. For a file without a log, the
size, modification time and change counter are compared instead. On a mismatch, the copy is retried.
"""

import errno
import shutil
import sqlite3
import tempfile
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from pathlib import Path
from typing import NamedTuple

from pyarrow import fs as arrow_fs

from loadcrest.runtime.shared import MOUNT_SETTING
from loadcrest.sources.folders import LARGEST_VALUE_BYTES

# Suffix that SQLite appends to the database file name for each log type.
LOG_SUFFIXES = {"wal": "-wal", "journal": "-journal"}
# Delay in seconds before each copy attempt.
RETRY_DELAYS = (0, 0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1, 2)

# Magic bytes at the start of a journal with changes to roll back, and at the end of one referencing a super-journal.
_JOURNAL_MAGIC = bytes.fromhex("d9d505f920a163d7")
# Prefix of the WAL magic number, shared by both checksum byte orders.
_WAL_MAGIC = bytes.fromhex("377f06")
# Header byte ranges of the WAL salts, the journal nonce and the database change counter.
_SALTS = slice(16, 24)
_NONCE = slice(12, 16)
_CHANGE_COUNTER = slice(24, 28)
_HEADER_BYTES = 32


class Snapshot(NamedTuple):
    """A database snapshot, either as in-memory ``content`` or as a ``location`` that SQLite can open."""

    content: bytes | None = None
    location: str | None = None


class _VersionStamp(NamedTuple):
    """The suffixes of the active ``logs``, and an ``epoch`` within which all copies are mutually consistent."""

    logs: Sequence[str]
    epoch: tuple


def _references_super_journal(journal_path: Path) -> bool:
    with open(journal_path, "rb") as stream:
        stream.seek(max(journal_path.stat().st_size - len(_JOURNAL_MAGIC), 0))
        return stream.read() == _JOURNAL_MAGIC


def apply_logs(copy_path: Path) -> None:
    """Apply the adjacent WAL or rollback journal to a database copy. SQLite determines which logged pages to use."""
    main_file_size = copy_path.stat().st_size
    journal_path = Path(f"{copy_path}{LOG_SUFFIXES['journal']}")
    # The commit status depends on a super-journal on the solver's machine, which SQLite would also delete.
    if journal_path.exists() and _references_super_journal(journal_path):
        raise sqlite3.DatabaseError(
            "its rollback journal belongs to a transaction over several databases"
        )
    with closing(sqlite3.connect(copy_path)) as connection:
        # Exclusive locking avoids shared memory, which network mounts do not support.
        connection.executescript(
            "PRAGMA locking_mode = EXCLUSIVE; PRAGMA synchronous = OFF"
        )
        if main_file_size % connection.execute("PRAGMA page_size").fetchone()[0]:
            raise sqlite3.DatabaseError("file is cut short")
        connection.execute("PRAGMA journal_mode = DELETE").fetchall()


def is_inactive_journal(suffix: str, header: bytes | None) -> bool:
    """Return whether the log is a rollback journal that SQLite has truncated or zeroed and retained for reuse."""
    return (
        suffix == LOG_SUFFIXES["journal"]
        and header is not None
        and not header.startswith(_JOURNAL_MAGIC)
    )


def create_temp_dir(mount: str | None) -> tempfile.TemporaryDirectory:
    if mount is None:
        raise sqlite3.DatabaseError(
            f"its write-ahead log or journal cannot be applied without {MOUNT_SETTING}"
        )
    return tempfile.TemporaryDirectory(dir=mount)


def _read_version_stamp(filesystem: arrow_fs.FileSystem, path: str) -> _VersionStamp:
    def read_header(suffix: str) -> bytes:
        with filesystem.open_input_stream(path + suffix, compression=None) as stream:
            return stream.read(_HEADER_BYTES)

    def read_log_header(suffix: str) -> bytes:
        try:
            return (
                read_header(suffix)
                if filesystem.get_file_info(path + suffix).is_file
                else b""
            )
        except OSError as error:
            if (
                isinstance(error, FileNotFoundError)
                or error.errno == errno.ENAMETOOLONG
            ):
                return b""
            raise

    def read_main_version() -> tuple:
        file_info = filesystem.get_file_info(path)
        return file_info.size, file_info.mtime_ns, read_header("")[_CHANGE_COUNTER]

    # Check the main file before and after reading the logs to detect a short transaction that commits in between.
    version_before = read_main_version()
    headers = {suffix: read_log_header(suffix) for suffix in LOG_SUFFIXES.values()}
    log_suffixes = [
        suffix
        for suffix, header in headers.items()
        if header and not is_inactive_journal(suffix, header)
    ]
    if LOG_SUFFIXES["journal"] in log_suffixes:
        return _VersionStamp(log_suffixes, (headers[LOG_SUFFIXES["journal"]][_NONCE],))
    if headers[LOG_SUFFIXES["wal"]].startswith(_WAL_MAGIC):
        return _VersionStamp(log_suffixes, (headers[LOG_SUFFIXES["wal"]][_SALTS],))
    return _VersionStamp(log_suffixes, (version_before, read_main_version()))


def _snapshot_with_retry(
    filesystem: arrow_fs.FileSystem,
    path: str,
    take_snapshot: Callable[[Sequence[str]], Snapshot],
) -> Snapshot:
    """Call ``take_snapshot`` with the active log suffixes, retrying if a concurrent write invalidates the result."""
    for delay in RETRY_DELAYS:
        time.sleep(delay)
        stamp_before = _read_version_stamp(filesystem, path)
        # A log is deleted when its transaction or solver ends. If the main file is missing, the next stamp read raises.
        with suppress(FileNotFoundError):
            snapshot = take_snapshot(stamp_before.logs)
            if _read_version_stamp(filesystem, path) == stamp_before:
                return snapshot
    raise sqlite3.DatabaseError("file kept changing while it was read")


def _read_content(filesystem: arrow_fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as stream:
        if stream.size() > LARGEST_VALUE_BYTES:
            raise sqlite3.DatabaseError(
                f"file is too large to be read without {MOUNT_SETTING}"
            )
        return stream.read()


def _copy_file(filesystem: arrow_fs.FileSystem, path: str, target_path: str) -> None:
    with filesystem.open_input_stream(path, compression=None) as source, open(
        target_path, "wb"
    ) as target:
        shutil.copyfileobj(source, target)


@contextmanager
def committed_file(
    filesystem: arrow_fs.FileSystem,
    path: str,
    mount: str | None,
    is_large: bool,
    is_logged: bool,
    in_place: bool = True,
) -> Iterator[Snapshot]:
    """Yield the committed state as of some point during this call. Any copy on the mount is deleted on exit.

    :param is_large: yield a location instead of in-memory content where possible.
    :param is_logged: whether the file listing included a log. Mounts are always checked, as a log can appear at any
        time. Other filesystems only replace whole files, so a file without a log is read directly.
    :param in_place: read a large mounted file that has no log without copying it. The file must not change meanwhile.
    """
    is_mounted = isinstance(filesystem, arrow_fs.LocalFileSystem)

    def take_snapshot(log_suffixes: Sequence[str]) -> Snapshot:
        cleanup_stack.close()
        if not log_suffixes and is_large and is_mounted and in_place:
            return Snapshot(location=path)
        if not log_suffixes and not (is_large and mount):
            return Snapshot(content=_read_content(filesystem, path))
        copy_path = f"{cleanup_stack.enter_context(create_temp_dir(mount))}/copy"
        for suffix in ("", *log_suffixes):
            _copy_file(filesystem, path + suffix, copy_path + suffix)
        return Snapshot(location=copy_path)

    with ExitStack() as cleanup_stack:
        snapshot = (
            _snapshot_with_retry(filesystem, path, take_snapshot)
            if is_mounted or is_logged
            else take_snapshot(())
        )
        is_copy = snapshot.location not in (None, path)
        if is_copy and any(
            Path(snapshot.location + suffix).exists()
            for suffix in LOG_SUFFIXES.values()
        ):
            apply_logs(Path(snapshot.location))
        yield snapshot

"""Traverse a folder tree during scan planning, when no Spark job can be run to list it."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from posixpath import join

from pyarrow import fs as arrow_fs

from loadcrest.runtime import paths

_LISTING_CONCURRENCY = 16


class FolderTree:
    """The files under a qualified URI that end with one of ``suffixes``. The URI may also point to a single file."""

    def __init__(self, uri: str, suffixes: Sequence[str]):
        self.filesystem, self.top = paths.open_in_task(uri)
        self.root = uri
        self._suffixes = tuple(suffixes)
        self._only = None
        entry = self.filesystem.get_file_info(self.top)
        if entry.type == arrow_fs.FileType.NotFound:
            raise FileNotFoundError(f"No such file or folder: {uri}")
        if entry.is_file:
            self.root, self.top = uri.rpartition("/")[0], self.top.rpartition("/")[0]
            self._only = {
                entry.base_name.removesuffix(suffixes[0]) + suffix
                for suffix in suffixes
            }

    def _entries(self, folder: str) -> list[arrow_fs.FileInfo]:
        # Subfolders may be deleted at any time. A missing root more likely means a lost mount than deleted files.
        selector = arrow_fs.FileSelector(
            join(self.top, folder), allow_not_found=bool(folder)
        )
        return [
            e
            for e in self.filesystem.get_file_info(selector)
            if self._only is None or e.base_name in self._only
        ]

    def _wanted(self, entries: list[arrow_fs.FileInfo]) -> list[arrow_fs.FileInfo]:
        return sorted(
            (e for e in entries if e.is_file and e.base_name.endswith(self._suffixes)),
            key=lambda e: e.path,
        )

    def files(self, folder: str) -> list[arrow_fs.FileInfo]:
        """List the matching files in one folder, sorted by name. Pass '' for the root."""
        return self._wanted(self._entries(folder))

    def walk(self) -> Iterator[tuple[str, list[arrow_fs.FileInfo]]]:
        """Yield each folder with its ``files``, holding only a few folders' listings in memory at a time."""
        pending = [""]
        with ThreadPoolExecutor(_LISTING_CONCURRENCY) as pool:
            while folders := pending[-_LISTING_CONCURRENCY:]:
                del pending[-_LISTING_CONCURRENCY:]
                for folder, entries in zip(folders, pool.map(self._entries, folders)):
                    pending += (
                        join(folder, e.base_name)
                        for e in entries
                        if e.type == arrow_fs.FileType.Directory
                    )
                    yield folder, self._wanted(entries)

"""Custom exceptions raised by loadcrest jobs."""


class LoadcrestError(Exception):
    """Base class for all loadcrest exceptions."""


class ElementMismatchError(LoadcrestError):
    """Two databases have conflicting definitions of the same element."""


class UnreadableSourceError(LoadcrestError):
    """A source file has no content, is not a database, is truncated or contains a corrupt table."""

    @classmethod
    def naming(
        cls, folder: str, file_name: str, table: str | None, error: str
    ) -> "UnreadableSourceError":
        """Build the error for a table, or for the whole file if ``table`` is None."""
        table_prefix = "" if table is None else f"table {table!r} of "
        return cls(
            f"Cannot read {table_prefix}{file_name!r} in folder {folder!r}: {error}."
        )


class MissingColumnError(LoadcrestError):
    """A table is missing a column that the job is configured to use."""


class SharedFolderError(LoadcrestError):
    """No shared folder accessible to all executors is configured for the cluster."""


class ConcurrentWriteError(LoadcrestError):
    """Another job published to the same output concurrently."""

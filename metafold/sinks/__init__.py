"""Table writes. Every write goes to a new folder; a commit record then switches the
table to it, so a failed write leaves the previous version in place."""

from metafold.sinks.tables import VersionedTable, WriteResult, stage

__all__ = ["VersionedTable", "WriteResult", "stage"]

"""Reading and writing tables and the vector snapshot."""

from cadenza.sources.tables import (
    read_playlist_json,
    read_table,
    read_tables,
    write_table,
)
from cadenza.sources.snapshot import load_snapshot, save_snapshot

__all__ = [
    "load_snapshot",
    "read_playlist_json",
    "read_table",
    "read_tables",
    "save_snapshot",
    "write_table",
]

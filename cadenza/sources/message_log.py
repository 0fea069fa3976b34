"""A stream source for message logs: folders of text files that keep growing.

Spark's own file source reads each file once, so lines appended later are
lost. This source remembers how far it has read each file, and a restarted
query goes on from there. ``spark.dataSource.register(MessageLog)``, then::

    spark.readStream.format("message_log").option("path", "/logs/requests").load()

gives ``file``, ``position`` (the byte where the line begins) and ``value``
(the line). A last line without its line end is still being written and waits.
A file may be removed once it has been read; one that got shorter is an error.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT_BYTES = 64 << 20
_TAIL = 1 << 16
_BATCH_BYTES = 4 << 20


@dataclass
class Lines(InputPartition):
    """The lines of a file that begin from ``low`` on and before ``high``."""

    file: str
    low: int
    high: int
    at_line: bool  # whether a line begins at ``low``


class MessageLog(DataSource):
    """Options: ``path``, a folder that Arrow can open on all executors, and
    ``splitBytes``, how much of a file one task reads (64 MB)."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return "file string, position long, value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        if "path" not in self.options:
            raise ValueError("message_log needs the option path")
        return MessageLogReader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)))


class MessageLogReader(DataSourceStreamReader):
    """An offset holds the end of the last whole line of every file."""

    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes
        self._ends: dict[str, tuple[int, int]] = {}  # file -> its size when last seen, end of its last line

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = self._folder()
        ends = {}
        for info in files.get_file_info(fs.FileSelector(folder)):
            if info.type != fs.FileType.File or info.base_name.startswith(("_", ".")):
                continue
            seen = self._ends.get(info.base_name)
            ends[info.base_name] = seen if seen and seen[0] == info.size else (info.size, _last_line_end(files, info))
        self._ends = ends
        return {name: end for name, (_, end) in ends.items()}

    def partitions(self, start: dict, end: dict) -> list[Lines]:
        found = []
        for name, high in end.items():
            low = start.get(name, 0)
            if high < low:
                raise ValueError(f"{name} is shorter than what was already read of it")
            found += [Lines(name, at, min(at + self.split_bytes, high), at == low) for at in range(low, high, self.split_bytes)]
        return found

    def read(self, partition: Lines) -> Iterator[pa.RecordBatch]:
        files, folder = self._folder()
        with io.BufferedReader(files.open_input_file(f"{folder}/{partition.file}"), 1 << 20) as log:
            at = partition.low
            if not partition.at_line:
                log.seek(at - 1)
                at += len(log.readline()) - 1
            else:
                log.seek(at)
            while at < partition.high:
                positions, lines, size = [], [], 0
                while at < partition.high and size < _BATCH_BYTES:
                    line = log.readline()
                    positions.append(at)
                    lines.append(line.rstrip(b"\r\n").decode("utf-8", "replace"))
                    at, size = at + len(line), size + len(line)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition.file] * len(lines)), pa.array(positions, pa.int64()), pa.array(lines, pa.string())],
                    ["file", "position", "value"],
                )


def _last_line_end(files: fs.FileSystem, info: fs.FileInfo) -> int:
    """Where the last whole line of a file ends; 0 without one."""
    with files.open_input_file(info.path) as log:
        high = info.size
        while high > 0:
            low = max(high - _TAIL, 0)
            found = log.read_at(high - low, low).rfind(b"\n")
            if found >= 0:
                return low + found + 1
            high = low
    return 0

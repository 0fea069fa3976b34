"""Growing message logs are read once, also across restarts. All messages are made up for the tests."""

from __future__ import annotations

import pytest

from cadenza.sources.message_log import MessageLog, MessageLogReader
from cadenza.streaming.common import queued_requests, run_to_completion, stream_source


def _append(path: str, data: bytes) -> None:
    with open(path, "ab") as log:
        log.write(data)


@pytest.mark.parametrize("split", [1, 3, 7, 1000])
def test_splits_give_every_line_once(tmp_path, split):
    _append(f"{tmp_path}/a", "one\n\nträge\r\nfour four four\nunfinished".encode())
    _append(f"{tmp_path}/b", b"")
    _append(f"{tmp_path}/_hidden", b"no\n")
    reader = MessageLogReader(str(tmp_path), split)
    end = reader.latestOffset()
    lines = [row for p in reader.partitions({}, end) for batch in reader.read(p) for row in batch.to_pylist()]
    assert [r["value"] for r in lines] == ["one", "", "träge", "four four four"]
    assert [r["position"] for r in lines] == [0, 4, 5, 13]
    assert reader.partitions(end, end) == []


def test_a_shortened_file_is_an_error(tmp_path):
    _append(f"{tmp_path}/a", b"one\n")
    reader = MessageLogReader(str(tmp_path), 10)
    with pytest.raises(ValueError, match="shorter"):
        reader.partitions({"a": 9}, reader.latestOffset())


def test_a_restart_in_the_middle_of_a_line_loses_and_repeats_nothing(spark, scratch, tmp_path):
    spark.dataSource.register(MessageLog)

    def run() -> None:
        stream = stream_source(spark, fmt="message_log", options={"path": str(tmp_path), "splitBytes": 50})
        run_to_completion(
            queued_requests(stream).writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
            .trigger(availableNow=True).start(f"{scratch}/out")
        )

    message = '{"msg_offset": %d, "received_at": "2024-05-01T10:00:00.000Z", "body": "b%d"}\n'
    _append(f"{tmp_path}/a", (message % (1, 1) + message % (2, 2) + "not json\n").encode() + (message % (3, 3)).encode()[:20])
    run()
    rows = lambda: sorted((r.msg_offset or 0, r.body) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert rows() == [(0, "not json"), (1, "b1"), (2, "b2")]
    _append(f"{tmp_path}/a", (message % (3, 3)).encode()[20:])
    _append(f"{tmp_path}/b", (message % (4, 4)).encode())
    run()
    run()
    assert rows() == [(0, "not json"), (1, "b1"), (2, "b2"), (3, "b3"), (4, "b4")]

"""Line removal in a text of very many lines, which must not cost their square."""

import time

from cadenza.llm.lines import remove_repeated_lines


def test_a_text_of_repeated_lines(spark):
    """Invented lines: a few that repeat all over, and pairs that differ by one word."""
    said = [f"line {i % 7} is said over and over again here" if i % 2 else f"only once does number {i} stand in this long text" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(said)), (2, "a\nb\na"), (3, None)], "doc_id long, text string")
    started = time.monotonic()
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert time.monotonic() - started < 120
    assert got == {1: "\n".join([said[0], said[1]]), 2: "a\nb", 3: None}

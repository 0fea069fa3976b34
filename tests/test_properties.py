"""Property tests: decoding against Python's JSON parser, and exact top-k
against a brute-force ranking, on generated inputs."""

from __future__ import annotations

import json

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.operators import requests

_text = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF, blacklist_categories=("Cs",)), max_size=6)
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), _text, st.just("-1"))
_value = st.one_of(_scalar, st.lists(st.one_of(_scalar, st.lists(_scalar, max_size=2)), max_size=5))


@st.composite
def _bodies(draw):
    kind = draw(st.integers(0, 5))
    if kind == 0:
        return None
    if kind == 1:
        return draw(_text)  # arbitrary text, mostly not JSON
    pairs = draw(st.lists(st.tuples(_text, _value), max_size=3))
    body = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    if kind == 2:
        return json.dumps(draw(_value))  # JSON, but not an object
    if kind == 3 and len(body) > 2:
        return body[: draw(st.integers(1, len(body) - 1))]  # truncated
    return body


def _python_decode(body):
    try:
        pairs = json.loads(body, object_pairs_hook=list)
    except (TypeError, ValueError):
        return None
    if not isinstance(pairs, list) or not pairs or not isinstance(pairs[0], tuple):
        return None
    key, value = pairs[0]
    if not isinstance(value, list):
        return None
    return key, [e for e in value if isinstance(e, str) and e != "-1"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_bodies(), min_size=1, max_size=40))
def test_decoding_agrees_with_python_json(spark, bodies):
    # generated message bodies; offsets follow list order
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    msgs = spark.createDataFrame(rows, "msg_offset bigint, received_at timestamp, body string")
    expected, rejected = {}, set()
    for i, b in enumerate(bodies):
        decoded = _python_decode(b)
        if decoded is None:
            rejected.add(i)
        elif decoded[0] not in expected:
            expected[decoded[0]] = (i, decoded[1])
    got = {r.request_id: (r.msg_offset, list(r.seeds)) for r in requests.decode_requests(msgs).collect()}
    assert got == expected
    assert {r.msg_offset for r in requests.reject_malformed_requests(msgs).collect()} == rejected

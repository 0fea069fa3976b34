"""Secrets in texts, told from harmless lookalikes by a random forest.

Every long run of key-like characters is a candidate, and so is any value that
is assigned to a name such as password, secret or token. The forest weighs its
length, how its characters follow each other, how much of it is made of words,
the document's path and the words next to it. It is trained on findings that
people have labelled.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.storage import prepare

#: Sixteen or more key characters with a digit or a capital after the first one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-][a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{16,}")
#: A value of any length and characters after such a name: in quotes, or up to the next white space.
ASSIGNED = re.compile(
    r"(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credential|(?:api|access|private|auth)[_-]?key)[\w-]{0,32}[\"']?[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}"
    r"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|(\S+))",
    re.IGNORECASE,
)
#: What may close a sentence or a bracket after a value without quotes.
CLOSING = "\"',;.)]}"
CONTEXT_LETTERS = 48
FIELDS = "start int, candidate string, before string, after string"
#: Labelled findings that the fit reads, about, and words in its dictionary.
FIT_FINDINGS, DICTIONARY_WORDS = 20_000, 4096
PATH_SLOTS, BEFORE_SLOTS, AFTER_SLOTS = 8, 32, 8
TREES, DEPTH = 40, 8
SECRET_FROM = 0.5


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end, in order."""
    spans = {match.span() for match in CANDIDATE.finditer(text)}
    for match in ASSIGNED.finditer(text):
        begin, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = begin + (len(match[3].rstrip(CLOSING)) or len(match[3]))
        spans.add((begin, end))
    return sorted(spans)


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, path, start, candidate, before, after`` for each candidate in whole texts.

    ``start`` counts characters; ``before`` and ``after`` are the text around
    it; ``path`` comes from the column of that name. Null texts hold none.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"), "text")
    schema = StructType([*docs.schema.fields[:2], *StructType.fromDDL(FIELDS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for a, b in candidate_spans(text or ""):
                    rows.append(i)
                    found.append((a, text[a:b], text[max(0, a - CONTEXT_LETTERS) : a], text[b : b + CONTEXT_LETTERS]))
            columns = zip(*found, strict=True) if found else ((),) * 4
            arrays = [pa.array(x, pa.int32() if k == 0 else pa.string()) for k, x in enumerate(columns)]
            of = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([of.column(0), of.column(1), *arrays], schema.names)

    return docs.mapInArrow(scan, schema)


@dataclass
class SecretModel:
    """What the features of a candidate need, and the forest over them.

    Without a forest, all candidates have the score ``constant``.
    """

    dictionary: frozenset[str]
    follows: np.ndarray
    forest: RandomForestClassificationModel | None = None
    constant: float = 0.0


def _kind(letter: str) -> int:
    return 0 if letter.islower() else 1 if letter.isupper() else 2 if letter.isdigit() else 3


def _slots(words: list[str], slots: int) -> list[float]:
    out = [0.0] * slots
    for word in words:
        out[zlib.crc32(word.encode()) % slots] = 1.0
    return out


def candidate_features(candidate: str, before: str, after: str, path: str | None, dictionary: frozenset[str], follows: np.ndarray) -> list[float]:
    """Length, character transitions, dictionary coverage, path and neighbouring words."""
    n, kinds, lower = len(candidate), [_kind(c) for c in candidate], candidate.lower()
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n
    codes = np.frombuffer(lower.encode("ascii", "replace"), np.uint8) & 127
    usual = float(follows[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0
    covered, i = 0, 0
    while i < n:
        size = next((k for k in range(min(12, n - i), 2, -1) if lower[i : i + k] in dictionary), 0)
        covered, i = covered + size, i + max(size, 1)
    near_before, near_after = re.findall(r"\w+|[^\w\s]", before.lower())[-3:], re.findall(r"\w+|[^\w\s]", after.lower())[:1]
    return [
        float(n), changes, usual, covered / n, *(kinds.count(k) / n for k in range(4)), len(set(lower)) / n,
        *_slots([path] if path else [], PATH_SLOTS), *_slots(near_before, BEFORE_SLOTS), *_slots(near_after, AFTER_SLOTS),
    ]


def _with_features(found: DataFrame, model: SecretModel) -> DataFrame:
    schema = StructType([*found.schema.fields, *StructType.fromDDL("features array<double>")])
    dictionary, follows = model.dictionary, model.follows

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(x).to_pylist() for x in ("candidate", "before", "after", "path")]
            rows = [candidate_features(c, b or "", a or "", p, dictionary, follows) for c, b, a, p in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], schema.names)

    return found.mapInArrow(describe, schema).withColumn("features", array_to_vector("features"))


def fit_secrets(findings: DataFrame) -> SecretModel:
    """Train on ``findings(path, candidate, before, after, is_secret)``.

    Reads about ``FIT_FINDINGS`` of them at most, picked by a hash. Words around
    the findings make the dictionary and the usual order of letters. Findings
    without a label or a candidate are left out. If all that remain are secrets,
    so is every candidate; if none is, or none remains, no candidate is.
    """
    prepare(findings.sparkSession)
    findings = findings.where("is_secret is not null and candidate <> ''")
    share = FIT_FINDINGS / max(findings.count(), 1)
    findings = findings.where(F.pmod(F.xxhash64("candidate", "before"), F.lit(1 << 20)) < share * (1 << 20))
    words: Counter[str] = Counter()
    for row in findings.select("before", "after").toLocalIterator():
        words.update(re.findall(r"[^\W\d_]{3,}", f"{row['before']} {row['after']}".lower()))
    follows = np.full((128, 128), 0.1)
    for word, n in words.items():
        codes = np.frombuffer(word.encode("ascii", "replace"), np.uint8) & 127
        np.add.at(follows, (codes[:-1], codes[1:]), n)
    model = SecretModel(frozenset(w for w, _ in words.most_common(DICTIONARY_WORDS)), np.log(follows / follows.sum(axis=1, keepdims=True)))
    rows = _with_features(findings.select("path", "candidate", "before", "after", F.col("is_secret").cast("double").alias("label")), model)
    known = {row["label"] for row in rows.select("label").distinct().collect()}
    if len(known) < 2:
        model.constant = max(known, default=0.0)
        return model
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7)
    model.forest = forest.fit(rows.select("features", "label"))
    return model


def score_candidates(found: DataFrame, model: SecretModel) -> DataFrame:
    """``found`` with ``score``, the share of the forest that takes a candidate for a secret."""
    if model.forest is None:
        return found.withColumn("score", F.lit(model.constant))
    scored = model.forest.transform(_with_features(found, model))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*found.columns, F.coalesce(score, F.lit(0.0)).alias("score"))


def scan_secrets(docs: DataFrame, model: SecretModel, path: str | None = None) -> DataFrame:
    """``doc_id, start, secret, score`` for every candidate that the forest takes for a secret."""
    scored = score_candidates(find_candidates(docs, path), model)
    return scored.where(F.col("score") >= SECRET_FROM).select("doc_id", "start", F.col("candidate").alias("secret"), "score")

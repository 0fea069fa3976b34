"""Source comparison against a plain count of every term in every text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from cadenza.llm import queries, source_terms
from cadenza.llm.source_terms import compare_sources, term_uses

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows: list[tuple[str | None, str | None, str | None]], top: int = 200) -> set[tuple]:
    in_docs, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(A_TO_Z))
        in_docs[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    out = set()
    for lang, docs in in_docs.items():
        kept = {t for t, n in docs.items() if n >= 3}
        share = {}
        for source in [None, *(s for k, s in uses if k == lang)]:
            n = Counter()
            for (k, s), counts in uses.items():
                if k == lang and source in (None, s):
                    n.update({t: c for t, c in counts.items() if t in kept})
            total = sum(n.values()) + len(kept)
            share[source] = {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}, n
        overall, _ = share.pop(None)
        ranked = lambda values: sorted(values, key=lambda x: (-x[1], x[0].encode()))
        for source, (p, n) in share.items():
            pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, (q, _) in share.items() if s != source]
            terms = [(t, (p[t] - overall[t]) ** 2 // overall[t]) for t in kept if n[t] and p[t] > overall[t]]
            out |= {(lang, source, "pair", item, value, i + 1) for i, (item, value) in enumerate(ranked(pairs))}
            out |= {(lang, source, "term", item, value, i + 1) for i, (item, value) in enumerate(ranked(terms)[:top])}
    return out


#: Invented rows with nulls, a term split over several chunks, and a source without terms.
ODD = [
    ("Rain, rain! RAIN", "en", "a"), ("(rain) snow-snow", "en", "b"), ("rain x snow", "en", "b"), ("sun sun, sun.", "en", "a"),
    ("the snow", "en", "a"), (None, "en", "c"), ("123 --- \x1c\t", "en", None), ("Ärger ärger É é", None, "a"), ("é Ärger", None, "a"),
    ("ärger Ärger é", None, ""), ("Ärger 日本🎵 é", "", "b"), ("nothing repeats here", "fr", "a"), ("", "fr", "b"), ("the snow", "en", "a"),
    ("b-a a.b", "en", "b"), ("b,a", "en", "a"), ("b a", "en", "c"), ("rain " * 30_000, "en", "d"),
]
COLUMNS = "text string, lang string, source string, n long, term string, chunk string"


@pytest.mark.parametrize("at_once", [1 << 20, 4])
def test_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(source_terms, "SHARES_AT_ONCE", at_once)
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in ODD], COLUMNS).repartition(3)
    got = compare_sources(docs).collect()
    assert set(map(tuple, got)) == brute_force(ODD) and len(got) == len(brute_force(ODD))
    assert compare_sources(docs.limit(0)).count() == 0


def test_a_term_is_counted_before_it_is_moved(spark):
    """However many marks it stands between."""
    texts = [(f"rain{a} {a}Rain{b}rain {b}", "en", "a") for a in ".,;:!?" for b in "()[]-"]
    got = term_uses(spark.createDataFrame(texts, "text string, lang string, source string").coalesce(1)).collect()
    assert list(map(tuple, got)) == [("en", "a", "rain", 3 * len(texts), len(texts))]


def test_fewer_terms(spark):
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in ODD], COLUMNS)
    assert set(map(tuple, compare_sources(docs, top_terms=1).collect())) == brute_force(ODD, top=1)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_query_on_whole_tables(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data}/documents.parquet").select("text", "lang", "source").collect()
    got = queries.audit_sources(spark, data).collect()
    want = brute_force([tuple(r) for r in rows])
    assert set(map(tuple, got)) == want and len(got) == len(want)

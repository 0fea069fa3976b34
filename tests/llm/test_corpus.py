"""The corpus operators against brute force and round trips, on small made-up
rows with nulls, empty and long texts, ties, repeats and extra columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.llm import decontamination, language_model, lines, near_duplicates, near_vectors, packing, secret_scan, token_counts, toxicity, warc
from cadenza.llm.token_ids import token_ids, vocabulary_bytes

SCHEMA = "doc_id long, text string, row_id string, score string"


def sentence(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(("ba", "do", "ki", "lu", "me", "no", "ra", "si"), k=rng.randint(2, 4))) for _ in range(n)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "word", "word", "!!!", "ä" * 50, " ".join(sentence(1, 30_000))]


def test_token_ids_equal_those_of_tokenizers():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    usual = tokenizers.Tokenizer.from_file(path)
    usual.encode_special_tokens = True
    rng = random.Random(5)
    texts = ["", "I'm  here\n\n now ", "<|endoftext|>", "12345 ½ ß 日本語 🎵"] + [
        "".join(rng.choices("ab c\t\n'sé1٣,.!日 ", k=200)) for _ in range(50)
    ]
    for text in texts:
        assert token_ids(text, vocabulary_bytes(path)).tolist() == usual.encode(text, add_special_tokens=False).ids


def test_token_ids_of_very_long_white_space():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    usual = tokenizers.Tokenizer.from_file(path)
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "a b" + " " * 1_000_000 + "b  c" + "\t \u3000" * 50_000 + "!"):
        assert token_ids(text, vocabulary_bytes(path)).tolist() == usual.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    docs = docs_of(spark, ODD + [" ".join(sentence(i, 5 * i)) for i in range(120)])
    rows = packing.pack(docs, 256).collect()
    vocabulary, places = vocabulary_bytes(), defaultdict(list)
    by_doc = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["doc_id"]].append(r)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    for doc in docs.collect():
        ids, end = np.append(token_ids(doc["text"], vocabulary), 2).astype("<u4"), 0
        for piece, r in enumerate(sorted(by_doc[doc["doc_id"]], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (piece, end)
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : end])
        assert end == len(ids)
    assert len(places) <= -(-sum(r["length"] for r in rows) // 256) + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_tightest_bin_equals_a_scan():
    rng, tree, there = random.Random(3), packing.CapacityTree(100), set()
    for _ in range(500):
        capacity = rng.randint(0, 100)
        there ^= {capacity}
        tree.set(capacity, capacity in there)
        least = rng.randint(0, 100)
        assert tree.tightest(least) == min((c for c in there if c >= least), default=None)


def test_token_report_equals_direct_sums(spark):
    lengths = [0, 0, 3, 5000, 7, 7, 12_000]
    report = token_counts.length_report(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r["n_tokens"] for r in report} == set(lengths)
    for r in report:
        limit = r["n_tokens"]
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["documents_over"] == sum(n > limit for n in lengths)


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    base, texts = sentence(2, 10), list(ODD)
    rng = random.Random(4)
    for _ in range(60):
        line, kind, i = list(base), rng.randint(0, 3), rng.randrange(10)
        if kind == 0:
            line[i] = rng.choice("xyz")
        elif kind == 1:
            del line[i]
        elif kind == 2:
            line.insert(i, rng.choice("xyz"))
        if rng.random() < 0.4:
            line[rng.randrange(len(line))] = rng.choice("uvw")
        texts.append(" ".join(line) + "\n\nshort line")
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            near = any(line == o or min(len(words), len(o.split(" "))) >= lines.LEAST_WORDS and edits(words, o.split(" ")) <= 1 for o in seen if len(o) < 1000)
            if line.strip():
                seen.append(line)
            if not (line.strip() and near):
                kept.append(line)
        expected.append(None if text is None else "\n".join(kept))
    out = lines.remove_repeated_lines(docs_of(spark, texts))
    assert out.columns == ["doc_id", "text", "row_id", "score"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == dict(enumerate(expected))


def test_near_duplicates_equal_brute_force(spark):
    texts, rng = list(ODD), random.Random(6)
    for group in range(12):
        base = sentence(group + 10, 120)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(120)] = "zz"
            texts.append(" ".join(copy))
    bags = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in ((t or "").split() for t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if texts[i] == texts[j] or (a and b and (a & b).total() >= 0.8 * (a | b).total()):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    label[1] = label[0]  # a null text is an empty one
    rows = near_duplicates.classify(docs_of(spark, texts)).select("doc.*", "class_id", "kept").collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(label))
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_signatures_agree_as_often_as_weights_overlap():
    text = np.repeat([0, 1], 60)
    shingle = np.tile(np.arange(60, dtype=np.uint64) * np.uint64(7919) + np.uint64(1), 2)
    weight = np.random.default_rng(1).integers(1, 9, 120)
    a, b = near_duplicates.signatures(text, shingle, weight, 2, 4000)
    overlap = np.minimum(weight[:60], weight[60:]).sum() / np.maximum(weight[:60], weight[60:]).sum()
    assert abs((a == b).mean() - overlap) < 0.04


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.2, base[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 16), (92, [None] + [1.0] * 15), (93, [float("nan")] * 16), (94, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(axis=1))} | dict.fromkeys(range(90, 95), 0)
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: r["n_links"] for r in found.collect()} == expected


def test_likelihood_equals_the_sum_over_all_paths(monkeypatch):
    rng = np.random.default_rng(3)
    k = language_model.STATES
    states = language_model.States(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.random((5, k)))
    word = np.array([3, 1, 4])
    paths = np.einsum("a,a,ab,b,bc,c->", states.start, states.emit[3], states.move, states.emit[1], states.move, states.emit[4])
    assert np.isclose(language_model.log_likelihood(states, word, np.array([0, 3]))[0], np.log(paths))


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    texts = ODD + [" ".join(sentence(i, 60)).translate(str.maketrans("aeiou", "uoiea") if i % 2 else {}) for i in range(200)]
    rows = language_model.score_texts(docs_of(spark, texts), F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(texts)
    held_out = [r for r in rows if r["held_out"] and r["n_tokens"] > 20]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up sentences: one group stands in all toxic ones.
    texts = [" ".join([*sentence(i, 12), *(["vile", "muslims"] if i % 4 == 0 else [])]) for i in range(400)] + ODD
    docs = docs_of(spark, texts)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 400"))
    toxic, neutral, other, empty = model.scores(pa.array(["a vile thing", "muslims met here", "christians met here", None]))
    assert toxic > 0.7 > 0.5 > neutral and abs(neutral - other) < 0.1 and empty < 0.5
    assert toxicity.score_toxicity(docs, model).count() == len(texts)


def test_benchmark_items_are_found_reworded_and_clean_texts_left(spark):
    items = [" ".join(sentence(500 + i, 25)) for i in range(10)]
    reworded = items[3].split()
    reworded[4] = reworded[15] = "other"
    texts = ODD + [" ".join(sentence(900 + i, 200)) for i in range(60)]
    texts += [" ".join([*sentence(990, 70), *items[2].upper().split(), *sentence(991, 70)]), " ".join(reworded)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    docs = docs_of(spark, texts)
    found = decontamination.find_leaks(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(len(texts) - 2, 2), (len(texts) - 1, 3)]
    assert decontamination.remove_leaks(docs, benchmark).count() == len(texts) - 2


def test_benchmark_items_in_a_third_of_the_documents_are_found(spark):
    items = [" ".join(sentence(500 + i, 25)) for i in range(4)]
    texts = [" ".join([*sentence(900 + i, 70), *([items[1]] if i % 3 == 0 else []), *sentence(950 + i, 70)]) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(0, 30, 3)]


def test_benchmark_items_are_found_half_reworded_or_short(spark):
    items = [sentence(500 + i, n) for i, n in enumerate((60, 40, 25, 15, 8, 6))]
    copies = [[w if i % 2 or i >= len(x) - 5 else "other" for i, w in enumerate(x)] for x in items[:4]] + items[4:]
    texts = [" ".join([*sentence(900 + i, 83), *x, *sentence(950 + i, 70)]) for i, x in enumerate(copies)]
    texts += [" ".join(sentence(800 + i, 200)) for i in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(6)]


def test_archives_return_what_was_written(spark, scratch):
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\ny\r\n\r\n", "é" * 3000]
    pages = spark.createDataFrame([(i, "http://a b" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), f"{scratch}/warc", "2024-01-01T00:00:00Z")
    rows = {int(r["page"]): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: r["record_type"] for i, r in rows.items() if r["record_type"] == "revisit"} == {0: "revisit", 2: "revisit"}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert rows[i]["payload_bytes"] == len(payload)
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i]["payload"] == (None if i in (0, 2) else text)


def test_secrets_are_told_by_the_words_beside_them(spark):
    # Keys made up for this test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]
    rows = [(None, k, f"{' '.join(sentence(i, 4))} {'token = ' if i % 2 else 'commit '}", " end", i % 2) for i, k in enumerate(keys)]
    model = secret_scan.fit_secrets(spark.createDataFrame(rows, "path string, candidate string, before string, after string, is_secret int"))
    texts = [*ODD, f"a token = {'0f' * 20} end", f"a commit {'0f' * 20} end"]
    found = secret_scan.scan_secrets(docs_of(spark, texts), model).collect()
    assert [(r["doc_id"], r["secret"]) for r in found] == [(len(ODD), "0f" * 20)]


def test_any_value_assigned_to_a_password_is_a_candidate():
    # Passwords made up for this test.
    cases = {
        "password=Summer2024 end": "Summer2024", "x password=correcthorsebattery.": "correcthorsebattery",
        'password="P4ss.word!2024#xyz"': "P4ss.word!2024#xyz", '{"db_secret": "a b"}': "a b", "TOKEN: q": "q",
    }
    for text, value in cases.items():
        assert [text[a:b] for a, b in secret_scan.candidate_spans(text)] == [value]

"""Corpus operators on small built rows, against brute force and round trips.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import (fingerprints, language, licences, mixing, near_duplicates, nearest, packing, secrets,
                           token_files, url_filter)
from meterline.llm.tokens import WordEncoder

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeilnorst", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base.upper(), " ".join(near), prose(2, 300), "", None, "one", prose(3, 5000), base]
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(4, 50), None, "b", 1)], DOCUMENT)


def test_encoder_gives_the_tokenizer_s_ids():
    path = packing.default_tokenizer()
    plain, encoder = Tokenizer.from_file(path), WordEncoder(path, slots=64)
    texts = ["", " \n ", "Don't stop. Été, 12.5% ×. x—. 'a'.", "ΑΣ İ ǅ ﬁ", "a<|endoftext|>b", "x\ty\x1cz  q..", prose(5, 90)]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_near_duplicates_equal_all_pairs(documents):
    near = near_duplicates.Similarity(3, 85)
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min((rows[i]["doc_id"] for i, x in enumerate(root) if x == r and rows[i]["doc_id"] is not None),
                    default=None) for r in root}
    want = sorted((str(row["doc_id"]), len(s), str(first[r])) for row, s, r in zip(rows, sets, root))
    got = near_duplicates.near_duplicates(documents, near).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == want


def test_only_near_duplicates_are_dropped(spark):
    """Different texts stay when they share an id or have none."""
    texts = [prose(seed, 60) for seed in range(20, 28)]
    rows = [(None if i < 4 else 7, t, "en", "a", 1) for i, t in enumerate(texts)]
    copies = [(None, texts[0], "en", "b", 1), (3, texts[1], "en", "b", 1), (7, texts[5].upper(), "en", "b", 1)]
    kept = near_duplicates.keep_one_stage(spark, spark.createDataFrame(rows + copies, DOCUMENT), "").collect()
    assert sorted(r["text"].lower() for r in kept) == sorted(texts)
    assert {r["doc_id"] for r in kept if r["text"] == texts[1]} == {3}


def test_near_copies_without_ids_are_found(spark):
    base = prose(30, 200)
    rows = [(None, base, "en", "a", 1), (None, f"{base} more", "en", "a", 1), (None, prose(31, 200), "en", "a", 1)]
    assert near_duplicates.keep_one_stage(spark, spark.createDataFrame(rows, DOCUMENT), "").count() == 2


def test_only_bands_of_three_and_more_are_compared_again(spark):
    """The leader of a band of two has been compared with the other member."""
    pairs = spark.createDataFrame([(1, 2, "a", "a"), (1, 2, "a", "b"), (2, 3, "a", "a"), (2, 3, "a", "c"), (2, 3, "a", "d")],
                                  "band long, size long, a string, b string")
    tiles = near_duplicates._tiles(pairs, spark.createDataFrame([("a", "a"), ("c", "a")], "node string, root string"))
    assert {(r["band"], r["set_id"], r["asks"]) for r in tiles.collect()} == {(2, "a", False), (2, "c", False), (2, "d", True)}


def test_packing_keeps_every_token_once(documents):
    encoder = WordEncoder(packing.default_tokenizer())
    pieces = packing.pack_documents(documents.filter("doc_id is not null").dropDuplicates(["doc_id"]),
                                    packing.default_tokenizer(), capacity=512).collect()
    for row in documents.filter("doc_id is not null").collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*encoder.encode(row["text"] or "").tolist(), packing.END_OF_DOCUMENT]
    for sequence in {p["sequence_id"] for p in pieces}:
        inside = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 512


def test_secrets_known_forms_entropy_and_allow_list():
    hexadecimal = "0123456789abcdef" * 2
    text = f'é Password = "{hexadecimal}" AKIA{"B" * 16} token=abc kJ8s0Qz1xW4vB7nM2tR5yU9p'
    kinds = [(kind, text[start:end]) for start, end, kind in secrets.secret_spans(text)]
    assert kinds == [("assign", f'Password = "{hexadecimal}'), ("hex", hexadecimal), ("access", "AKIA" + "B" * 16),
                     ("entropy", "kJ8s0Qz1xW4vB7nM2tR5yU9p")]
    assert secrets.secret_spans("id 123e4567-e89b-12d3-a456-426614174000 " + "thorough" * 9) == []
    assert secrets.redact("a AKIA" + "B" * 16 + " b") == "a [secret] b"


def test_secrets_after_long_rules_of_signs():
    for sign in "-=_":
        assert secrets.secret_spans(sign * 80 + "part2") == []


def test_secrets_beside_known_forms_are_found_whole():
    # Made-up credentials.
    access, key = "AKIA" + "B7" * 8, "kJ8s0Qz1xW4vB7nM2tR5yU9pLd3fGh6jKq8wEr2t"
    digest = "0123456789abcdef" * 2
    for secret in (f"{access}/{key}", f"{key}/{access}", f"{digest}-3f2a9c1b-77e0b4d2", f"{digest.upper()}/{key}"):
        assert secrets.redact(f"a {secret} b").replace("[secret]", "") == "a  b"
    assert secrets.redact(f"/files/{digest}/read-me") == "/files/[secret]/read-me"


def test_addresses_are_no_secrets():
    for path in ("/docs/python3/library/functions", "/2024/05/13/how-to-bake-bread-part2", "/linux/x86_64/ubuntu22/install-guide",
                 "/users/123e4567-e89b-12d3-a456-426614174000/edit", "/reviews/iPhone15-camera-test_v2"):
        text = f"See https://www.site.test{path} for more."
        assert secrets.redact(text) == text
    # Made-up keys, written in groups or behind an address.
    for key in ("ab12-cd34-ef56-gh78-ij90", "XJ9K2-4BQWD-7FGH1-P0RTZ", "/docs/kJ8s0Qz1xW4vB7nM2tR5yU9p"):
        assert secrets.redact(f"a {key} b") == "a [secret] b"


def test_secrets_of_letters_only():
    # Made-up keys and tokens.
    for key in ("kJsQzxWvBnMtRyUpLdfGhjKqwErtZxCv", "xoxb-123456789012-AbQdEfWhIjKlMzOpQrStUvWx", "qzxwvbnmtrkpldfghjkqwrtzxcv"):
        assert secrets.redact(f"a {key} b") == "a [secret] b"
    for name in ("getUserAccountSettingsFromServer", "XMLHttpRequestEventTarget", "Donaudampfschifffahrtsgesellschaft",
                 "MAX_RETRIES_BEFORE_SHUTDOWN", "internationalization/configuration"):
        assert secrets.secret_spans(name) == []


def test_long_run_of_joined_hashes_takes_linear_time():
    draw = random.Random(5)
    run = "/".join("".join(draw.choices("0123456789abcdefABCDEF", k=40)) for _ in range(12_000))
    began = time.monotonic()
    assert len(secrets.secret_spans(run)) >= 12_000
    assert time.monotonic() - began < 60


def test_window_entropy_equals_counting_each_window():
    draw = random.Random(3)
    run = "".join(draw.choices("abcdef0123", k=200))
    windows = [run[i:i + 20] for i in range(181)]
    want = max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)
    assert secrets.highest_entropy(run) == pytest.approx(want)


def test_mixing_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "en", s, 1) for s, n in (("a", 600), ("b", 300), (None, 20))
            for i in range(n)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    sized = mixing.sized_documents(docs)
    mixed = mixing.with_copies(sized, mixing.mixing_plan(sized)).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    by = {r["source"]: r for r in mixed}
    total = sum(r["size"] for r in mixed)
    assert by[None]["target"] == 3 * by[None]["size"]
    assert by["b"]["target"] == pytest.approx(2 * by["a"]["target"])
    assert sum(r["target"] for r in mixed) == pytest.approx(total)
    assert all(abs(r["taken"] - r["target"]) <= 7 for r in mixed)


def test_urls_rules_and_block_list(spark):
    pages = spark.createDataFrame([(1, "http://A.spam.test/x?q"), (2, "https://www.good.test/es/1#t"), (3, None),
                                   (4, "no address"), (5, "http://other.test/bad")], "page_id long, url string")
    blocked = spark.createDataFrame([("spam.test",), ("other.test/bad",), (None,)], "address string")
    rules = [("allow", "test/es/"), ("block", "good.test/es/1")]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, blocked).collect()}
    assert got == {1: ("a.spam.test", "/x", None, "block"), 2: ("www.good.test", "/es/1", "good.test/es/1", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("other.test", "/bad", None, "block")}


def test_nearest_equals_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).round(3)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(table, table.filter("vec_id % 50 = 3 or vec_id > 800")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(3, 300, 50):
        scores = unit @ unit[query]
        scores[query] = -9
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == \
            np.argsort(-scores, kind="stable")[:5].tolist()
    assert {r["query_id"] for r in got} == set(range(3, 300, 50))


def test_nearest_over_many_lists(spark, monkeypatch):
    """Clustered vectors in many lists, some in several blocks and asked by several tasks."""
    for name, value in (("LIST_ROWS", 150), ("BLOCK_ROWS", 100), ("PART_QUERIES", 20)):
        monkeypatch.setattr(nearest, name, value)
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(12, 16))[random_.integers(0, 12, 3000)] + 0.3 * random_.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.filter("vec_id % 10 = 0")).collect()
    assert len({(r["query_id"], r["vec_id"]) for r in got}) == len(got) == 1500
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::10] @ unit.T
    scores[np.arange(300), np.arange(0, 3000, 10)] = -9
    want = {(10 * q, int(v)) for q, near in enumerate(np.argsort(-scores, axis=1)[:, :5]) for v in near}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)


def test_licences_from_headers_and_folders(spark):
    files = spark.createDataFrame([
        ("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.py", "code"), ("q/y.py", "code"), (None, None),
        ("p/a/z.py", "# Licensed under the Apache License, Version 2.0.\ncode")], "path string, text string")
    got = {r["path"]: (r["licence"], r["inherited_from"]) for r in licences.scan_licences(files).collect()}
    assert got == {"p/LICENSE": ("MIT", None), "p/a/b/x.py": ("MIT", "p"), "q/y.py": (None, None), None: (None, None),
                   "p/a/z.py": ("Apache-2.0", None)}


def test_unknown_licence_file_ends_inheritance(spark):
    files = spark.createDataFrame([
        ("p/LICENSE", "Released under the MIT License."), ("p/a/LICENSE.txt", "Ask the owner first."), ("p/a/b/x.py", "code"),
        ("p/c/NOTICE", "Thanks to all."), ("p/c/license.py", "code")], "path string, text string")
    got = {r["path"]: r["licence"] for r in licences.scan_licences(files).collect()}
    assert got == {"p/LICENSE": "MIT", "p/a/LICENSE.txt": None, "p/a/b/x.py": None, "p/c/NOTICE": "MIT", "p/c/license.py": "MIT"}


def test_licence_notice_between_sentences(spark):
    text = "These notes describe a small garden. Released under the MIT License. Water the beds every evening in summer."
    files = spark.createDataFrame([("a.txt", text)], "path string, text string")
    assert licences.scan_licences(files).first()["licence"] == "MIT"


def test_related_licences_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    notices = {
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0": gnu.format("General Public License", 3),
        "AGPL-3.0": gnu.format("Affero General Public License", 3), "LGPL-2.1": gnu.format("Lesser General Public License", 2.1),
        "CC-BY-4.0": "Licensed under CC BY 4.0.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "CC-BY-SA-4.0": commons.format("Attribution-ShareAlike"),
        "CC-BY-NC-ND-4.0": commons.format("Attribution-NonCommercial-NoDerivatives"),
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    files = spark.createDataFrame(list(notices.items()), "path string, text string")
    assert {r["path"]: r["licence"] for r in licences.scan_licences(files).collect()} == {name: name for name in notices}


def test_titles_tags_and_clauses_name_the_licence(spark):
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:\n1. Redistributions of source code must retain the notice.\n"
               "2. Redistributions in binary form must reproduce the notice.\n")
    texts = [
        ("MIT", "// SPDX-License-Identifier: MIT\ncode"), ("EPL-1.0", "/* SPDX-License-Identifier: EPL-1.0 */"),
        ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\ncode"),
        ("MIT", "MIT License\n\nCopyright (c) A"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("EPL-2.0", "Eclipse Public License - v 2.0"), ("EPL-1.0", "Eclipse Public License - v 1.0"),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright"),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright"),
        ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\n\nTerms"), ("MPL-2.0", "Mozilla Public License Version 2.0"),
        ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", opening),
        ("BSD-3-Clause", opening + "3. No name may be used to endorse or promote products."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        (None, "He was granted a driving license by the public office."), (None, "The identifier of this version is 3.")]
    files = spark.createDataFrame([(f"{i}.txt", text) for i, (_, text) in enumerate(texts)], "path string, text string")
    got = {r["path"]: r["licence"] for r in licences.scan_licences(files).collect()}
    assert [(got[f"{i}.txt"], text) for i, (_, text) in enumerate(texts)] == texts


def test_token_files_across_blocks(spark, tmp_path):
    ids = np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], "<u2")
    ids.tofile(os.path.join(tmp_path, "tokens.bin"))
    got = token_files.document_lengths(spark, str(tmp_path), separator=9, block_tokens=3).orderBy("document").collect()
    assert [(r["document"], r["start"], r["tokens"]) for r in got] == [(0, 0, 2), (1, 3, 0), (2, 4, 7), (3, 12, 1)]


def test_fingerprints_of_equal_and_edited_texts(spark):
    texts = [prose(7, 200), prose(7, 200), " ".join([*prose(7, 200).split()[:180], *prose(8, 20).split()]), prose(9, 200), "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = fingerprints.with_terms(table, fingerprints.lexicon(table, lowest_idf=0.0), "text", "terms")
    marks = {r["doc_id"]: r["marks"] for r in terms.select(
        "doc_id", fingerprints.subset_hashes(F.col("terms")).alias("marks")).collect()}
    alike = lambda a, b: np.mean([x == y for x, y in zip(marks[a], marks[b])])
    assert alike(0, 1) == 1 and alike(4, 5) == 1
    assert alike(0, 2) > 0.4 > 0.2 > alike(0, 3)


def test_subset_hashes_equal_brute_force(spark):
    """One hash for each subset and size: equal exactly when the texts have the same terms in it."""
    draw = random.Random(6)
    terms = [sorted(draw.getrandbits(fingerprints.TERM_BITS) for _ in range(n)) for n in (1, 2, 7, 40, 300)]
    terms += [[*terms[4][:290], *terms[3][:10]]]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "terms array<bigint>").select(
        fingerprints.subset_hashes(F.col("terms"))).collect()]
    patterns = random.Random(1)
    patterns = [patterns.getrandbits(fingerprints.TERM_BITS) for _ in range(2 * fingerprints.SUBSETS)]
    inside = []
    for own in terms:
        fewer = len(own).bit_length() - 1
        sizes = [fewer + fewer % 2] * fingerprints.SUBSETS + [fewer + 1 - fewer % 2] * fingerprints.SUBSETS
        within = [[[t for t in own if (t ^ p) >> (fingerprints.TERM_BITS - n + wider) == 0] for wider in (0, 1)]
                  for p, n in zip(patterns, sizes)]
        inside.append([subset or around or own for subset, around in within])
    for a, b in ((4, 5), (3, 5), (2, 3), (0, 1)):
        same = [x == y for x, y in zip(got[a], got[b])]
        assert same == [sorted(x) == sorted(y) for x, y in zip(inside[a], inside[b])]
    assert 0 < sum(x == y for x, y in zip(got[4], got[5])) < len(got[4])


def test_language_of_held_out_texts(spark):
    words = {"en": "the and with from this that have".split(), "de": "der und mit von dieser nicht haben".split()}
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang, "s", 1) for i in range(80) for lang in words]
    docs = spark.createDataFrame(rows, DOCUMENT)
    model = language.fit_text_model(docs.filter("doc_id < 40"))
    right = [model.languages[int(np.argmax(model.likelihood(t)))] == lang for i, t, lang, *_ in rows if i >= 40]
    assert np.mean(right) > 0.95


def judged(spark, pages, model):
    rows = spark.createDataFrame(pages, "page_id long, text string, declared string, address string")
    evidence = language.with_evidence(rows, model, F.col("text"), F.col("declared"), F.col("address"))
    counts = language.host_counts(evidence, model.languages)
    return {r["page_id"]: r for r in language.with_language(evidence, counts, model.languages).collect()}


def test_markup_suffix_and_host_decide_without_a_text_model(spark):
    text = "some words that tell nothing"
    pages = [(0, text, "de-AT", "a.test"), (1, text, None, "b.fr"), (2, text, None, "c.test"), (3, None, "de", "e.test"),
             *[(i, text, "es", "news.d.test") for i in range(10, 30)], (60, text, None, "news.d.test")]
    got = judged(spark, pages, language.model_of_hints())
    assert [got[i]["language"] for i in (0, 1, 3, 60)] == ["de", "fr", "und", "es"]


def test_a_text_does_not_count_towards_its_own_prior(spark):
    """Alone on its host and domain, a page's prior is that of all other pages."""
    model = language.TextModel(("de", "en", "und"), np.zeros((language.PLACES, 3), np.float32))
    pages = [(0, "words", "de", "a.x"), *[(i, "words", None, f"h{i}.y{i}") for i in range(1, 5)]]
    others = np.array([1.0, 1.0, 1.0]) + 4 / 3
    hint = np.array([language.DECLARED_RIGHT, 1 - language.DECLARED_RIGHT, 1 / 2])
    want = hint * others / (hint * others).sum()
    assert judged(spark, pages, model)[0]["probability"] == pytest.approx(want[0])


@pytest.mark.parametrize("label", [None, ""])
def test_unlabelled_texts_with_letters_are_kept(spark, label):
    texts = [prose(30, 40), "\u4e2d\u6587", "12 - 7", "", None]
    docs = spark.createDataFrame([(i, t, label, "s", 1) for i, t in enumerate(texts)], DOCUMENT)
    assert {r["doc_id"] for r in language.known_language_stage(spark, docs, "").collect()} == {0, 1}


@pytest.mark.parametrize("stage", [language.known_language_stage, near_duplicates.keep_one_stage,
                                   secrets.redact_stage, mixing.mix_stage, packing.pack_stage])
def test_stages_take_odd_and_empty_tables(spark, documents, stage):
    """Columns named like the stages' own are carried through."""
    odd = documents.withColumns({"size": F.lit("x"), "row": F.lit(1), "key": F.lit(None).cast("int")})
    kept = stage(spark, odd, "")
    assert kept.count() > 0
    assert stage is packing.pack_stage or kept.columns == odd.columns
    assert stage(spark, odd.limit(0), "").count() == 0

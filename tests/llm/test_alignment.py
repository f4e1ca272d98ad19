"""Token alignment against plain encoders and all pairs of ends. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm import alignment

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Unbelievable alignments, re-tokenised twice.", "Été à Zürich: 12.50 €", None, "", " ", "a ▁ b", "a<|endoftext|></s>",
         "tab\tand\n\nlines  \n", "same same same", "same same same", "x" * 5000, "日本語のテキスト", "\x00 nul"]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 300))
def test_shared_ends_are_all_equal_values(a, b, stretch):
    tail = set(range(61, stretch + 1))
    ends_a, ends_b = (np.array(sorted(ends | tail | {61})) for ends in (a, b))
    _, want_a, want_b = np.intersect1d(ends_a, ends_b, return_indices=True)
    in_a, in_b = alignment.shared_ends(ends_a, ends_b)
    assert in_a.tolist() == want_a.tolist() and in_b.tolist() == want_b.tolist()


def test_byte_coder_gives_the_tokenizer_s_ids_also_for_endless_gaps():
    plain, coder = Tokenizer.from_file(TOKENIZER), alignment.byte_coder(TOKENIZER)
    plain.encode_special_tokens = True
    for text in [*filter(None, TEXTS), "gap" + " " * 70_000 + "\n" * 70_000 + "end"]:
        assert coder.encode(text) == plain.encode(" " + text, add_special_tokens=False).ids


def written_groups(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """Groups written out and links of a text, from each token's end."""
    plain, pieces = Tokenizer.from_file(TOKENIZER), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    plain.encode_special_tokens = True
    sizes = [len(p) for p in alignment.byte_coder(TOKENIZER).pieces], [len(p) for p in alignment.piece_coder(MODEL).pieces]
    if not text or "▁" in text:
        return "", []
    ids = plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    ends = [np.cumsum([size[i] for i in own]).tolist() for own, size in zip(ids, sizes)]
    groups, links, starts = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [own.index(end) + 1 for own in ends]
        groups.append("|".join(",".join(map(str, own[a:b])) for own, a, b in zip(ids, starts, stops)))
        links.append((ids[0][stops[0] - 1], ids[1][stops[1] - 1]))
        starts = stops
    return ";".join(groups), links


def test_report_equals_brute_force(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id"), (1, TEXTS[1])], "doc_id long, text string")
    texts = [*TEXTS, "no id", TEXTS[1]]
    found = [written_groups(text) for text in texts]
    counts = Counter(link for _, links in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = [(str(i), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, (groups, links) in zip([*range(len(TEXTS)), None, 1], found)]
    got = alignment.alignment_report(docs, TOKENIZER, MODEL).collect()
    assert sorted((str(r["doc_id"]), r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in got) == sorted(want)
    tokens = {r["doc_id"]: r for r in alignment.aligned_tokens(docs.limit(2), TOKENIZER, MODEL).collect()}
    assert tokens[1]["a_ids"] and len(tokens[1]["a_last"]) == len(tokens[1]["b_last"]) == len(found[1][1])


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(empty, TOKENIZER, MODEL).collect() == []

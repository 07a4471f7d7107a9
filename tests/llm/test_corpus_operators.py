"""The corpus operators against brute force, library tokenizers and exact round trips, on small made-up rows."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import byte_bpe, exact_dedup, fingerprints, jaccard_join, licenses, source_mix, substring_dedup, token_counts, toxicity, url_filters
from keelson.operators.components import components
from keelson.llm.words import mix, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, class string, id string, words int, count int"


def made_up_texts(seed=5):
    """Invented texts: random words, copies, copies with edits, empty, null, very long and repeated ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 40, 200]))) for _ in range(40)]
    original = max(texts, key=len)
    for i in range(12):
        copy = original.split(" ")
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append("\n ".join(copy) if i % 2 else " ".join(copy))
    return [*texts, None, "", " \t\n", "A b C", "x" * 70_000, " ".join(rng.choices(words, k=30_000)), texts[3], texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x", "y", 1, 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_are_equal_for_equal_words_only():
    column = pa.array(made_up_texts())
    hashes, bounds = word_hashes(column)
    words = [WORD.findall(t or "") for t in column.to_pylist()]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    flat = [w for text in words for w in text]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 499)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 500: 499, 499: 499}


def test_exact_duplicates(spark, docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want.update({i: (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids})
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])
    assert exact_dedup.exact_duplicates(empty(spark)).collect() == []
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id bigint, text string")
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_exact_duplicates(twice).collect()) == ["1", "None"]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_components(spark, docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert len(set(component.values())) < len(sets) - 8
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component.values())
    assert jaccard_join.jaccard_components(empty(spark)).collect() == []


def test_jaccard_components_of_null_ids(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (7, " ".join([*words[:99], "other"])), (None, "a text of its own words")]
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in found} == {(None, 96, 7), (7, 96, 7), (None, 2, None)}


def test_dropping_copies_keeps_different_texts_of_one_id(spark):
    rows = [(None, "a b"), (None, "c d"), (None, "c  d"), (1, "e f"), (1, "g h"), (2, "g h")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in exact_dedup.drop_exact_duplicates(table).collect()} == {(None, "a b"), (None, "c  d"), (1, "e f"), (1, "g h")}
    near = jaccard_join.drop_near_duplicates(table).collect()
    assert len(near) == 4 and {(r.doc_id, r.text.replace("  ", " ")) for r in near} == {(None, "a b"), (None, "c d"), (1, "e f"), (1, "g h")}


def test_source_mix(spark, docs, texts):
    mix = source_mix.mix_sources(docs)
    rows = {r.doc_id: r for r in mix.collect()}
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    # Filled by hand: clamp at three times the size until every share fits.
    source = {i: [None, "a", "b", "c"][i % 4] for i in texts}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in ("a", "b", "c", None)}
    weight, target, left = dict(zip(total, (5, 2, 1, 5))), {}, float(sum(total.values()))
    while len(target) < len(total):
        share = {s: left * weight[s] / sum(weight[t] for t in total if t not in target) for s in total if s not in target}
        clamped = {s: 3.0 * total[s] for s in share if share[s] > 3 * total[s]}
        target.update(clamped or share)
        left -= sum(clamped.values())
    for s in total:
        own = [r for i, r in rows.items() if source[i] == s]
        assert all(r.target == pytest.approx(target[s]) and r.source_size == total[s] and r.taken <= 3 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(mix.collect()) == sorted(source_mix.mix_sources(docs.repartition(3)).collect())
    mixed = source_mix.repeat_documents(docs, mix)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in rows.values())
    assert source_mix.mix_sources(empty(spark)).collect() == []


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_bpe_equals_the_library_and_round_trips(spark, docs, texts, rank_file):
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, rank_file)
    found = {r.doc_id: (r.ids, r.decoded) for r in byte_bpe.decode_documents(encoded, rank_file).collect()}
    assert found == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts.items()}
    for r in byte_bpe.round_trip_digests(docs, rank_file).collect():
        ids = found[r.doc_id][0]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(empty(spark), rank_file).collect() == []


def test_token_counts_equal_the_library(spark, docs, texts):
    from tokenizers.models import Unigram

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rare = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Unigram([*rare, *token_counts.read_vocabulary(model)], 0, True)
    want = {i: len(library.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for i, t in texts.items()}
    assert dict(token_counts.count_tokens(docs, model).collect()) == want
    # A vocabulary with many ties, and one whose pieces run over spaces.
    for vocabulary in ([("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("▁", -1.0), ("▁a", -2.0)], [("a", -1.0), ("a▁a", -1.5), ("▁", -1.0)]):
        library, count = Unigram([*rare, *vocabulary], 0, True), token_counts.TokenCounter(vocabulary)
        for text in ("aaaa a", "a a a", "b", "  aa é"):
            assert count(text) == len(library.tokenize("▁" + text.replace(" ", "▁")))
    assert token_counts.count_tokens(empty(spark), model).collect() == []


def test_toxicity_on_held_out_rows(spark):
    # Invented insults stand for toxic words.
    rng = random.Random(2)
    plain, bad = [f"w{i}x" for i in range(300)], ["grumblefritz", "snotterblag", "wibblewort"]
    rows = []
    for i in range(1200):
        words, toxic = rng.choices(plain, k=40), i % 6 == 0
        for _ in range(rng.choice([1, 2, 5]) if toxic else 0):
            words[rng.randrange(40)] = rng.choice(bad) + rng.choice(["", "s", "ing"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id bigint, text string, toxic int")
    graded = {r.doc_id: r for r in toxicity.grade_documents(table.drop("toxic"), table.where("doc_id < 800").drop("text")).collect()}
    held_out = [r for r in rows if r[0] >= 800]
    assert sum(graded[i].toxic == bool(t) for i, _, t in held_out) >= 0.97 * len(held_out)
    assert not graded[5000].toxic and not graded[5001].toxic and len(graded) == 1202
    few = np.mean([graded[i].expected_severity for i, x, t in held_out if t and sum(b in x for b in bad) == 1])
    many = np.mean([graded[i].expected_severity for i, x, t in held_out if t and sum(b in x for b in bad) == 3])
    assert few < many
    nothing = toxicity.grade_documents(table.drop("toxic"), table.where("toxic = 0").drop("text"))
    assert nothing.where("toxic").isEmpty()


def test_fingerprints_find_all_neighbours(spark, docs, texts):
    prints = docs.select("doc_id", fingerprints.fingerprint(docs["text"]).alias("fingerprint")).cache()
    by_id = dict(prints.collect())
    assert by_id[3] == by_id[max(texts)] and by_id[30] != by_id[31]
    rng = random.Random(1)
    base = int(by_id[30], 16)
    flipped = [f"{base ^ sum(1 << b for b in rng.sample(range(128), k)):032x}" for k in range(0, 17) for _ in range(6)]
    index = spark.createDataFrame([(f,) for f in [*flipped, *by_id.values(), None]], "fingerprint string")
    want = {(q, f): d for q in by_id.values() for f in {*flipped, *by_id.values()} if (d := (int(q, 16) ^ int(f, 16)).bit_count()) <= fingerprints.RADIUS}
    assert {(r.query, r.found): r.distance for r in fingerprints.near_fingerprints(prints, index).collect()} == want


def test_fingerprints_equal_a_plain_vote():
    texts = ["a b a c", "Word word other", "x", "", None, " ".join(f"w{i % 50}" for i in range(900))]
    found = fingerprints.fingerprint_bytes(pa.array(texts))
    for text, row in zip(texts, found, strict=True):
        votes = [0] * 128
        words = (text or "").lower().split()
        for word in set(words):
            value = word_hashes(pa.array([word]))[0]
            both = value.tobytes() + mix(value + np.uint64(1)).tobytes()
            weight = math.ceil(math.log2(1 + words.count(word)))
            for bit in range(128):
                votes[bit] += weight if both[bit // 8] >> (7 - bit % 8) & 1 else -weight
        assert "".join(f"{b:08b}" for b in row) == "".join(str(int(v > 0)) for v in votes)


def test_near_copies_are_within_the_radius(spark):
    # Invented texts with words changed until the sets of five-word runs are about 80% alike.
    rng = random.Random(31)
    words = [f"w{i}" for i in range(2000)]
    pairs = []
    for _ in range(200):
        text = [words[int(2000 * rng.random() ** 3)] for _ in range(rng.choice([100, 300]))]
        copy = list(text)
        while len(shingles(" ".join(text)) & shingles(" ".join(copy))) >= 0.82 * len(shingles(" ".join(text)) | shingles(" ".join(copy))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        pairs.append((" ".join(text), " ".join(copy)))
    a, b = (np.unpackbits(fingerprints.fingerprint_bytes(pa.array(side)), axis=1) for side in zip(*pairs, strict=True))
    assert np.mean((a != b).sum(axis=1) <= fingerprints.RADIUS) >= 0.9


# Notices as they are commonly written, and the licence each means.
WRITTEN = {
    "This project is licensed under the MIT License - see the LICENSE file.": "MIT",
    "Released under the MIT license.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "It is distributed under the BSD 3-Clause License.": "BSD-3-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "It is released under the GNU General Public License v2.": "GPL-2.0",
    "licensed under the GNU General Public License by its author": "GPL",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies.": "ISC",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
}


def test_licenses_as_commonly_written(spark, texts):
    long = texts[max(texts) - 2]
    rows = [(i, f"{long[: 997 * i]}\n{text.upper()} {long[:500]}") for i, text in enumerate(WRITTEN)]
    both = " and ".join(WRITTEN)
    rows += [(100, None), (101, ""), (102, long), (103, "Licensed under the"), (104, both), (104, both)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [*enumerate(WRITTEN.values()), *((104, name) for name in set(WRITTEN.values()))]
    assert sorted((r.doc_id, r.license) for r in found) == sorted(want)


def test_license_scan_equals_containment_in_all_windows(spark):
    # Invented notices without words in common, put into invented texts whole, changed, or cut.
    rng = random.Random(12)
    notices = [(f"L{n}", " ".join(f"n{n}x{i}" for i in range(n))) for n in (5, 6, 9, 14, 30, 70)]
    rows, want = [], set()
    for i in range(120):
        name, text = rng.choice(notices)
        words = text.split(" ")
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "changed"
        words = words[: rng.choice([len(words), len(words), len(words) * 9 // 10])]
        runs = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        whole = text.split(" ")
        share = sum(tuple(whole[k : k + 5]) in runs for k in range(len(whole) - 4)) / (len(whole) - 4)
        before = rng.randrange(100)
        rows.append((i, " ".join([*(f"w{rng.getrandbits(30)}" for _ in range(before)), *words, *(f"w{rng.getrandbits(30)}" for _ in range(40))])))
        if share >= 0.8:
            want.add((i, name, round(share, 9)))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), notices).collect()
    assert {(r.doc_id, r.license, round(r.containment, 9)) for r in found} == want


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?a=/b": ("x.net", "", None, "allow"),
        "net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    found = url_filters.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r[1:]) for r in found] == list(cases.values())
    assert {r.verdict for r in url_filters.judge_urls(pages, []).collect()} == {"allow"}


def test_repeated_passages(spark):
    # Invented words; passages of 60 words put into unrelated texts, with and without edits.
    rng = random.Random(9)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    passage = fresh(60)
    edited = passage[:20] + fresh(1) + passage[21:40] + passage[41:]
    rows = [fresh(100) + passage + fresh(30), fresh(7) + passage, edited + fresh(90), fresh(300), fresh(50) + passage[:30] + fresh(50), []]
    table = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(rows)), (9, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(table).collect()}
    assert set(found) == {1, 2} and {r.first_id for r in found.values()} == {0}
    assert (found[1].start, found[1].words, found[1].first_start, found[1].identity) == (7, 60, 100, 1.0)
    assert (found[2].start, found[2].words) == (0, 59) and 0.9 < found[2].identity < 1
    assert substring_dedup.repeated_passages(table.limit(0)).collect() == []


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    # Invented words; the first documents hold parts of the passage that the last two share.
    rng = random.Random(3)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    rows = []
    for size, length, step in [(40, 80, 40), (49, 98, 49), (30, 60, 30), (43, 50, 7)]:
        passage = fresh(length)
        rows += [fresh(20) + passage[i : i + size] + fresh(20) for i in (0, step)] + [fresh(20) + passage + fresh(20), fresh(9) + passage + fresh(20)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id bigint, text string")
    found = {(r.doc_id, r.first_id, r.start, r.words) for r in substring_dedup.repeated_passages(table).collect()}
    assert found == {(3, 2, 9, 80), (7, 6, 9, 98), (11, 10, 9, 60), (15, 14, 9, 50)}


def test_no_exact_passage_is_hidden_by_parts_of_it(spark):
    # Invented words; of every passage the last two documents share, earlier ones hold nearly all from either end.
    rng = random.Random(5)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    rows, want = [], set()
    for size, count in [(45, 40), (48, 40), (49, 40)]:
        for _ in range(count):
            passage = fresh(50)
            held = [fresh(20) + passage[:size] + fresh(20), fresh(20) + passage[50 - size :] + fresh(20)]
            rows += [*held, fresh(rng.randrange(20)) + passage + fresh(20), fresh(9) + passage + fresh(20)]
            want.add((len(rows) - 1, len(rows) - 2, 9))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id bigint, text string")
    found = substring_dedup.repeated_passages(table).collect()
    assert want <= {(r.doc_id, r.first_id, r.start) for r in found}
    assert all(r.words >= 50 and r.identity >= 0.8 for r in found)


def test_exact_passages_equal_a_comparison_of_all_runs(spark):
    # Texts put together from parts of invented phrases: every word of a run of 12 that an earlier text has is found.
    rng = random.Random(15)
    phrases = [[f"{rng.getrandbits(40):x}" for _ in range(rng.randint(6, 30))] for _ in range(25)]
    rows = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            phrase = rng.choice(phrases)
            begin = rng.randrange(len(phrase) // 2)
            words += phrase[begin : begin + rng.randint(4, 30)] + [f"{rng.getrandbits(40):x}"] * rng.randint(0, 1)
        rows.append(words)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id bigint, text string")
    held = {}
    for r in substring_dedup.repeated_passages(table, min_words=12, percent=100).collect():
        first = rows[r.first_id][r.first_start : r.first_start + r.first_words]
        runs = {tuple(first[k : k + 12]) for k in range(len(first) - 11)}
        assert all(tuple(rows[r.doc_id][k : k + 12]) in runs for k in range(r.start, r.start + r.words - 11))
        held.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.words))
    seen = {}
    for i, words in enumerate(rows):
        runs = [tuple(words[k : k + 12]) for k in range(len(words) - 11)]
        for k, run in enumerate(runs):
            if seen.get(run, i) != i:
                assert set(range(k, k + 12)) <= held.get(i, set()), (i, k, words)
        for run in runs:
            seen.setdefault(run, i)


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_passages_with_many_edits(spark, percent):
    # Invented words; every passage is copied once with words changed at random places.
    rng = random.Random(percent)
    fresh = lambda n: [f"{rng.getrandbits(40):x}" for _ in range(n)]
    rows = []
    for i in range(400):
        passage = fresh(60 if i % 2 else 100)
        edited = list(passage)
        for k in rng.sample(range(len(passage)), len(passage) * (100 - percent) // 100):
            edited[k] = fresh(1)[0]
        rows += [(i, " ".join(fresh(30) + passage + fresh(30))), (1000 + i, " ".join(fresh(50) + edited + fresh(10)))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id == r.first_id + 1000 and r.words >= 50 and r.identity >= 0.8 for r in found)
    assert len({r.doc_id for r in found}) >= 0.98 * 400

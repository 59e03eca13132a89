"""The text operators against brute-force versions on small rows that the tests make up."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from cardflow.llm.contamination import find_contamination
from cardflow.llm.exact import deduplicate
from cardflow.llm.language import identify_languages
from cardflow.llm.licenses import PHRASES, scan_licenses, signature_rules
from cardflow.llm.mixing import mix_sources
from cardflow.llm.near import near_duplicates
from cardflow.llm.passages import remove_repeated_passages
from cardflow.llm.shards import assign_shards
from cardflow.llm.tokens import Tokenizer, permute, read_ranks, read_sequences, write_training_order
from cardflow.llm.warc import archive_pages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, key long, node long, file string, n long"


def invented(seed, n, words=40):
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 6))) for _ in range(n * words)]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with copies, near copies, shared passages, odd white space and odd rows."""
    draw = random.Random(5)
    vocabulary = invented(1, 12)
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, other = prose(50), prose(36)
    texts = [" ".join(prose(draw.randint(1, 160))) for _ in range(60)]
    texts += [texts[3]] * 5 + [texts[7].replace(" ", "\t \n")]
    texts += [" ".join(prose(draw.randint(0, 30)) + passage + prose(draw.randint(0, 30))) for _ in range(8)]
    texts += [" ".join(other + prose(9) + other), " ".join(other[:-1]), " ".join(prose(4) + other[1:] + prose(4))]
    for text in texts[10:20]:
        near = text.split()
        near[len(near) // 2 : len(near) // 2 + 1] = ["changed"]
        texts.append(" ".join(near))
    texts += ["a " * 80, "", "   ", None, "é è É", "\x0bone\x0ctwo\x1fthree", " ".join(prose(3000))]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 11 == 0 else f"s{i % 3}", 0, "h", 1, 2, "f", 3) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[5], "xx", "s1", 0, "h", 1, 2, "f", 3)]


@pytest.fixture(scope="module")
def docs(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(corpus, DOCS).repartition(3).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(path)
    return path


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_passages_match_brute_force(spark, docs, corpus, length):
    words = [spaced(row[1]) for row in corpus]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    expected = []
    for row, w in zip(corpus, words):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        expected.append((row[0], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = remove_repeated_passages(spark.read.parquet(docs), length).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


@pytest.mark.parametrize("texts", [["one two three " * 3, None, ""], ["a b c"], [" ".join(invented(8, 3))]])
def test_texts_without_repeats_stay_whole(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in remove_repeated_passages(rows, 20).collect()}
    assert [(found[i].n_removed, found[i].kept_text) for i in range(len(texts))] == [(0, " ".join(spaced(t))) for t in texts]


def test_words_longer_than_a_piece_are_hashed_alike(monkeypatch):
    import pyarrow as pa

    from cardflow.llm import wordhash

    texts = pa.array(["x" * 50 + " yy " + "x" * 50, None, "yy zz é", "x" * 7])
    whole = wordhash.hash_words(texts).hashes
    monkeypatch.setattr(wordhash, "PIECE", 8)
    assert wordhash.hash_words(texts).hashes.tolist() == whole.tolist()
    assert whole[0] == whole[2] and len(set(whole.tolist())) == 5


def test_contamination_matches_brute_force(spark, docs, corpus):
    items = [(1, " ".join(spaced(corpus[66][1])[20:60]).upper()), (10, corpus[1][1]), (2, "a a a"), (3, None), (4, "..."), (5, "é è É"), (6, corpus[70][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for row in corpus:
        words, hit, of = plain(row[1]), set(), set()
        for item, text in items:
            tokens = plain(text)
            for at in range(max(len(tokens) - 9, 1) if tokens else 0):
                window = tokens[at : at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        of.add(str(item))
        expected.append((row[0], len(words), len(hit), len(of), tuple(sorted(of))))
    found = find_contamination(spark.read.parquet(docs), table).collect()
    assert Counter((*r[:4], tuple(r.item_ids)) for r in found) == Counter(expected)
    assert any(r.n_hit for r in found)


def digests():
    from pyspark.sql import functions as F

    return [lambda text: F.sha2(text, 256), lambda text: (F.length(text) % 5).cast("string")]


@pytest.mark.parametrize("kind", [0, 1])
def test_exact_duplicates_survive_colliding_digests(spark, docs, corpus, kind):
    groups = {}
    for row in corpus:
        groups.setdefault(row[1] or "", []).append(row[0])
    found = deduplicate(spark, docs, digest=digests()[kind]).collect()
    largest = {t: max(i for i in ids if i is not None) for t, ids in groups.items()}
    expected = Counter((r[0], largest[r[1] or ""], len(groups[r[1] or ""])) for r in corpus)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_exact_duplicates_continue_from_their_state(spark, corpus, tmp_path):
    path, state = str(tmp_path / "documents"), str(tmp_path / "state")
    for part in (corpus[:40], corpus[40:]):
        spark.createDataFrame(part, DOCS).coalesce(1).write.mode("append").parquet(path)
        found = deduplicate(spark, path, state, files_per_batch=1)
        rows = found.collect()
    assert len(rows) == len(corpus)
    assert sum(r.kept for r in rows) == len({r[1] or "" for r in corpus})


def test_shards_fit_and_only_large_buckets_split(spark, docs, corpus):
    limit = 3000
    rows = assign_shards(spark.read.parquet(docs), max_bytes=limit).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in corpus)
    sizes, counts = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
        counts[r.shard] += 1
    assert all(r.shard_bytes == sizes[r.shard] and r.shard_rows == counts[r.shard] for r in rows)
    assert all(size <= limit or counts[shard] == 1 for shard, size in sizes.items())
    assert all(a == b or not a.startswith(b) for a in sizes for b in sizes)
    for shard in sizes:
        parent = sum(n for other, n in sizes.items() if other.startswith(shard[:-1]))
        assert parent > limit


def test_copies_of_one_row_are_dealt_over_shards(spark):
    rows = spark.createDataFrame([(1, "x" * 10)] * 25 + [(2, "y")], "doc_id long, text string")
    shards = Counter(r.shard for r in assign_shards(rows, max_bytes=100).collect())
    assert sorted(shards.values())[-2:] == [10, 10] and sum(shards.values()) == 26


def test_mix_reaches_targets(spark, corpus):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "b", "b", "b", "c", "é", None])) for i in range(3000)]
    rows += [(3001, None, "a"), (3002, "w", "only")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = mix_sources(table).collect()
    again = mix_sources(table.repartition(2)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    size = Counter()
    for r in found:
        size[r.source] += r.size
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(size.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * size[s]}
        for s in over or free:
            target[s] = 3 * size[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == size[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert all(abs(taken[s] - target[s]) <= 30 for s in order)


def test_language_of_held_out_texts(spark, docs):
    draw = random.Random(9)
    syllables = {"aa": ["the", "ing", "er", "wh", "on"], "bb": ["que", "ción", "os", "el", "ra"], "cc": ["αβ", "γε", "ος"]}
    text = lambda lang: " ".join("".join(draw.choice(syllables[lang]) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(5, 400)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(draw.choice("abc") * 2 for _ in range(400))]
    rows += [(1000, None, "aa"), (1001, "12 !?", "bb"), (1002, "", None), (None, text("bb"), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(table, sample_bytes=30_000).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, *_ in rows if i is not None)
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:400])
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = spark.read.parquet(docs).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}


def shingles(text):
    words = plain(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_brute_force(spark, docs, corpus):
    sets = [shingles(row[1]) for row in corpus]
    group = list(range(len(corpus)))
    for i, j in combinations(range(len(corpus)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    sizes = Counter(group)
    smallest = {g: min(r[0] for r, h in zip(corpus, group) if h == g and r[0] is not None) for g in sizes}
    expected = Counter((r[0], smallest[g], sizes[g]) for r, g in zip(corpus, group))
    found = near_duplicates(spark.read.parquet(docs)).collect()
    assert Counter((r.doc_id, r.group_id, r.group_size) for r in found) == expected
    assert max(sizes.values()) > 2


def test_weighted_darts_estimate_weighted_similarity():
    import numpy as np

    from cardflow.llm.near import dart_signatures

    draw = np.random.default_rng(4)
    element = np.arange(1, 301, dtype=np.uint64)
    one, other = draw.uniform(0.1, 4, 300), draw.uniform(0.1, 4, 300)
    signatures = dart_signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([one, other]), 2, 4000)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.03


def test_permutation_and_token_round_trip(spark, docs, corpus, tmp_path):
    import numpy as np

    for n in (1, 2, 3, 17, 1000, 70001):
        assert sorted(permute(np.arange(n), n, 5).tolist()) == list(range(n))
    slots = write_training_order(spark.read.parquet(docs), str(tmp_path), length=64, file_text_bytes=8000)
    rows = slots.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and len({r.file for r in rows}) > 1
    tokenizer = Tokenizer(read_ranks())
    stored = [t for r in read_sequences(slots, str(tmp_path), 64).collect() for t in r.tokens]
    expected = [t for row in corpus if row[1] for t in np.frombuffer(tokenizer.encode(row[1]), "<u2").tolist()]
    assert Counter(stored) == Counter(expected)
    assert {i for r in rows for i in r.doc_ids} == {r[0] for r in corpus if r[1]}


def test_archives_give_every_page_back(spark):
    rows = [(5, "http://a", "<p>x</p>"), (3, "http://b\r\nX: y", "<p>x</p>"), (9, None, "<p>x</p>"), (1, "u", None), (2, "u", ""), (7, "u", "\r\n\r\nWARC/1.1 é" * 9000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = {r.page_id: r for r in archive_pages(table).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload is None or bytes(found[page].payload) == payload
        assert len(found[page].payload_digest) == 32
    assert {p: r.refers_to for p, r in found.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: 1, 7: None}
    assert found[5].payload_digest == found[3].payload_digest


def test_licenses_match_brute_force_phrases(spark):
    texts = [
        "Under the MIT License, or the Apache License; CC-BY, cc by 4.0. mit license",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "the GNU Affero General Public License and the GNU General Public License",
        "permit licenses; accept by mail", None, "", "GNU general public licence", "Distributed under the Boost Software License",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(rows).collect()}
    for i, text in enumerate(texts):
        words = plain(text)
        at = {(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
        starts = sorted(k for k, _ in at)
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert found[1].labels == "gpl-3.0" and found[1].score == 1.0
    assert found[2].labels == "agpl,gpl"
    assert found[7].labels == "bsl" and found[3].labels == ""
    assert len(signature_rules()) > 200


def test_licenses_by_short_names_and_by_their_sentences(spark):
    # License lines made up for the test, and the first sentences of common licenses.
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software"
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
    expected = {
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "Photo: CC-BY-SA 3.0": {"cc-by", "cc-by-sa"},
        "(c) A. Writer, CC BY-NC-ND": {"cc-by", "cc-by-nc-nd"},
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": {"cc-by-nc-sa"},
        "This program is GPLv3.": {"gpl-3.0"},
        "GNU GPL v2 or later": {"gpl-2.0"},
        "Code: LGPL-2.1": {"lgpl"},
        "BSD-3-Clause": {"bsd-3-clause"},
        "Released under MIT.": {"mit"},
        "released\nunder Apache 2.0": {"apache-2.0"},
        '"license": "MPL-2.0"': {"mpl"},
        mit: {"mit"},
        bsd: {"bsd"},
        f"{bsd} provided that ... Neither the name of X may be used to endorse or promote products": {"bsd-3-clause"},
        "under the terms of the GNU Lesser General Public\n * License as published": {"lgpl"},
        "the GNU General Public License as published by the Free Software Foundation, either version 3": {"gpl", "gpl-3.0"},
        "available under Ruby 3 and PHP; published under fair conditions": set(),
        "the GNU Lesser General Public License v2.1": {"lgpl"},
        "GNU Affero General Public License, version 3": {"agpl"},
        "released under isc standards": set(),
        "Creative Commons Zero": {"cc0"},
        "under MIT/X11": {"mit"},
        "dual MIT/Apache-2.0": {"mit", "apache-2.0"},
        "Redistribution of wealth is hereby under review": set(),
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in scan_licenses(rows).collect()}
    assert {text: found[i] for i, text in enumerate(expected)} == expected


def test_items_without_an_id_still_count(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two three"), (7, "One two")], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 3, 3, 1, ["7"])]
    assert [tuple(r) for r in find_contamination(docs, items.limit(1)).collect()] == [(1, 3, 2, 0, [])]


def test_contamination_by_a_large_benchmark(spark, docs, corpus, monkeypatch):
    from cardflow.llm import landing

    items = spark.createDataFrame([(i, row[1]) for i, row in enumerate(corpus[:90:3])], "item_id long, text string")
    table = spark.read.parquet(docs)
    sent = sorted(map(str, find_contamination(table, items).collect()))
    monkeypatch.setattr(landing, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, find_contamination(table, items).collect())) == sent
        # The same switch deals the rows of one key over many tasks.
        groups = sorted(map(str, near_duplicates(table).collect()))
        copies = sorted(map(str, deduplicate(spark, docs).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.undo()
    assert groups == sorted(map(str, near_duplicates(table).collect()))
    assert copies == sorted(map(str, deduplicate(spark, docs).collect()))


def test_archives_keep_large_ids(spark):
    big = 2**53
    rows = [(big + 3, "u", "x"), (big + 1, "u", "x"), (big, "u", "y"), (5, "u", "z")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.refers_to for r in archive_pages(table).collect()}
    assert found == {big + 3: big + 1, big + 1: None, big: None, 5: None}


def test_repeated_rows_have_the_licenses_of_one(spark):
    text = "Photos: CC BY-NC 4.0. The GNU Lesser General Public License v2.1 and MIT license"
    one, two = (
        spark.createDataFrame([(1, text)] * n, "doc_id long, text string").repartition(2) for n in (1, 2)
    )
    assert {r.labels for r in scan_licenses(two).collect()} == {r.labels for r in scan_licenses(one).collect()}


@pytest.mark.parametrize("gap", [" ", "\n", " \n", "\u3000"])
def test_long_white_space_has_the_same_tokens(monkeypatch, gap):
    from cardflow.llm import tokens

    tokenizer = Tokenizer(read_ranks())
    texts = [f"a{gap * 40}b", f"{gap * 40}", f"a{gap * 40} b{gap * 50}\nc ", f"a{gap * 3}b"]
    plain_ids = [tokenizer.encode(t) for t in texts]
    monkeypatch.setattr(tokens, "LONGEST_SPACE", 20)
    monkeypatch.setattr(tokens, "LONG_SPACE", re.compile(tokens.LONG_SPACE.pattern.replace("100000", "20")))
    assert [tokenizer.encode(t) for t in texts] == plain_ids
    monkeypatch.undo()
    assert len(tokenizer.encode("a" + gap * 1_500_000 + "b")) > 4


def test_empty_tables(spark, nothing):
    table = spark.read.parquet(nothing)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        remove_repeated_passages(table), find_contamination(table, items), deduplicate(spark, nothing), assign_shards(table),
        mix_sources(table), identify_languages(table), near_duplicates(table), write_training_order(table),
        archive_pages(pages), scan_licenses(table),
    ]
    assert [r.count() for r in results] == [0] * len(results)

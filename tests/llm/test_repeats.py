"""Repeated passages, periodic runs and the manifest against brute force, odd rows
included. All texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm import jobs, periodic, repeats
from feedpulse.llm.manifest import build_manifest, completion_log, log_positions, tree_height, verify
from feedpulse.llm.phrase_hashes import word_hashes

WORDS = "[^\x20\x09-\x0D]+"


def words_of(text):
    return re.findall(WORDS, text or "")


def without_repeats(rows, window):
    """By the definition: every window's word sequence is looked up in a table."""
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = words_of(text)
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), doc_id)
    out = []
    for doc_id, text in rows:
        words = words_of(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def passages(seed):
    """Texts of few different words that share, cut and change passages of other texts."""
    random.seed(seed)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < random.choice([5, 60, 300]):
            source = random.choice(texts).split() if texts and random.random() < 0.5 else []
            if source:
                at = random.randrange(len(source))
                words += source[at : at + random.choice([19, 20, 21, 70, 400])]
            words += [f"w{random.randrange(50)}é" for _ in range(random.randrange(20))]
        texts.append(" ".join(words))
    return texts


def test_repeated_passages_equal_brute_force(spark):
    texts = [*passages(4), None, "", " \n ", "word " * 5_000, "word " * 4_000, "a\x0bb c d"]
    rows = [*((i * 7 % len(texts), t) for i, t in enumerate(texts)), (None, texts[0]), (3, texts[0]), (3, texts[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, anchor string, id int")
    got = [tuple(r) for r in repeats.without_repeats(docs, window=20).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(without_repeats(rows, 20), key=key)
    assert any(r[3] for r in got)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_documents_that_share_an_anchor_are_searched(monkeypatch):
    searched, search = [], repeats.Dictionary.repeated
    monkeypatch.setattr(repeats.Dictionary, "repeated", lambda *args: searched.append(args[2]) or search(*args))
    texts = pa.table({"bucket": [0] * 4, "id": [1, 2, 3, None], "text": ["a b c", "x a b c", " y\n z ", "a b c"]})
    found = pa.table({"bucket": [0] * 3, "words": [b"a b c", None, None], "since": [1, None, None],
                      "parts": pa.array([None] * 3, pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32(), "since": pa.int64()}))),
                      "id": [None, 1, 2]})
    assert [tuple(r.values()) for r in repeats.cut_repeats(texts, found).to_pylist()] == [
        (1, "a b c", 3, 0), (2, "x", 4, 3), (3, "y z", 2, 0), (None, "a b c", 3, 0)]
    assert searched == [1, 2]


def runs_by_definition(words):
    found = set()
    for lag in range(1, len(words) // 4 + 1):
        same = [i for i in range(len(words) - lag) if words[i] == words[i + lag]]
        for i in same:
            if i and words[i - 1] == words[i - 1 + lag]:
                continue
            end = i
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            size = end + lag - i
            shorter = any(words[i : i + size - d] == words[i + d : i + size] for d in range(1, lag))
            if size >= max(6, 4 * lag) and not shorter:
                found.add((i, size, lag))
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(seed):
    random.seed(seed)
    for _ in range(200):
        words = []
        while len(words) < random.choice([5, 50, 300]):
            part = [f"w{random.randrange(random.choice([2, 3, 60]))}" for _ in range(random.choice([1, 2, 5, 14, 17, 40]))]
            words += (part * 9)[: int(len(part) * random.uniform(1, 8))]
        yield " ".join(words)


def test_runs_equal_brute_force(spark):
    rows = [*enumerate(looping_texts(8)), (500, None), (501, ""), (502, "one two"), (503, "go " * 20_000), (503, "go " * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    got = periodic.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        words, found = words_of(texts[row.doc_id]), [tuple(r) for r in row.runs]
        if row.doc_id == 503:
            assert found == [(0, 20_000, 1)] and row.text == "go"
            continue
        assert found == runs_by_definition(words)
        gone = {i for start, size, lag in found for i in range(start + lag, start + size)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_long_period_in_a_very_long_text():
    words = np.tile(np.arange(30_011), 5)
    assert periodic.runs_in(words, word_hashes([b"%d" % w for w in words])) == [(0, 150_055, 30_011)]


def test_run_digests_name_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "x " + "c " * 6 + "y " + "d " * 6), (2, None)], "doc_id long, text string")
    first, second = sorted(jobs.run_digests(docs).collect())
    assert tuple(first)[:6] == (1, 3, 11, 6, 1, 6000)
    assert first.runs_sha256 == sha256(b"0,10,2\n11,6,1\n18,6,1\n").hexdigest()
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second.runs_sha256 == sha256(b"").hexdigest()


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 4096])
def test_log_positions_address_every_node(leaves):
    names = [b"%d" % i for i in range(leaves)]
    log, level, height = completion_log(names, True), names, tree_height(leaves)
    places = []
    for depth in range(height + 1):
        at = log_positions(leaves, height, depth, np.arange(len(level)))
        assert [log[p] for p in at] == level
        places += at.tolist()
        level = [sha256(b"".join(level[i : i + 16])).hexdigest().encode() for i in range(0, len(level), 16)]
    assert sorted(places) == list(range(len(log)))


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 16
            paths[leaf].append((nodes[first:i], nodes[i + 1 : first + 16]))
        at = [i // 16 for i in at]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_equals_brute_force(spark):
    """One group has more leaves than a block, others one or two; ids come in any order."""
    rows = [(i, "big", f"Text {i}") for i in range(4_200)] + [(5_000, None, None), (5_001, "é", ""), (5_002, "é", "B")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, tree int")
    manifest = build_manifest(docs, ["doc_id", "text"])
    changed = docs.selectExpr("doc_id", "source", "if(doc_id % 100 = 1, lower(text), text) as text")
    got = {r.doc_id: r for r in verify(changed, manifest).collect()}

    def leaf(doc_id, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = [sorted(r for r in rows if r[1] == name) for name in (None, "big", "é")]
    trees = [tree([leaf(r[0], r[2]) for r in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    assert manifest.root() == root and len(got) == len(rows)
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for (doc_id, _, text), path in zip(group, paths):
            node = leaf(doc_id, text.lower() if text and doc_id % 100 == 1 else text)
            for left, right in path + top:
                node = digest(*left, node, *right)
            proof = digest(*(s for left, right in path + top for s in left + right))
            assert tuple(got[doc_id]) == (doc_id, leaf(doc_id, text), subroot, root, proof, node, node == root)
    assert not got[1].verified and got[2].verified and got[5_001].verified


def test_manifest_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], "doc_id long, source string, text string")
    manifest = build_manifest(docs, ["doc_id", "source", "text"])
    assert [r.verified for r in verify(docs, manifest).collect()] == [True] * 3
    empty = build_manifest(docs.limit(0), ["doc_id"])
    assert empty.root() is None and verify(docs, empty).count() == 0

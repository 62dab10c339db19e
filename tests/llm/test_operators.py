"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from feedpulse.llm import exact, golomb, jobs, likelihood, mixing, neighbours, pieces, sharding, simhash, toxicity, urls
from feedpulse.llm.bitslices import near_groups
from feedpulse.llm.main_text import PageModel, main_texts
from tests.conftest import tables

ODD = [(1, "The cat  sat\ton the mat"), (2, "The cat sat on the mat"), (3, None), (4, ""), (5, " \n "), (5, " \n "),
       (6, "word " * 30_000), (7, "The cat sat on the hat"), (None, "The cat sat on the mat")]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, long, equal and repeated texts; other columns have names the operators use."""
    rows = [(i, t, "en", "src1", "x", 1) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, mark int")


def test_near_groups_equal_all_pairs():
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(60)]
    marks = {c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for c in centres for _ in range(9)}
    marks = np.array(sorted(marks), np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    root = np.arange(len(marks))
    while not np.array_equal(root, new := np.array([root[row].min() for row in near])):
        root = new
    assert np.array_equal(near_groups(marks, 3), root)


def test_split_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    marks = [1 << 40 | 1 << b for b in range(30)]
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 3)
    from feedpulse.llm.components import connected_components
    assert {r.root for r in connected_components(links).collect()} == {min(marks)}
    assert {r.node for r in connected_components(links).collect()} == set(marks)


def test_fingerprints_by_definition():
    text = "Ab cd EF gh ÄB cd"
    words = re.findall("[^\x20\x09-\x0D]+", "ab cd ef gh Äb cd")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text.encode()) == wanted
    assert simhash.fingerprint(b" \n") == 0


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[2] == group[1] == group[None] == 1 and group[4] == group[5] == 3
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} >= {1, 3, 6, None}


def test_exact_duplicates_of_odd_rows(spark, odd):
    rows = exact.exact_duplicates(odd).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == len(ODD)
    assert found == {1: (1, 3, True), 2: (1, 3, False), None: (1, 3, False), 3: (3, 2, True), 4: (3, 2, False),
                     5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert exact.exact_duplicates(odd.limit(0)).count() == 0
    assert sorted(r.doc_id or 0 for r in exact.drop_exact_duplicates(odd).collect()) == [0, 1, 3, 5, 5, 6, 7]


@pytest.mark.parametrize("count", [0, 1, 7, 5_000])
def test_golomb_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 1 << 40, count))
    assert np.array_equal(golomb.decode(golomb.encode(values), len(values)), values)


def test_shards_are_gapless_even_and_reproducible(spark):
    rows = spark.range(1003).selectExpr("id", "id % 3 as shard")
    placed = {r.id: (r.shard, r.slot) for r in sharding.assign_shards(rows, ["id"], 10).collect()}
    again = {r.id: (r.shard, r.slot) for r in sharding.assign_shards(rows.repartition(7), ["id"], 10).collect()}
    assert placed == again
    assert sorted(placed.values()) == [(s, k) for s in range(10) for k in range(101 if s < 3 else 100)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5])
def test_shards_of_few_rows(spark, count):
    rows = sharding.assign_shards(spark.range(count), ["id"], 2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((i % 2, i // 2) for i in range(count))


def test_document_shards_of_odd_rows(spark, odd):
    rows = sharding.document_shards(odd, 4).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in ODD)


def test_url_rules(spark):
    pages = [(1, "https://A.Example.net/en/x?y"), (2, "http://example.net/de/"), (3, "http://net"), (4, None),
             (5, "no address"), (6, "http://badexample.com/de/"), (7, "x://example.com/de/a/http://b.net/"),
             (8, "http://w.org/fr/" + "long/" * 5_000)]
    rules = jobs.URL_RULES + [urls.UrlRule("block", "*ample.com", "/*/http:")]
    judged = {r.page_id: (r.host, r.rule, r.verdict) for r in
              urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert judged == {
        1: ("a.example.net", "example.net/en/", "allow"), 2: ("example.net", "net/", "block"), 3: ("net", None, "allow"),
        4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("badexample.com", None, "allow"),
        7: ("example.com", "*ample.com/*/http:", "block"), 8: ("w.org", "org/fr/", "allow")}


@pytest.mark.parametrize("shard, task", [(4_096, 16_384), (100, 7)])
def test_nearest_vectors_recall_and_odd_rows(spark, monkeypatch, shard, task):
    """In one shard, and in several with their queries divided among tasks."""
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbours, "TASK_QUERIES", task)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", task)
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(1_500, 24)).round(3)
    vectors[700:760] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())]
    bad = [(9_000, None), (9_050, [0.0] * 24), (9_100, [float("nan")] * 24), (9_150, [None] * 24), (9_200, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as size")
    found = neighbours.nearest_vectors(table, neighbours.F.col("vec_id") % 50 == 0).collect()
    assert neighbours.nearest_vectors(table.limit(0), neighbours.F.col("vec_id") % 50 == 0).count() == 0
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1_500, 50):
        mine = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        cosine = (unit @ unit[query]).round(12)
        cosine[query] = -2
        hits += len(set(mine) & set(np.lexsort((np.arange(1_500), -cosine))[:5].tolist()))
        assert len(mine) == 5
    assert hits >= 0.95 * 150 and len(found) == 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 700] == [701, 702, 703, 704, 705]


def test_pieces_match_the_reference_encoder():
    from sentencepiece import SentencePieceProcessor
    random.seed(2)
    texts = ["", " ", "a\n\n b", "   x   y", "日本語 テスト", "aaaaaaa", "👍 \t z", " " * 100, "é" * 50, "x" * 2_000]
    texts += ["".join(random.choice("ab  \n\té日👍eriton") for _ in range(random.randint(1, 60))) for _ in range(500)]
    model = pieces.PieceModel()
    wanted = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).encode(texts)
    words = dict(model.coded(set().union(*map(pieces.words_of, texts))))
    for text, ids in zip(texts, wanted):
        mine = np.frombuffer(b"".join(words[w] for w in pieces.words_of(text)), np.int32)
        assert mine.tolist() == ids
        assert model.decode(mine) == text


def test_pieces_of_odd_rows(spark, odd):
    rows = pieces.encoded(odd, pieces.PieceModel(), verify=True).collect()
    assert len(rows) == len(ODD) and all(r.restored for r in rows)
    assert [r.token_ids for r in rows if r.doc_id in (3, 4)] == [[], []]


def test_mixing_meets_its_targets():
    tokens = np.array([500.0, 300.0, 100.0, 100.0])
    marks = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    part = mixing.raked(tokens, marks, [np.array([0.5, 0.5]), np.array([0.4, 0.6])])
    kept = tokens * part
    assert part.max() <= 1 and kept[:2].sum() / kept.sum() == pytest.approx(0.5, abs=0.01)
    assert kept[[0, 2]].sum() / kept.sum() == pytest.approx(0.4, abs=0.01)


def test_mixing_of_contradicting_targets_keeps_the_closest_mix():
    """Twelve of twenty sources are English only, and so have more of the targets than English."""
    cells = [(source, lang) for source in range(20) for lang in range(4) if source >= 12 or lang == 0]
    marks = [np.array(m) for m in zip(*cells)]
    tokens = np.where(marks[0] < 12, 400.0, 100.0)
    shares = [np.full(20, 0.05), np.array([0.55, 0.15, 0.15, 0.15])]
    kept = tokens * mixing.raked(tokens, marks, shares)
    assert kept.sum() > 0.6 * tokens.sum()
    for m, share in zip(marks, shares):
        assert np.abs(np.bincount(m, kept) / kept.sum() - share).max() < 0.05


def test_mixing_keeps_scarce_values_whole():
    tokens = np.array([1.0, 5_000.0, 4_999.0])
    kept = tokens * mixing.raked(tokens, [np.arange(3)], [np.array([0.05, 0.5, 0.45])], least=0.9)
    assert kept[0] == pytest.approx(1) and kept.sum() == pytest.approx(0.9 * tokens.sum())
    assert kept[1] / kept[2] == pytest.approx(0.5 / 0.45, rel=0.01)


def test_mixing_sample_shrinks_without_a_jump():
    """As one value becomes scarce, the sample falls steadily to its least size."""
    sizes = []
    for scarce in np.linspace(0.05, 0.0, 101):
        tokens = np.array([scarce, 0.5, 0.5 - scarce]) * 1e6
        part = mixing.raked(tokens[tokens > 0], [np.arange(3)[tokens > 0]], [np.array([0.05, 0.5, 0.45])])
        sizes.append(tokens[tokens > 0] @ part / 1e6)
    steps = -np.diff(sizes[:-1])
    assert steps.min() > -1e-6 and steps.max() < 0.02 and sizes[-2] == pytest.approx(mixing.LEAST)


def test_mixing_odd_rows(spark, odd):
    assert jobs.mixture(odd, odd.columns).count() == len(ODD)
    assert jobs.mixture(odd.limit(0), odd.columns).count() == 0


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>no</title></head><body><div class="menu"><a href="/">no</a></div>
    <article><header><h1>A&amp;B</h1></header><p>one  t<b>w</b>o<p>three<div class="ad">no</div><ul><li>four</ul>
    </article><section class="comments"><p>no no no no no</p></section><script>var no = "<p>no</p>";</script>"""
    assert PageModel().extract(page) == "A&B one two three four"
    assert PageModel().extract("<p>plain text only") == "plain text only"


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<div"), (4, "<p>" + "a b " * 50_000)], "page_id int, html string")
    assert {r.page_id: len(r.text) for r in main_texts(pages).collect()} == {1: 0, 2: 0, 3: 4, 4: 199_999}


def test_toxicity_on_held_out_labels(spark):
    folder = tables("sf0.1")
    scored = jobs.document_toxicity(spark, folder).where("held_out")
    pairs = scored.join(jobs.table(spark, folder, "labels"), "doc_id").select("predicted", "toxic").toPandas()
    right = (pairs.predicted == 1) & (pairs.toxic == 1)
    assert right.sum() / (pairs.predicted == 1).sum() > 0.9
    assert right.sum() / (pairs.toxic == 1).sum() > 0.75


@pytest.mark.parametrize("size, recall", [("sf0.001", 0.5), ("sf0.01", 0.6)])
def test_toxicity_learns_from_few_labels(spark, size, recall):
    """A third of the toxic documents in these tables hold no insult."""
    folder = tables(size)
    pairs = jobs.document_toxicity(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").toPandas()
    right = (pairs.predicted == 1) & (pairs.toxic == 1)
    assert right.sum() >= 0.9 * (pairs.predicted == 1).sum()
    assert right.sum() >= recall * (pairs.toxic == 1).sum()


def test_toxicity_tolerates_misspelt_insults():
    """One letter put in, left out or doubled, and signs between the letters. The documents are made up."""
    chance = random.Random(3)
    parts = ["ba", "ke", "li", "mo", "nu", "ter", "sta", "ing", "ed", "on"]
    usual = ["".join(chance.choices(parts, k=chance.randint(2, 4))) for _ in range(1_500)]
    toxic, clean = ([{*chance.sample(usual, 30), *more} for _ in range(size)] for size, more in ((200, ["idiot"]), (800, [])))
    model = toxicity.ToxicityModel(toxic, clean)
    scores = {word: float(model.score([model.evidence(model.decide([*usual[:30], word]))])[0])
              for word in ["idiot", "idxiot", "idot", "idiiot", "i.d.i.o.t", "idiom", "audit", "period"]}
    assert [word for word, score in scores.items() if score >= 0.5] == ["idiot", "idxiot", "idot", "idiiot", "i.d.i.o.t"]


def test_toxicity_of_odd_rows(spark, odd):
    model = toxicity.ToxicityModel([{"idiot", f"w{i}"} for i in range(40)], [{"word", f"v{i}"} for i in range(200)])
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(odd, model).collect()}
    assert all(0 <= s < 0.5 for s in scores.values())
    assert toxicity.drop_toxic(odd, model).columns == odd.columns


def test_likelihood_prefers_what_it_has_seen(spark):
    usual = [(i, "the cat sat on the mat and the dog sat on the rug " * 20) for i in range(60)]
    rows = usual + [(100, "mat the on dog rug the and sat cat the on " * 20), (101, None), (102, " ")]
    found = {r.doc_id: r for r in likelihood.pseudo_likelihoods(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[0].per_token > found[100].per_token + 0.1
    assert (found[101].tokens, found[101].log_likelihood, found[101].per_token) == (0, 0.0, None)


def test_likelihood_tells_rare_words_of_one_ending_apart(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 3)
    rows = [(i, "the cat sat " * 40 + "boring " * 3) for i in range(20)] + [(100, "the cat sat boring"), (101, "the cat sat qxzing")]
    found = {r.doc_id: r for r in likelihood.pseudo_likelihoods(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[100].log_likelihood - found[101].log_likelihood == pytest.approx(np.log(61), abs=1e-4)

"""The queries over whole tables, each against a plain computation of what it promises."""

import os
import zlib

import numpy as np
import pytest

from meterline.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def fold(key):
    return zlib.crc32(str(key).encode()) % 5


def test_languages_of_held_out_documents(spark, folder, documents):
    got = queries.language_predictions(spark, folder).collect()
    assert {r.doc_id for r in got} == set(documents) and all(r.held_out == (fold(r.doc_id) == 0) and 0 <= r.score <= 1 for r in got)
    labelled = [r for r in got if r.held_out and documents[r.doc_id].lang]
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in labelled) >= 0.9 * len(labelled) > 0


def test_quality_of_held_out_documents(spark, folder, documents):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = queries.quality_predictions(spark, folder).collect()
    assert {r.doc_id for r in got} == set(documents)
    assert all(r.held_out == (fold(r.doc_id) == 0) and r.predicted == (r.score >= 0.3) for r in got)
    labelled = [r for r in got if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in labelled) >= 0.9 * len(labelled) > 0


def test_longest_rule_judges_each_page(spark, folder):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in queries.url_verdicts(spark, folder).collect():
        rest = (pages[r.page_id] or "").partition("://")[2]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].partition("?")[0].partition("#")[0]
        fitting = [rule for rule in queries.URL_RULES if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith(rule[rule.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, queries.URL_RULES.get(rule, "allow"))


def test_every_twentieth_vector_finds_its_best(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    ids = np.array([r.vec_id for r in rows])
    whole = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected |= {(ids[i], k, ids[j], scores[j]) for k, j in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_shards_hold_every_document(spark, folder, documents):
    got = queries.shard_assignment(spark, folder).collect()
    assert {r.doc_id for r in got} == set(documents)
    for r in got:
        data = (documents[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
    sizes = np.bincount([r.shard for r in got], minlength=queries.SHARDS)
    assert sizes.max() - sizes.min() <= 1 and len({(r.shard, r.slot) for r in got}) == len(got)


def test_similar_documents_form_groups(spark, folder, documents):
    sets = {}
    for i, r in documents.items():
        words = (r.text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    leader = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in links:
        moved = False
        for i, j in links:
            low = min(leader[i], leader[j])
            moved |= leader[i] != low or leader[j] != low
            leader[i] = leader[j] = low
        if not moved:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.duplicate_groups(spark, folder).collect()}
    assert got == {i: (len(s), leader[i], leader[i] == i) for i, s in sets.items()}


def test_scores_leave_out_one_fold(spark, folder, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    got = queries.language_model_scores(spark, folder).collect()
    tokens = lambda r: len((r.text or "").encode().split()) + 1
    total = sum(tokens(r) for i, r in documents.items() if fold(i) != 1)
    assert all(r.held_out == (fold(r.doc_id) == 1) and r.n_tokens == tokens(documents[r.doc_id]) and r.train_tokens == total and r.score < 0 for r in got)
    assert len(got) == len(documents)


def test_pages_survive_the_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    for r in queries.archived_pages(spark, folder).collect():
        held = first[pages[r.page_id]]
        assert (r.payload_bytes, r.record_type, r.refers_to) == (len(pages[r.page_id]), *(("response", None) if held == r.page_id else ("revisit", held)))


def test_benchmark_items_in_documents(spark, folder, documents):
    words = lambda t: (t or "").encode().lower().split()
    runs = lambda w: {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    items = {r.item_id: runs(words(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    sets = {i: runs(words(r.text)) for i, r in documents.items()}
    expected = {(d, i) for d, a in sets.items() for i, b in items.items() if b and len(a & b) >= 0.8 * len(b)}
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()} == expected

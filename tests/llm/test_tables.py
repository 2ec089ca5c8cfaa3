"""Operators on pages, vectors and row numbers, on small made-up rows."""

import base64
import gzip
import hashlib
import random

import numpy as np

from meterline.llm.sharding import assign_shards, permuted, write_shards
from meterline.llm.url_rules import judge_urls, rule_table
from meterline.llm.vector_search import top_k
from meterline.llm.warc import LoserTree, read_archives, write_archives


def test_longest_rule_wins(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "org/a/b": "block"}
    urls = ["http://Example.COM/en/1", "https://www.example.com/en/?x", "http://a.example.com/de", "http://example.com", "http://x.org/a/bc", "http://x.org/a/c", "no url", None, None, "http://" + "a." * 3000 + "com/" + "x/" * 3000]
    pages = spark.createDataFrame([(i % 9, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {(r.page_id, r.host[:15]): (r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules), "block").collect()}
    assert got[1, "www.example.com"] == ("www.example.com/en/", "allow") and got[0, "example.com"] == ("example.com/en/", "block")
    assert got[2, "a.example.com"] == ("com/", "allow") and got[3, "example.com"] == (None, "block")
    assert got[4, "x.org"] == ("org/a/b", "block") and got[5, "x.org"] == (None, "block") and got[6, ""] == (None, "block")
    assert judge_urls(pages.union(pages), rule_table(spark, rules)).count() == 20


def test_rules_with_equal_short_digests(spark):
    first, second = "site70793.org", "site84462.org"  # their digests begin with the same eight digits
    pages = spark.createDataFrame([(1, f"http://{first}/a"), (2, f"http://{second}/a")], "page_id long, url string")
    judged = judge_urls(pages, rule_table(spark, {first: "block", second: "allow"}), "none")
    assert {(r.page_id, r.rule, r.verdict) for r in judged.collect()} == {(1, first, "block"), (2, second, "allow")}
    assert {r.verdict for r in judge_urls(pages, rule_table(spark, {first: "block"}), "none").collect()} == {"block", "none"}
    joins = [line for line in judged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 1 and "short" in joins[0] and "digest" not in joins[0]


def test_places_are_a_permutation(spark):
    for n in (1, 2, 3, 17, 1000):
        places = [r.p for r in spark.range(n).select(permuted("id", n).alias("p")).collect()]
        assert sorted(places) == list(range(n))


def test_shards_are_even(spark):
    docs = spark.createDataFrame([(i, None if i % 5 == 0 else "same") for i in range(103)], "doc_id long, text string")
    rows = assign_shards(docs, 10).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(10)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {10, 11}
    assert assign_shards(docs.limit(0), 10).count() == 0


def test_shards_hold_the_documents(spark, tmp_path, monkeypatch):
    docs = [(i % 90 or None, None if i % 5 == 0 else f"text {i % 95}", "en", i) for i in range(103)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, rank string, size long")
    for rows_in_file, files in ((1000, 1), (4, 3)):
        monkeypatch.setattr("meterline.llm.sharding.FILE_ROWS", rows_in_file)
        path = tmp_path / f"shards-{files}"
        write_shards(frame, str(path), 10)
        found = []
        for shard in range(10):
            parts = sorted((path / f"shard={shard}").glob("*.parquet"))
            rows = [r for part in parts for r in spark.read.parquet(str(part)).collect()]
            assert len(parts) == files and [r.slot for r in rows] == list(range(len(rows))) and len(rows) in (10, 11)
            found += [(tuple(r)[:4], shard, r.slot) for r in rows]
        assert sorted(map(str, docs)) == sorted(str(row) for row, _, _ in found)
        again = assign_shards(frame.repartition(7), 10).collect()
        assert {(tuple(r)[:4], r.shard, r.slot) for r in again} == set(found)
    assert write_shards(frame.limit(0), str(tmp_path / "none"), 10).count() == 0


def test_best_vectors_match_all_scores(spark):
    pick = np.random.default_rng(5)
    vectors = [pick.normal(size=12).tolist() for _ in range(300)] + [[0.5] * 12] * 60
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [1.0] * 11 + [float("inf")]), (None, [1.0] * 12)]
    got = top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 7).collect()
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int)
    expected = set()
    for i in range(0, len(rows), 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != i][:7]
        expected |= {(i, k, j, scores[j]) for k, j in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_ties_below_zero_go_to_the_smaller_id(spark):
    rows = [(20, [3000.0, 0.0]), (9, [-3.0, 1.0]), (5, [-3.0, 2.0]), (7, [-4.0, 0.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 20", 1, scale=1000.0)
    assert [tuple(r) for r in got.collect()] == [(20, 1, 5, -9 * 10**9)]


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>one</p>", "a\r\n\r\nb\r\n\r\n", "", None, "<p>one</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\n", "ü\r"] * 2
    pages = spark.createDataFrame([(i, f"http://b{i % 3}.org/ä?q=\r\n{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"), "2024-01-01T00:00:00Z")
    got = read_archives(spark, str(tmp_path / "archives")).collect()
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    for row in got:
        data = (html[row.page_id] or "").encode()
        holder = first[data.decode()]
        assert row.payload_bytes == len(data) and row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if holder == row.page_id else ("revisit", holder))
    files = {}
    for row in got:  # the entry leads to the record
        text = files.setdefault(row.file, gzip.decompress((tmp_path / "archives" / row.file).read_bytes()))
        assert text[row.offset:].startswith(b"WARC/1.1") and f"<urn:page:{row.page_id}>".encode() in text[row.offset:].split(b"\r\n\r\n")[0]
    assert len(got) == len(html) and [(r.url_key, r.page_id) for r in got] == sorted((r.url_key, r.page_id) for r in got)


def test_archived_pages_may_end_in_line_breaks(spark, tmp_path):
    html = [start + "\r\n" * n + end for start in ("", "<p>", "\r\n\r\n<p>") for n in range(6) for end in ("", "\r", "\n")]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("page_id", "'http://a.org/' || page_id as url", "html")
    write_archives(pages, str(tmp_path / "archives"), "2024-01-01T00:00:00Z", least=1 << 20)
    got = {r.page_id: (r.record_type, r.payload_bytes, r.payload_digest) for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert got == {i: ("response", len(h), base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()) for i, h in enumerate(html)}


def test_loser_tree_merges():
    pick = random.Random(6)
    for runs in (0, 1, 2, 5, 8):
        parts = [sorted((pick.randrange(50), 0, 0) for _ in range(pick.randrange(9))) for _ in range(runs)]
        assert list(LoserTree(parts)) == sorted(x for part in parts for x in part)

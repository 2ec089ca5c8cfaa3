"""Text operators on small made-up rows, with odd ones among them."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.llm.decontamination import find_items
from meterline.llm.language_id import language_of, learn_languages
from meterline.llm.lattice_likelihood import score_texts
from meterline.llm.line_quality import fit_quality, quality_of
from meterline.llm.near_duplicates import links_by_edits, near_duplicates, shingle_set
from meterline.llm.piece_lattice import Vocabulary
from meterline.llm.segment_sampling import decoded, encode_samples

SCHEMA = "doc_id long, text string, lang string, bucket string, id long"
ODD = [None, "", " \n\t ", "42 !!", "word", "a▁b  c \n", "\U0001f600 ñandú", "x" * 30_000]
ENGLISH, GERMAN = "the cat and the dog were sleeping there when it rained".split(), "der Hund und die Katze schliefen während es draußen regnete".split()


def frame(spark, texts, langs=None):
    """Rows with two extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "b", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    return Vocabulary.read(spark)


def words(text):
    return (text or "").encode().lower().split()


def shingles(text, n):
    w = words(text)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_languages_and_spans(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(v, k=12)) for v in (ENGLISH, GERMAN) for _ in range(30)]
    model = learn_languages(frame(spark, texts, ["en"] * 30 + ["de"] * 30))
    mixed = " ".join(ENGLISH * 3 + GERMAN)
    found = [r.f for r in frame(spark, [mixed, "Die Katze schliefen draußen", *ODD]).select(language_of(F.col("text"), model).alias("f")).collect()]
    assert [(s.lang, s.words) for s in found[0].spans] == [("en", 33), ("de", len(GERMAN))] and found[0].lang == "en"
    assert found[1].lang == "de"
    assert [f.lang for f in found[2:6]] == ["und"] * 4 and all(0 <= f.score <= 1 for f in found)
    marks = ["\u2764\ufe0f", "1\ufe0f\u20e3 2\ufe0f\u20e3", "\u0301", "\u2764\ufe0f die Katze schlie\u0301fen 1\u20e3"]
    found = [r.f for r in frame(spark, marks).select(language_of(F.col("text"), model).alias("f")).collect()]
    assert [(f.lang, f.score, [s.words for s in f.spans]) for f in found] == [("und", 0, [])] * 3 + [("de", 1, [3])]
    nothing = learn_languages(frame(spark, []))
    assert frame(spark, texts[:2]).select(language_of(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_quality_of_lines(spark):
    pick = random.Random(2)
    good = ["\n".join(" ".join(pick.choices(ENGLISH, k=9)) + "." for _ in range(4)) for _ in range(40)]
    bad = ["\n".join(" ".join(w + "###" for w in pick.choices(ENGLISH, k=9)) for _ in range(4)) for _ in range(40)]
    rows = frame(spark, good + bad).withColumn("quality", (F.col("doc_id") < 40).cast("int"))
    labels = rows.select("doc_id", "quality")
    model = fit_quality(rows.where("doc_id % 4 > 0"), labels)
    held_out = rows.where("doc_id % 4 = 0").select("quality", quality_of(F.col("text"), model).alias("score")).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in held_out)
    assert all(0 <= r.s <= 1 for r in frame(spark, ODD).select(quality_of(F.col("text"), model).alias("s")).collect())
    assert fit_quality(rows.limit(0), labels) is None and fit_quality(rows, labels.limit(0)) is None


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(3)
    base = [" ".join(f"w{pick.randrange(300)}" for _ in range(60)) for _ in range(8)]
    texts = [*base, *ODD, *ODD]
    for text in base[:4] * 6:  # near copies that form chains
        w = text.split()
        w[pick.randrange(60)] = "changed"
        texts += [" ".join(w), " ".join(w)]
    sets, leader = [shingles(t, 5) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    leader[i] = min(leader[i], leader[j])
    got = near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), k, k == i) for i, (s, k) in enumerate(zip(sets, leader))]
    assert near_duplicates(frame(spark, [])).count() == 0


def test_crowds_of_half_alike_texts_keep_every_link(spark):
    """Hundreds of copies that differ from their text by 5 to 15 words in 100, so that most pairs are just too different."""
    pick = random.Random(7)
    base = [f"w{pick.randrange(10**6)}" for _ in range(100)]
    texts = []
    for _ in range(300):
        copy = list(pick.choice(texts).split() if texts and pick.random() < 0.3 else base)
        for _ in range(pick.randrange(1, 6)):
            copy[pick.randrange(100)] = f"v{pick.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [shingles(t, 2) for t in texts]
    leader = list(range(len(texts)))
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and 100 * len(a & b) >= 90 * len(a | b)]
    for _ in texts:
        for i, j in near:
            leader[i] = leader[j] = min(leader[i], leader[j])
    got = near_duplicates(frame(spark, texts), 2, 90).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == leader and 20 < len(set(leader)) < 300


def test_edited_copies_are_not_compared_pair_by_pair(spark):
    """Copies that share no edits, too different from each other, and some that are copies of these. The text they come from is not there."""
    pick = random.Random(8)
    base = [f"w{pick.randrange(10**6)}" for _ in range(200)]

    def edited(text, n):
        copy = text.split()
        for at in pick.sample(range(200), n):
            copy[at] = f"v{pick.randrange(10**6)}"
        return " ".join(copy)

    texts = [edited(" ".join(base), 7) for _ in range(300)]
    texts += [edited(text, 1) for text in texts[:20]]
    sets = [shingle_set(text, 5) for text in texts]
    alike = lambda a, b: 100 * len(set(a) & set(b)) >= 80 * len(set(a) | set(b))
    expected = {(i, j) for i, a in enumerate(sets) for j in range(i + 1, len(sets)) if alike(a, sets[j])}
    members = spark.createDataFrame([(0, i, i) for i in range(len(sets))], "pivot long, id long, leader long")
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "id long, set_id binary")
    certain, pairs = ({(min(r), max(r)) for r in found.collect()} for found in links_by_edits(members, rows, 80))
    assert len(expected) >= 20 and certain <= expected <= certain | pairs
    assert len(pairs) < 5 * len(texts)  # of 51,040


def test_contained_items_match_sets(spark):
    pick = random.Random(4)
    text = lambda n: " ".join(f"v{pick.randrange(5000)}" for _ in range(n))
    items = [text(n) for n in (3, 12, 40, 40, 1, 4)]
    items += [items[1], None, "", "never said here"]
    docs = [text(900) + " " + i + " " + text(900) for i in items[:6]] + [text(300) + " " + " ".join(items[2].split()[:20]), items[0].upper(), items[4], *ODD]
    expected = set()
    for i, item in enumerate(items):
        size = min(len(words(item)), 5)
        held = shingles(item, 5)
        runs = lambda d: {tuple(words(d)[k:k + size]) for k in range(len(words(d)) - size + 1)}
        expected |= {(d, i) for d, doc in enumerate(docs) if size and len(held & runs(doc)) >= 0.8 * len(held)}
    named = frame(spark, items).withColumnRenamed("doc_id", "item_id")
    found = lambda **options: {(r.doc_id, r.item_id) for r in find_items(frame(spark, docs), named, **options).collect()}
    assert found() == expected and {(0, 0), (7, 0), (4, 4), (8, 4), (5, 5)} <= expected
    assert found(least_words=5) == {(d, i) for d, i in expected if i in (1, 2, 3, 6)}
    assert find_items(frame(spark, docs), named.limit(0)).count() == 0


def test_samples_differ_and_decode(spark, vocabulary):
    texts = ["the cat  sleeps.\nThere", *ODD]
    docs = frame(spark, texts)
    rows = encode_samples(docs, vocabulary, 3).withColumn("back", decoded(F.col("pieces"), vocabulary)).collect()
    assert all(r.back == texts[r.doc_id] for r in rows)
    assert [tuple(r)[1:] for r in rows if texts[r.doc_id] is None] == [(None,) * (len(rows[0]) - 1)]
    assert len({(r.doc_id, tuple(r.pieces or ())) for r in rows}) == len(rows)
    assert Counter(r.doc_id for r in rows)[0] == 3 and {r.doc_id for r in rows} == set(range(len(texts)))
    again = encode_samples(docs.repartition(3), vocabulary, 3).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces or ())) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces or ())) for r in rows}


def test_text_scores(spark, vocabulary):
    texts = ["the cat the dog", "the bird", "a Cat", *ODD]
    docs = frame(spark, texts, ["en"] * len(texts))
    got = {r.doc_id: r for r in score_texts(docs, "doc_id <> 2", vocabulary).collect()}
    count = Counter(w for i, t in enumerate(texts) if i != 2 for w in [*words(t), None])
    total = sum(count.values())
    for i, text in enumerate(texts):
        tokens = [*words(text), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(tokens) and got[i].train_tokens == total
        assert got[i].n_known == sum(count[w] > 0 for w in tokens) and got[i].score < 0

"""Exact copies and token alignment on small made-up texts, with odd ones among them."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from meterline.llm.exact_copies import label_copies, remove_copies
from meterline.llm.token_alignment import Vocabularies, align, byte_alphabet, rate_links

SCHEMA = "doc_id long, text string, digest string, first long"
TEXTS = ["a b", "ab", " a\tb\n", None, "", "  ", "ab c", "x" * 40_000, "é è", "éè", *["often the same"] * 30, "of ten the same "]


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_longest_of_equal_texts_stays(spark, monkeypatch, frequent):
    monkeypatch.setattr("meterline.llm.exact_copies.FREQUENT", frequent)  # 1: most groups take the ordinary way
    plain = ["".join((t or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))) for t in TEXTS]
    expected = {}
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        expected[i] = (keep, len(group), keep == i, hashlib.sha256(text.encode()).hexdigest())
    docs = frame(spark, TEXTS).repartition(5)
    assert {r[0]: tuple(r)[1:] for r in label_copies(docs).collect()} == expected
    kept = remove_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == {i: TEXTS[i] for i, e in expected.items() if e[2]}


def test_repeated_and_unnamed_rows_keep_one(spark):
    docs = frame(spark, ["same"] * 5 + ["other"], [None, 3, 3, None, 4, None])
    got = label_copies(docs).where("kept").collect()
    assert sorted((r.keep_id, r.group_size) for r in got if r.keep_id) == [(3, 5)] and len(got) == 2
    assert remove_copies(docs).count() == 2 and label_copies(docs.limit(0)).count() == remove_copies(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def ranges(written):
    ends = [sum(map(len, written[:i + 1])) for i in range(len(written))]
    return list(zip([0, *ends], ends))


def links_of(text, a, b):
    """Groups in print, and every overlapping pair of ids, found token by token."""
    alphabet = byte_alphabet()
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in b_ids)]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, "", []
    a_at, b_at = ranges(a_bytes), ranges(b_bytes)
    groups, low = [], 0
    for high in sorted({end for _, end in a_at} & {end for _, end in b_at}):
        inside = lambda ids, at: ",".join(str(i) for i, (start, end) in zip(ids, at) if low <= start and end <= high)
        groups.append(f"{inside(a_ids, a_at)}|{inside(b_ids, b_at)}")
        low = high
    pairs = [(i, j) for i, (s, e) in zip(a_ids, a_at) for j, (t, f) in zip(b_ids, b_at) if s < f and t < e]
    return len(a_ids), len(b_ids), ";".join(groups), pairs


@pytest.mark.parametrize("common", [5, 250_000])
def test_links_match_every_overlap(spark, tokenizers, monkeypatch, common):
    monkeypatch.setattr("meterline.llm.token_alignment.COMMON", common)  # 5: most pairs are joined by a shuffle
    monkeypatch.setattr("meterline.llm.token_alignment.TOGETHER", 50)
    texts = ["The unbelievable tokenizers differ.", "the the the", None, "", " ", "a▁b", "<|endoftext|> </s>", "日本語 ñandú \U0001f600\n\n  x", "the end", "z" * 3000]
    expected = [links_of(t or "", *tokenizers) for t in texts]
    total = Counter(pair for *_, pairs in expected for pair in pairs)
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    rows = align(frame(spark, texts)).select("doc_id", "digest", "aligned.*")
    got = {r.doc_id: r for r in rate_links(rows).collect()}
    for i, (n_a, n_b, groups, pairs) in enumerate(expected):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.digest) == (n_a, n_b, len(groups.split(";")) if groups else 0, groups, "clash")
        assert (r.n_links, r.n_best, r.count_sum) == (len(pairs), sum(total[p] == most[p[1]] for p in pairs), sum(total[p] for p in pairs))
    assert rate_links(align(frame(spark, [])).select("doc_id", "aligned.*")).count() == 0
    assert rate_links(align(frame(spark, [None, "same", "same"], [None, 2, 2])).select("doc_id", "aligned.*")).count() == 3


def test_words_are_encoded_once_and_like_whole_texts(tokenizers, monkeypatch):
    monkeypatch.setattr("meterline.llm.token_alignment.REMEMBERED", 40)  # words are forgotten on the way
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both, (a, b) = Vocabularies(*files), tokenizers
    texts = ["it's the  end", "the end \n of", " the", "the ", "a\u00a0 b", "the \u0308x", "\ufb01 x", "x   y\t z", "the end of it's", "日本 語 12 345"]
    for text in texts:
        (a_ids,), (b_ids,) = both.encode([text])
        whole = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        restored = b.decode(whole[1]) == text
        assert (list(memoryview(a_ids).cast("i")), list(memoryview(b_ids).cast("i"))) == (whole if restored else ([], [])), text

    seen = []
    monkeypatch.setattr("meterline.llm.token_alignment.REMEMBERED", 10_000)
    learn = both.learn
    monkeypatch.setattr(both, "learn", lambda words: (seen.extend(words), learn(words)))
    for _ in range(2):
        both.encode(["often one word and often another"] * 3)
    assert sorted(seen) == ["and", "another", "often", "one", "word"]

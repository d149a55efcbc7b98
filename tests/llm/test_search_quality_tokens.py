"""Token alignment, ranked search and quality rules against brute force and held-out labels, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from market_pulse.llm import lexical_search, quality, token_alignment

SCHEMA = "doc_id bigint, text string, rank string, n_a string, score string"


def words(seed: int, n: int, letters: str = "abcdeéß") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, white space only, odd characters, very long runs, repeated."""
    odd = [None, "", " ", " \n\t", "▁x", "<|endoftext|> <s> \x00\x1c ﬁ 日本語 🎉\r\n\t  end", "a" * 5000, " " * 3000, "x" + " " * 2500 + "y  ",
           "It's 42 o'clock", "ab-CD ab", "ab-CD ab"]
    return dict(enumerate(odd)) | {i: " ".join(words(i, 40 * (i - 19))) for i in range(20, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return (token_alignment.byte_level_vocabulary(f"{folder}/byte_bpe_50k.json"),
            token_alignment.piece_vocabulary(f"{folder}/piece_bpe_32k.model"))


@pytest.mark.parametrize("most_common", [1 << 20, 20])
def test_token_alignment(docs, texts, vocabularies, most_common):
    a, b = vocabularies
    folder = os.environ["TOKENIZER_DIR"]
    encode_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encode_a.encode_special_tokens = True
    encode_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    links, groups, sizes = {}, {}, {}
    for i, t in texts.items():
        whole = f" {t}".encode()
        x = encode_a.encode(f" {t}", add_special_tokens=False).ids if t else []
        y = encode_b.encode(t) if t else []
        if any(b"".join(v.tokens[k] for k in ids) != whole for v, ids in ((a, x), (b, y))):
            x = y = []
        ends = [dict(zip(np.cumsum([len(v.tokens[k]) for k in ids]).tolist(), ids)) for v, ids in ((a, x), (b, y))]
        shared = sorted(ends[0].keys() & ends[1].keys())
        links[i] = [(ends[0][e], ends[1][e]) for e in shared]
        sides = [[",".join(str(k) for at, k in own.items() if start < at <= end) for start, end in zip([0, *shared], shared)] for own in ends]
        groups[i], sizes[i] = ";".join(map("|".join, zip(*sides))), (len(x), len(y), len(shared))
    counts = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    found = token_alignment.align_tokens(docs, a, b, most_common=most_common).collect()
    assert len(found) == len(texts) and found[0]["rank"] == "x"
    for r in found:
        own = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == sizes[r.doc_id] and r.groups == groups[r.doc_id] and r.n_links == len(own)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own))
    assert token_alignment.align_tokens(docs.limit(0), a, b).count() == 0


def test_search(spark, docs, texts, monkeypatch):
    # Made-up queries: null, empty, repeated, without an id, two texts under one id, and terms that no document holds.
    asked = [(1, None), (2, ""), (3, "ab CD"), (3, "ab CD"), (4, texts[25]), (5, texts[30] + " ab"), (6, "zzzz"), (None, "AB"), (7, "ab"), (7, "o")]
    queries = spark.createDataFrame(asked, "item_id int, text string")

    def terms(t):
        t = "".join(c.lower() if c.isascii() else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t)

    held = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n_docs, n_words = len(held), sum(c.total() for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    expected = []
    for item, t in set(asked):
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(terms(t)) if w in c)
            scores += [(-score, i)] if score else []
        expected += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:4], 1)]
    without_id = spark.createDataFrame([(None, "ab CD", None, None, None)], SCHEMA)
    for block in (1000, 2):
        monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
        found = [tuple(r) for r in lexical_search.search(docs.union(without_id), queries, k=4).collect()]
        assert Counter(found) == Counter(expected)
    assert lexical_search.search(docs.limit(0), queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def test_shared_sums_are_added_up_once():
    draw = random.Random(4)
    common = [draw.sample(range(60), 12) for _ in range(5)]
    queries = [sorted({*common[i % 5], *common[(i + 1) % 5], 60 + i}) for i in range(30)]
    sums = lexical_search.share_sums(queries, 90)
    impact = np.arange(90 * 3).reshape(90, 3) ** 2
    assert (sums.scores(impact) == np.array([impact[q].sum(0) for q in queries])).all()
    additions = sum(len(a) for a, _ in sums.levels) + len(sums.parts) - len(queries)
    assert additions < sum(map(len, queries)) / 4


def test_quality_rules(spark):
    # Made-up documents: good ones are plain words; poor ones shout, repeat a word or are full of symbols.
    def text(i):
        own = words(i, 30 + i % 50)
        return " ".join(own if i % 3 else [w.upper() * 3 for w in own] if i % 2 else [w + "%%%" for w in own] if i % 4 else own[:2] * 30)

    rows = [(i, text(i), None, None, "old") for i in range(600)] + [(None, "abc", None, None, None), (900, None, None, None, None), (901, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(900, None), (None, 1), (5000, 0)], "doc_id bigint, quality int")
    seen = labels.filter(~quality.held_out(F.col("doc_id")))
    model = quality.fit(docs, seen)
    assert 0 < len(model.weights) < 40
    scored = quality.score(docs, model)
    assert scored.columns == ["doc_id", "text", "rank", "n_a", "score", "predicted"] and scored.count() == len(rows)
    assert scored.filter("score IS NULL OR score < 0 OR score > 1 OR predicted != int(score >= 0.7)").count() == 0
    checked = scored.join(labels, "doc_id").filter(quality.held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    assert checked.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    for kept, expected in (("quality = 1", (0.9, 1)), ("quality = 0", (0, 0.1)), ("quality > 1", (0.5, 0.5))):
        only = quality.score(docs, quality.fit(docs, labels.filter(kept))).agg(F.min("score"), F.max("score")).first()
        assert expected[0] <= only[0] == only[1] <= expected[1]
    assert quality.score(docs.limit(0), model).count() == 0

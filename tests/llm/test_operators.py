"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from market_pulse.llm import (credentials, fingerprints, line_dedup, mixing, near_duplicates, nearest, packing,
                              passages, substring_dedup, toxicity)
from market_pulse.llm.common import bit_filter, hits, n_words, seen_twice, stored, stored_meanwhile
from market_pulse.llm.hashing import Powers, shingles

SCHEMA = "doc_id bigint, text string, source string, size string, row string, spans string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, short, very long, equal, nearly equal, and with shared lines and passages."""
    base, quoted = words(1, 120), " ".join(words(2, 70))
    edited = base[:60] + ["Changed"] + base[61:]
    line = "  This line of well over forty characters is shared  "
    found = {1: None, 2: "", 3: "   \n ", 4: "one two", 5: "ONE two", 6: " ".join(base), 7: " ".join(base).encode().upper().decode(),
             8: " ".join(edited), 9: " ".join(words(3, 40) + [quoted] + words(4, 30)),
             10: " ".join(words(5, 25) + [quoted] + words(6, 50)), 11: " ".join(words(7, 9000)), 12: "ab" * 900}
    for i in range(20, 26):
        found[i] = "\n".join([" ".join(words(i, 12)), line if i % 2 else line.upper().strip(), "short", line])
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i > 3 else None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines(docs, texts, nothing):
    def key(line):
        line = line.encode().strip(b" \t\n\v\f\r").lower().decode()
        return line if len(line) >= 40 else None

    holders = {}
    for i, t in texts.items():
        for k in {key(x) for x in (t or "").split("\n")} - {None}:
            holders.setdefault(k, set()).add(i)
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        left = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped, r.row) == ("\n".join(left), len(lines), len(lines) - len(left), "y")
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_near_duplicates(docs, texts, nothing):
    def shingles(t):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name[a] = min(name[a], name[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), name[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_link_finds_every_component():
    import numpy as np
    draw = np.random.default_rng(5)
    original = draw.integers(0, 2 ** 63, 60).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(60) < rate, draw.integers(0, 2 ** 63, 60).astype(np.uint64), original))
            for rate in draw.choice([0.02, 0.08, 0.15, 0.3], 150)]
    near = {(a, b) for a, b in itertools.combinations(range(150), 2)
            if 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))}

    def names(pairs):
        name = list(range(150))
        for _ in range(150):
            before = name.copy()
            for a, b in pairs:
                name[a] = name[b] = min(name[a], name[b])
            if name == before:
                return name

    assert names(near_duplicates.link(sets)) == names(near)
    signed = [set(np.concatenate(near_duplicates.signatures(s)).tolist()) for s in sets]
    assert all(signed[a] & signed[b] for a, b in near)


def test_sets_that_share_too_few_signatures_are_no_candidates(spark):
    import numpy as np
    draw = np.random.default_rng(7)

    def some(n):
        return draw.integers(0, 2 ** 63, n).astype(np.uint64)

    # Sets of 100 to 124 hashes: each tenth original has a similar set, and all share one part's content.
    common = np.arange(3, dtype=np.uint64) + np.uint64(1 << 40)
    originals = [np.unique(np.r_[common, some(97 + i % 25)]) for i in range(60)]
    similar = {i: np.unique(np.r_[originals[i][:-5], some(8)]) for i in range(0, 60, 10)}
    sets = originals + list(similar.values())
    keys = [near_duplicates.set_key(s) for s in sets]
    signed, nodes = [], []
    for key, members in zip(keys, sets):
        for node, own, needed in zip((key, key ^ near_duplicates.BELOW), near_duplicates.signatures(members),
                                     near_duplicates.least_shared(members, 80)):
            signed += [(x, node) for x in own.view(np.int64).tolist()]
            nodes.append((node, key, len(members), needed))
    links = near_duplicates.candidate_links(spark.createDataFrame(signed, "signature bigint, key bigint"))
    found = near_duplicates.candidate_groups(links, spark.createDataFrame(nodes, "node bigint, key bigint, size bigint, needed bigint"))
    left = {r.key for r in found.collect()}
    assert {keys[i] for i in similar} | set(keys[60:]) <= left
    assert len(left) < 30


def test_repeated_substrings(docs, texts, nothing):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for t in data.values():
        for s in range(len(t) - 399):
            seen[t[s:s + 400]] = seen.get(t[s:s + 400], 0) + 1
    for r in substring_dedup.remove_repeats(docs).collect():
        t = data[r.doc_id]
        gone = {s + k for s in range(len(t) - 399) if seen[t[s:s + 400]] > 1 for k in range(400)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(t) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), len(gone), sum(i - 1 not in gone for i in gone))
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_shared_passages(docs, nothing):
    found = {}
    for r in passages.shared_passages(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.removed))
    found = {i: [removed for _, removed in sorted(spans)] for i, spans in found.items()}
    # Texts 4 and 5 are equal short lines; from 20 on, two lines are shared, one of them twice in each text.
    assert found == {4: [False], 5: [True], 6: [False], 7: [True], 8: [True], 9: [False], 10: [True],
                     20: [False, False, True], **{i: [True] * 3 for i in range(21, 26)}}
    assert passages.shared_passages(nothing).count() == 0


def test_a_changed_sentence_does_not_keep_the_rest_of_a_copy(spark):
    # Made-up texts: the second copies the first but for one sentence, the third copies the second.
    original, changed = words(30, 600), words(31, 12)
    copy = " ".join(original[:300] + changed + original[312:])
    rows = [(1, " ".join(original)), (2, copy), (3, copy)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    gone = {i: sum(r.end - r.start for r in found if r.doc_id == i and r.removed) for i in (1, 2, 3)}
    size = len(copy.encode())
    assert gone[1] == 0 and 0.8 * size < gone[2] < size and gone[3] > 0.9 * size
    sentence = copy.encode().index(" ".join(changed).encode())
    assert any(r.start <= sentence < r.end for r in found if r.doc_id == 2 and not r.removed)
    spans = sorted((r.doc_id, r.start, r.end) for r in found)
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_edited_lines_are_found(spark):
    # Made-up lines of 3 to 120 words, each also with one word changed, in texts that share nothing else.
    lines, edited = [words(100 + i, n) for i, n in enumerate([3, 12, 29, 40, *range(50, 121, 2)])], []
    for line in lines:
        edited.append([*line[:len(line) // 2], "Changed", *line[len(line) // 2 + 1:]])
    lines.append(lines[0])
    edited.append(lines[0])
    rows = [(i + 1000 * k, "\n".join([" ".join(words(500 + i + 1000 * k, 9)), " ".join(line)]))
            for k, part in enumerate((lines, edited)) for i, line in enumerate(part)]

    def shingles(line):
        line = [w.encode().lower() for w in line]
        return {tuple(line[j:j + 5]) for j in range(max(1, len(line) - 4))}

    near = {1000 + i for i, (a, b) in enumerate(zip(map(shingles, lines), map(shingles, edited)))
            if 5 * len(a & b) >= 4 * len(a | b)}
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    whole = {r.doc_id for r in found if r.removed and r.end == len(dict(rows)[r.doc_id].encode())
             and r.start <= dict(rows)[r.doc_id].encode().index(b"\n") + 1}
    assert len(near) > 30 and near <= whole


def test_quoted_passages_are_found_from_end_to_end(spark):
    # Made-up texts: pairs quote the same passage between other words.
    rows, expected = [], {}
    for i in range(12):
        quoted = words(700 + i, 50 + 3 * i)
        for k in range(2):
            before, after = " ".join(words(800 + 2 * i + k, 60)), " ".join(words(900 + 2 * i + k, 60))
            text = " ".join(quoted)
            rows.append((2 * i + k, f"{before} {text} {after}"))
            start = len(before.encode()) + 1
            expected[2 * i + k] = (start, start + len(text.encode()), k == 1)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.removed) for r in found) == sorted((i, gone) for i, (_, _, gone) in expected.items())
    for r in found:
        start, end, _ = expected[r.doc_id]
        text = dict(rows)[r.doc_id].encode()
        assert r.start <= start and end <= r.end  # nothing of the passage is left out, and two words more at most
        assert len(text[r.start:start].split()) <= 2 and len(text[end:r.end].split()) <= 2


def test_mixing(docs, nothing):
    rows = mixing.mix(docs, n_words(F.col("text"))).collect()
    assert len(rows) == docs.count()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size and r.row == "y"
    again = mixing.mix(docs.repartition(7), n_words(F.col("text"))).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    assert mixing.mix(nothing, n_words(F.col("text"))).count() == 0


def test_mixing_comes_near_the_targets(spark):
    rows = spark.range(6000).select("id", F.pmod("id", F.lit(4)).cast("string").alias("source"),
                                    (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).alias("n"))
    mixed = mixing.mix(rows, F.col("n"), id="id").groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    assert all(r.taken == pytest.approx(r.target, rel=0.01) for r in mixed.collect())


def test_packing(docs, nothing):
    rows = packing.pack(docs, n_words(F.col("text")), most_length=1000, buckets=4, budget=3000).collect()
    assert sum(r.length for r in rows) == sum(r.n for r in docs.select(n_words(F.col("text")).alias("n")).collect())
    filled = [r for r in rows if r.length]
    assert len({(r.padded_length, r.batch, r.slot) for r in filled}) == len(filled)
    assert all(r.length <= r.padded_length and (r.slot + 1) * r.padded_length <= 3000 for r in filled)
    assert packing.pack(nothing, n_words(F.col("text"))).count() == 0


def test_packed_pieces_have_their_text(spark, docs, texts):
    found = {}
    for r in corpus_pipeline.pack(spark, docs, "").collect():
        assert len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == r.length
        found.setdefault(r.doc_id, []).append((r.piece, r.text))
    assert len(found[11]) == 3
    joined = {i: "".join(t or "" for _, t in sorted(pieces)) for i, pieces in found.items()}
    assert {i: t.rstrip() for i, t in joined.items()} == {i: (t or "").rstrip() for i, t in texts.items()}


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: repeated ones, copies without an id, and two different texts with the same id.
    a, b, c = (" ".join(words(i, 50)) for i in (40, 41, 42))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (2, c), (None, a), (3, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [(1, a), (None, b), (2, c), (3, None), (4, "")]))


def test_best_bucket_lengths():
    draw = random.Random(3)
    for _ in range(20):
        counts = {draw.randint(1, 40): draw.randint(1, 9) for _ in range(8)}

        def padded(ends):
            return sum(n * min(e for e in ends if e >= x) for x, n in counts.items())

        best = min(padded((*c, max(counts))) for k in range(3) for c in itertools.combinations(counts, k))
        assert padded(packing.best_lengths(counts, 3)) == best


def test_fingerprints(docs, texts):
    one = fingerprints.with_sketch(docs.select("doc_id", "text"), F.col("text"), "sketch")
    pairs = one.alias("left").join(one.alias("right"), F.col("left.doc_id") <= F.col("right.doc_id")).select(
        F.col("left.doc_id").alias("a"), F.col("right.doc_id").alias("b"),
        fingerprints.resemblance(F.col("left.sketch"), F.col("right.sketch")).alias("near"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert all(near[i, i] == 1 for i in texts) and near[4, 5] == 1 and near[6, 7] == 1 and near[1, 2] == 1
    assert near[6, 8] == pytest.approx(111 / 121) and near[6, 11] == 0
    following = fingerprints.with_next(one, "doc_id", {"next": "text"}).collect()
    ids = sorted(texts)
    assert {r.doc_id: r.next for r in following} == {i: texts[j] for i, j in zip(ids, ids[1:] + ids[:1])}


def test_nearest_vectors(spark):
    draw = random.Random(9)
    vectors = [[draw.randint(-3, 3) / 2 for _ in range(4)] for _ in range(300)]  # many ties
    rows = list(enumerate(vectors)) + [(900, None), (950, [1.0, None]), (1000, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    found = sorted(tuple(r) for r in nearest.top_k(table, F.col("vec_id") % 50 == 0, pivots=9).collect())
    expected = []
    for q in range(0, 300, 50):
        ranked = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], v)), i)
                        for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    assert found == expected
    assert nearest.top_k(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_is_learned_from_document_labels(spark):
    # Made-up texts: a document is toxic when one of its sentences holds a marked word.
    rows = []
    for i in range(900):
        sentences = [" ".join(words(i * 7 + k, 8)) for k in range(4)]
        if i % 3 == 0:
            sentences[i % 4] += " zzbad" + "xyz"[i % 7 % 3]
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    model = toxicity.fit(table, table.filter("doc_id < 600"))
    scored = toxicity.score(table.union(spark.createDataFrame([(-1, None, 0)], table.schema)), model).collect()
    held = [r for r in scored if r.doc_id >= 600]
    assert sum(r.predicted == r.toxic for r in held) >= 0.98 * len(held)
    assert all("zzbad" in r.text[s.start:s.end] for r in held if r.toxic for s in r.offending)
    assert [r.predicted for r in scored if r.doc_id == -1] == [0]


def test_credentials(spark):
    # Made-up credentials, none of them real.
    shared, own = "Xk29" * 6, "q8Zr41Lm" * 3
    rows = [(1, f'é token = "{"0f" * 20}" and AKIA{"Q7" * 8}', "a"), (2, f"see {shared} here", "a"), (3, f"see {shared}", "b"),
            (4, f"mine {own}", "b"), (5, None, None), (6, "password: abc", "a")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                                     most_owners=1)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans == {1: [("assign", 2, 51), ("hex", 11, 51), ("access", 57, 77)], 2: [], 3: [],
                     4: [("owned", 5, 29)], 5: [], 6: []}


def test_a_credential_copied_inside_one_source_is_no_live_one(spark):
    # Made-up credentials, none of them real.
    example, own = "Zt57" * 6, "r3Kd92Wp" * 3
    rows = [(i, f"see {example} and AKIA{'X4' * 8}", "a") for i in range(40)] + [(i, f"mine {own}", "a") for i in (50, 51)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    spans = {r.doc_id: [(s.kind, s.live) for s in r.spans] for r in found.collect()}
    assert spans == {i: [("access", False)] if i < 40 else [("owned", True)] for i, _, _ in rows}


def test_hashes_name_the_kept_text(docs):
    kept = line_dedup.drop_repeated_lines(docs).select("text", F.sha2("text", 256).alias("hash")).collect()
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.hash for r in kept)


def test_finished_steps_leave_no_shuffles_on_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    keys = stored(spark.range(1000).select(F.xxhash64("id").alias("key")).repartition("key"), "keys")
    bit_filter(keys, "key")
    seen_twice(keys, "key")
    until = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before


def test_filters_are_as_large_as_their_keys_need(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"))
    own = np.array([r.key for r in keys.collect()])
    others = np.array([r.key for r in spark.range(10_000, 40_000).select(F.xxhash64("id").alias("key")).collect()])
    for found in (bit_filter(keys, "key"), seen_twice(keys.union(keys), "key")):
        assert found.nbytes <= 1 << 16
        assert hits(found, own).all()
        assert hits(found, others).mean() < 0.03


def test_short_texts_need_few_powers():
    powers = Powers()
    text = b"a few words and no more"
    expected = shingles(text, powers)
    assert powers.up.nbytes + powers.down.nbytes <= 1 << 20
    powers.reach(300_000)
    assert (shingles(text, powers) == expected).all()


def test_a_table_stored_meanwhile_is_deleted_afterwards(spark):
    with stored_meanwhile(spark.range(10), "rows") as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 10 and os.path.isdir(folder)
    assert not os.path.exists(folder)

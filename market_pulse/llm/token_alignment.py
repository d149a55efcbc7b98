"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  Where a token of each ends, a group of
tokens ends; most groups are one token against the same bytes as one token of
the other vocabulary.  Which token that is follows from the vocabularies
alone, so such groups are only counted in a vector as long as the vocabulary.
All other pairs of tokens that end together are counted by a shuffle.

Vocabulary files are read once on the driver and travel with the job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import in_slices, spare_name, stored

#: How byte-level BPE cuts a text before merging.
BYTE_LEVEL_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
SPACES = re.compile(r"\s{1000,}+")
#: Irregular pairs whose counts every task holds (16 bytes each).  Rarer pairs get their counts by a join.
COMMON_PAIRS = 1 << 20


@dataclass
class Vocabulary:
    """``tokens`` has each id's bytes (None for special tokens); ``encoder`` builds a function texts -> ids inside a task."""

    tokens: list[bytes | None]
    encoder: Callable[[], Callable[[list[str]], list[list[int]]]]


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from its ``tokenizer.json``; a space goes before every text."""
    with open(path, encoding="utf-8") as f:
        stated = json.load(f)
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["id"] for t in stated["added_tokens"]}
    vocabulary = stated["model"]["vocab"]
    tokens: list[bytes | None] = [None] * (1 + max([*vocabulary.values(), *special]))
    for text, i in vocabulary.items():
        if i not in special:
            tokens[i] = bytes(byte[c] for c in text)
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in stated["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids must ascend in the order of merging")

    def encoder() -> Callable[[list[str]], list[list[int]]]:
        ranks = {t: i for i, t in enumerate(tokens) if t is not None}
        bpe = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        def encode(text: str) -> list[int]:
            # The last character of white space belongs to what follows.  Cutting there spares the
            # library very long runs, which it can't match.
            cuts = [m.end() - 1 for m in SPACES.finditer(text) if m.end() < len(text)]
            return [i for a, b in zip([0, *cuts], [*cuts, len(text)]) for i in bpe.encode_ordinary(text[a:b])]

        return lambda texts: [encode(" " + t) for t in texts]

    return Vocabulary(tokens, encoder)


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece vocabulary, which puts a space before every text by itself."""
    with open(path, "rb") as f:
        model = f.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens: list[bytes | None] = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens.append(None if pieces.is_control(i) or pieces.is_unknown(i) else bytes([int(piece[3:5], 16)]) if pieces.is_byte(i)
                      else piece.replace("▁", " ").encode())

    def encoder() -> Callable[[list[str]], list[list[int]]]:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: own.encode(texts, num_threads=1)

    return Vocabulary(tokens, encoder)


def same_bytes(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """For each id of ``a`` the id of ``b`` with the same bytes, -1 where there is none."""
    by_bytes = {t: i for i, t in reversed(list(enumerate(b.tokens))) if t}
    return np.array([by_bytes.get(t, -1) for t in a.tokens])


def align(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the last tokens of each group in ``a`` and in ``b``, two tokenizations of the same bytes."""
    a_end, b_end = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    place = np.searchsorted(b_end, a_end)
    last = np.flatnonzero(b_end[place] == a_end) if len(b) else np.zeros(0, int)
    return last, place[last]


def by_size(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def links_of_texts(docs: DataFrame, text: str, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Each row's token counts and groups, and its links, in place of the text.

    ``same`` lists the ids of ``a`` in groups of one token against the same
    bytes as one token, ``pairs`` the other links as a * size of the vocabulary of b + b.
    """
    kept = [c for c in docs.columns if c != text]
    at = docs.columns.index(text)
    counterpart = same_bytes(a, b)
    n_a, n_b = len(a.tokens), len(b.tokens)
    schema = T.StructType([*docs.select(*kept).schema.fields,
                           *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                           T.StructField("groups", T.StringType()), T.StructField("same", T.ArrayType(T.IntegerType())),
                           T.StructField("pairs", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = a.encoder(), b.encoder()
        a_bytes, b_bytes = ([t or b"" for t in v.tokens] for v in (a, b))
        a_sizes, b_sizes = (np.array([len(t) for t in v]) for v in (a_bytes, b_bytes))
        # Each token as it is written in a list of groups: inside a group, and as the last of its side.
        written = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]
        for batch in by_size(batches, at):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            tokens = []
            for t, x, y in zip(texts, encode_a(texts), encode_b(texts)):
                whole = b" " + t.encode()
                exact = t and b"".join(map(a_bytes.__getitem__, x)) == whole == b"".join(map(b_bytes.__getitem__, y))
                tokens.append((x, y) if exact else ([], []))
            # All texts are aligned at once: each text's end is the end of a token on both sides.
            x, y = (np.array([i for pair in tokens for i in pair[side]], int) for side in (0, 1))
            x_stop, y_stop = (np.cumsum([0, *(len(pair[side]) for pair in tokens)]) for side in (0, 1))
            x_last, y_last = align(x, y, a_sizes, b_sizes)
            from_a, from_b = x[x_last], y[y_last]
            x_first, y_first = (np.r_[0, last + 1][:-1] for last in (x_last, y_last))
            regular = (x_last == x_first) & (y_last == y_first) & (counterpart[from_a] == from_b)

            # A group is written as its tokens of a, then those of b.
            as_a, as_b = x.copy(), y + 2 * n_a
            as_a[x_last] += n_a
            as_b[y_last] += n_b
            order = np.empty(len(x) + len(y), int)
            order[np.arange(len(x)) + np.repeat(y_first, x_last - x_first + 1)] = as_a
            order[np.arange(len(y)) + np.repeat(x_last + 1, y_last - y_first + 1)] = as_b
            parts = list(map(written.__getitem__, order.tolist()))
            stop = x_stop + y_stop
            groups = ["".join(parts[i:j])[:-1] for i, j in zip(stop, stop[1:])]
            group_stop = np.searchsorted(x_last, x_stop)

            def lists(values: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
                offsets = np.r_[0, np.cumsum(chosen)][group_stop].astype(np.int32)
                return pa.ListArray.from_arrays(offsets, pa.array(values[chosen], kind))

            sizes = [np.diff(x_stop), np.diff(y_stop), np.diff(group_stop), np.diff(group_stop)]
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != at), *(pa.array(n, pa.int64()) for n in sizes),
                 pa.array(groups, pa.string()), lists(from_a, regular, pa.int32()),
                 lists(from_a * n_b + from_b, ~regular, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def count_same(links: DataFrame, size: int) -> np.ndarray:
    """How often each id of the first vocabulary stands alone against its own bytes."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(found), "n": pa.array(total[found])})

    out = np.zeros(size, np.int64)
    for i, n in links.select("same").mapInArrow(tally, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        out[i] = n
    return out


def common_pairs(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(pairs in ascending order, their counts, least count): the commonest pairs, at most ``most``."""
    level = F.floor(F.log2("n")).cast("int")
    least, total = 0, 0
    for power, pairs in sorted(counts.groupBy(level).count().collect(), reverse=True):
        total += pairs
        if total > most:
            least = 2 ** (power + 1)
            break
    found = counts.filter(F.col("n") >= least).select("pair", "n").toArrow()
    pair, n = (found.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(pair)
    return pair[order], n[order], least


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary, text: str = "text",
                 groups: Callable[[Column], Column] = lambda written: written, most_common: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies correspond in each text, and how usual that is in all texts.

    Returns ``docs`` without ``text`` and with

    - ``n_a``, ``n_b``: tokens of each vocabulary;
    - ``n_groups``: the shortest stretches that start and end with a token on both sides;
    - ``groups``: these as ids, written ``a1,a2|b1;a3|b2,b3``.  They take several times the room of the text, so a
      caller who needs only something made of them gives the expression as ``groups``;
    - ``n_links``: pairs of tokens whose bytes end together, so one for each group;
    - ``count_sum``: over the links, how many links in all texts join the same two ids;
    - ``n_best``: links for whose id of ``b`` no other id of ``a`` has a higher such count.

    Special tokens inside a text are ordinary text.  Null and empty texts, and texts that one side can't
    represent exactly, have no tokens.  Every row is kept, repeated ones too.  Input columns with these names
    are replaced.
    """
    spark = docs.sparkSession
    made = ("n_a", "n_b", "n_groups", "n_links", "groups", "same", "pairs", "n_best", "count_sum")
    kept = [c for c in docs.columns if c == text or c.lower() not in made]
    row = spare_name(docs, "row")
    links = links_of_texts(docs.select(*kept), text, a, b)
    links = stored(links.withColumn("groups", groups(F.col("groups"))).withColumn(row, F.monotonically_increasing_id()), "links")

    n_b, counterpart = len(b.tokens), same_bytes(a, b)
    same = count_same(links, len(a.tokens))
    counts = stored(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("n")), "pairs")
    best = np.zeros(n_b, np.int64)
    for i, n in counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n")).collect():
        best[i] = n
    np.maximum.at(best, counterpart[counterpart >= 0], same[counterpart >= 0])
    pair, n_pair, least = common_pairs(counts, most_common)
    held = spark.sparkContext.broadcast((same, same == best[counterpart], pair, n_pair, n_pair == best[pair % n_b]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, same_best, pair, n_pair, pair_best = held.value
        for batch in in_slices(batches):
            rows = np.arange(batch.num_rows)
            own, own_row = batch.column(1).flatten().to_numpy(), np.repeat(rows, np.diff(batch.column(1).offsets.to_numpy()))
            other, other_row = batch.column(2).flatten().to_numpy(), np.repeat(rows, np.diff(batch.column(2).offsets.to_numpy()))
            place = np.minimum(np.searchsorted(pair, other), len(pair) - 1) if len(pair) else np.zeros(len(other), int)
            known = pair[place] == other if len(pair) else np.zeros(len(other), bool)
            totals, bests = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            np.add.at(totals, own_row, same[own])
            np.add.at(bests, own_row, same_best[own])
            np.add.at(totals, other_row[known], n_pair[place[known]])
            np.add.at(bests, other_row[known], pair_best[place[known]])
            offsets = np.r_[0, np.cumsum(np.bincount(other_row[~known], minlength=len(rows)))].astype(np.int32)
            yield pa.record_batch({"row": batch.column(0), "n_best": pa.array(bests), "count_sum": pa.array(totals),
                                   "rare": pa.ListArray.from_arrays(offsets, pa.array(other[~known]))})

    looked = links.select(row, "same", "pairs").mapInArrow(look_up, "row bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    if least:
        looked = stored(looked, "looked-up")
        tops = spark.createDataFrame([(i, n) for i, n in enumerate(best.tolist()) if n], "b int, top bigint")
        rare = (counts.filter(F.col("n") < least).withColumn("b", (F.col("pair") % n_b).cast("int")).join(F.broadcast(tops), "b")
                .select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_best")))
        added = (looked.select("row", F.explode("rare").alias("pair")).join(rare, "pair")
                 .select("row", F.col("is_best").alias("n_best"), F.col("n").alias("count_sum")))
        looked = looked.select("row", "n_best", "count_sum").union(added)
        looked = looked.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    columns = [c for c in kept if c != text]
    return (links.drop("same", "pairs").join(looked.select(F.col("row").alias(row), "n_best", "count_sum"), row)
            .select(*columns, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))

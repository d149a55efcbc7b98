"""Telling well-written documents from poor ones by a few readable rules.

Every document is measured by a handful of statistics (share of capitals,
symbols, repeated words and the like).  Shallow decision trees, grown on
labelled documents, propose rules: each path from the root is a conjunction
such as "few letters and many repeated words".  A logistic regression with
lasso then gives most rules no weight at all.  The few that are left become
one Spark column expression, so scoring runs without Python and needs no model file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.common import n_words, spare_name

#: Labelled rows of each label that the model is fitted on, at most.
SAMPLE_ROWS = 5000
TREES, DEPTH = 40, 3
#: Strength of the lasso: the higher, the fewer rules stay.
LASSO = 0.001


def per_word(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.regexp_count(text, F.lit(pattern)) / words


#: What each statistic measures, from a text and its number of words (at least 1).
STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "words": lambda text, words: words.cast("double"),
    "characters": lambda text, words: F.length(text) / words,
    "different_words": lambda text, words: F.size(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+"))) / words,
    "repeated_words": per_word(r"(?<= )([^ ]++) \1(?= )"),
    "capitals": per_word(r"\p{Lu}{2,}"),
    "symbols": per_word(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+"),
    "symbol_runs": per_word(r"[^\p{L}\p{N}\s]{3,}"),
    "exclamations": per_word(r"[!?]+"),
    "stops": per_word(r"[.,;:]+"),
    "numbers": per_word(r"\p{N}+"),
    "lines": per_word(r"\n"),
}


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: (statistic, whether it must lie above, bound)."""

    bounds: frozenset[tuple[str, bool, float]]

    def sql(self, measured: str) -> str:
        """The condition on the struct column of statistics that ``measured`` names."""
        return " AND ".join(f"{measured}.{name} {'>' if above else '<='} {bound!r}D" for name, above, bound in sorted(self.bounds))


@dataclass
class RuleModel:
    """The log odds of a good document: ``bias`` plus the weights of all rules that hold."""

    bias: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def probability(self, measured: str) -> Column:
        """The score as one expression over the struct column of statistics that ``measured`` names."""
        odds = [f"{self.bias!r}D", *(f"IF({rule.sql(measured)}, {weight!r}D, 0D)" for rule, weight in self.weights.items())]
        return F.expr(f"1 / (1 + exp(-({' + '.join(odds)})))")


def statistics(text: Column, names: Iterable[str] = STATISTICS) -> Column:
    """The named statistics of a text as one struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.greatest(n_words(text), F.lit(1))
    return F.struct(words.alias("n"), *(STATISTICS[name](text, words).alias(name) for name in names))


def paths(tree: str, names: list[str]) -> set[Rule]:
    """All rules of a tree in MLlib's printed form: one for each step down from the root."""
    found, above = set(), []
    for line in tree.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            above = [x for x in above if x[0] < len(step[1])]
            above.append((len(step[1]), names[int(step[2])], step[3] == ">", float(step[4])))
            # Of several bounds on the same side only the closest one counts.
            closest: dict[tuple[str, bool], float] = {}
            for _, name, over, bound in above:
                other = closest.get((name, over), bound)
                closest[name, over] = max(bound, other) if over else min(bound, other)
            found.add(Rule(frozenset((name, over, bound) for (name, over), bound in closest.items())))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, rows: int) -> DataFrame:
    """(statistics, label, weight) of at most ``rows`` documents of each label, drawn by a hash of the id.

    The weight makes each label count as much as it has rows in ``labels``.
    """
    known = labels.filter(F.col(id).isNotNull() & F.col(label).isin(0, 1)).select(id, F.col(label).cast("double").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = [known.filter(F.col("label") == y).orderBy(F.xxhash64(id), id).limit(rows)
             .withColumn("weight", F.lit(max(1.0, n / rows))) for y, n in sorted(sizes.items())]
    if not drawn:
        drawn = [known.withColumn("weight", F.lit(1.0))]
    few = drawn[0] if len(drawn) == 1 else drawn[0].union(drawn[1])
    return docs.select(id, text).join(F.broadcast(few), id).select(statistics(F.col(text)).alias("statistics"), "label", "weight")


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Learn rules from at most ``sample_rows`` labelled documents of each label (1 is good, 0 poor).

    Labels other than 0 and 1 and rows without an id are left out.  With
    documents of one label only, every document gets nearly that label as its
    score; without any, 0.5.
    """
    names = list(STATISTICS)
    values = array_to_vector(F.array(*(F.col("statistics")[n].cast("double") for n in names)))
    sample = labelled_sample(docs, labels, id, text, label, sample_rows).withColumn("features", values).persist()
    try:
        n, good = sample.agg(F.count("label"), F.sum("label")).first()
        if not n or good in (0, n):
            share = ((good or 0) + 0.5) / (n + 1)
            return RuleModel(math.log(share / (1 - share)))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=3,
                                        subsamplingRate=0.7, seed=7, weightCol="weight").fit(sample)
        rules = sorted(set().union(*(paths(tree.toDebugString, names) for tree in forest.trees)), key=lambda r: sorted(r.bounds))
        held = F.expr(f"array({', '.join(f'double({r.sql("statistics")})' for r in rules)})")
        # Documents that keep the same rules count as one row.
        rows = sample.groupBy(held.alias("held"), "label").agg(F.sum("weight").alias("weight")).collect()
    finally:
        sample.unpersist()
    weights, bias = lasso(*(np.array([r[i] for r in rows], float) for i in range(3)))
    return RuleModel(bias, {r: w for r, w in zip(rules, weights.tolist()) if w})


def lasso(held: np.ndarray, label: np.ndarray, weight: np.ndarray, strength: float = LASSO,
          steps: int = 3000) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression that pays ``strength`` for each unit of weight.

    Accelerated gradient descent; after each step all weights shrink towards 0 and the smallest stay there.
    """
    held, weight = np.c_[held, np.ones(len(held))], weight / weight.sum()
    rate = 4 / np.linalg.norm(np.sqrt(weight)[:, None] * held, 2) ** 2
    theta = ahead = np.zeros(held.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = held.T @ (weight * (1 / (1 + np.exp(-held @ ahead)) - label))
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * strength, 0)
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - theta)
        theta, pace = new, faster
    return theta[:-1], float(theta[-1])


def score(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, the probability of being good, and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored like any other, by the statistics of an empty text.  Input columns with
    these two names are replaced; every row is kept, repeated ones too.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    measured = spare_name(docs, "measured")
    used = sorted({name for rule in model.weights for name, _, _ in rule.bounds})
    return (docs.select(*kept, statistics(F.col(text), used).alias(measured))
            .select(*kept, model.probability(measured).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(id: Column) -> Column:
    """Whether a document's label is kept for checking the model: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(False))

"""Mixing a corpus to target weights with soft membership.

No document belongs wholly to one domain.  A classifier trained on labelled
documents gives each one its domain posteriors, and each gets a rate: how often
it should occur in the mixture.  A domain's expected tokens are the sum of
rate x tokens x posterior.  Projected gradient steps on the relative squared
misses find nonnegative rates, starting from 1 for all, so documents are changed
no more than the targets ask for.

A step moves a rate by the document's posteriors times one number per domain.
The rates thus follow from the steps so far, and a round only has to add up the
domains' tokens: a few numbers per task, whatever the size of the corpus.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.classifier import TextClassifier, word_features
from agora.llm.corpus import read_corpus, written

#: Labelled documents that the classifier is trained on, at most.
SAMPLE = 5_000
#: A target is met when the domain's share of all tokens is off by no more than this.
CLOSE = 5e-4
#: Further rounds aren't worth it when one moves no domain by more than this share of all tokens.
SETTLED = 5e-5
MOST_ROUNDS = 500

#: Domains told by the label table, with the share of tokens each should get.
QUALITY_TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
TOXICITY_TARGETS = {"clean": 0.98, "toxic": 0.02}


def quality_domain() -> Column:
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def toxicity_domain() -> Column:
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean")


def _texts(batch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.large_binary()).to_pylist()]


def domain_classifier(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> TextClassifier:
    """Trained on the documents whose ``doc_id`` has a ``domain`` in ``labelled``: those with the smallest hashes, ``SAMPLE`` at most."""
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def featured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["domain"], pa.array([word_features(t) for t in _texts(batch)], pa.list_(pa.int32()))], ["domain", "words"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", "text", F.xxhash64("doc_id", "text").alias("order"))
    # Repeated ids may bring more rows than the sample has ids.
    table = rows.orderBy("order").limit(SAMPLE).mapInArrow(featured, "domain string, words array<int>").toArrow()
    classes = np.array([domains.index(d) for d in table["domain"].to_pylist()], np.int64)
    return TextClassifier.trained([np.array(w, np.int64) for w in table["words"].to_pylist()], classes, len(domains))


def memberships(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """``docs`` with ``tokens`` (words in the text, 1 at least) and ``posteriors``; ``docs`` needs a ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    own = docs.schema.fields

    def score(batches):
        for batch in batches:
            texts = _texts(batch)
            posteriors = [shared.value.posteriors(word_features(t)) for t in texts]
            added = [pa.array([max(1, len(t.split())) for t in texts], pa.int64()), pa.array(posteriors, pa.list_(pa.float64()))]
            kept = [c for f, c in zip(own, batch.columns) if f.name != "text"]
            yield pa.RecordBatch.from_arrays([*kept, *added], [*[f.name for f in own if f.name != "text"], "tokens", "posteriors"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own if f.name != "text")
    return docs.mapInArrow(score, f"{schema}, tokens long, posteriors array<double>")


def _rates(posteriors: np.ndarray, steps: list[np.ndarray], whole: int | None = None) -> np.ndarray:
    """The rates after ``steps``.  With a domain ``whole``, its documents stay at 1 and no other rises above 1."""
    rates = np.ones(len(posteriors))
    low, high = (0.0, np.inf) if whole is None else ((posteriors[:, whole] >= 0.5).astype(float), 1.0)
    for step in steps:
        rates = np.clip(rates - posteriors @ step, low, high)
    return rates


def _posteriors(batch, n: int) -> np.ndarray:
    return batch["posteriors"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n)


def fitted_steps(members: DataFrame, targets: dict[str, float], whole: int | None = None) -> list[np.ndarray]:
    """The steps that take all rates from 1 to the fit.

    It ends when the targets are met, or with a warning when further rounds hardly help, for
    example because a domain has too few tokens and may not be repeated.  The
    mixture's size is such that the domain with the largest target keeps
    its tokens.  Missing a domain counts relative to the tokens it has, which
    makes 1 a safe length for every step.
    """
    n = len(targets)
    weights = np.array(list(targets.values()))

    def totals(steps):
        def add(batches):
            total = np.zeros(n)
            for batch in batches:
                p = _posteriors(batch, n)
                total += (_rates(p, steps, whole) * batch["tokens"].to_numpy()) @ p
            yield pa.RecordBatch.from_pydict({"domain": pa.array(range(n), pa.int32()), "tokens": pa.array(total)})

        sums = members.select("tokens", "posteriors").mapInArrow(add, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens")).collect()
        return np.array([dict(sums).get(k, 0.0) for k in range(n)])

    mass = now = totals([])
    if not mass.sum():
        return []
    lead = int(np.argmax(weights))
    target = weights / weights[lead] * mass[lead]
    steps: list[np.ndarray] = []
    while np.any(np.abs(now / now.sum() - weights / weights.sum()) > CLOSE):
        if len(steps) == MOST_ROUNDS:
            raise RuntimeError(f"rates did not settle in {MOST_ROUNDS} rounds")
        steps.append((now - target) / np.maximum(mass, 1e-9 * mass.sum()))
        before, now = now, totals(steps)
        if np.all(np.abs(now - before) <= SETTLED * mass.sum()):
            missed = {d: f"{a:.2%} instead of {b:.2%}" for d, a, b in zip(targets, now / now.sum(), weights / weights.sum())}
            warnings.warn(f"targets not met: {missed}", stacklevel=2)
            break
    return steps


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], whole: str | None = None) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``row``; ``labelled`` has ``doc_id`` and
    ``domain``.  ``copies`` is the rate rounded up or down by a hash of the row,
    so that it is the rate on average.  Null and blank texts count one token.
    Without labelled documents all domains are alike.

    Documents judged to be of the domain ``whole`` count fully as such and occur
    once; the others are only thinned out, never repeated.
    """
    domains = list(targets)
    n, kept = len(domains), None if whole is None else domains.index(whole)
    members = memberships(docs, domain_classifier(docs, labelled, domains))
    if kept is not None:
        sure = F.array(*[F.lit(float(k == kept)) for k in range(n)])
        members = members.withColumn("posteriors", F.when(F.get("posteriors", F.lit(kept)) >= 0.5, sure).otherwise(F.col("posteriors")))
    members = written(members, "domain-memberships")
    steps = fitted_steps(members, targets, kept)

    def rate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_posteriors(batch, n), steps, kept))], [*batch.schema.names, "rate"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema.fields)
    chance = F.pmod(F.xxhash64("row", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return members.mapInArrow(rate, f"{schema}, rate double").withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's domain posteriors, rate and copies in a mixture of mostly good text."""
    docs = read_corpus(spark, root, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    labelled = read_corpus(spark, root, "labels").select("doc_id", quality_domain().alias("domain"))
    found = mixed(docs, labelled, QUALITY_TARGETS)
    shares = [F.get("posteriors", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(QUALITY_TARGETS)]
    return found.select("doc_id", "tokens", *shares, "rate", "copies")


def detoxified_mixture(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the toxic text beyond its target share; clean text stays, and no row is repeated."""
    copy = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents-to-mix")
    rows = copy.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    found = mixed(rows, labels.select("doc_id", toxicity_domain().alias("domain")), TOXICITY_TARGETS, whole="clean")
    # Written, so that Spark knows their size and moves the texts only if it has to.
    dropped = written(found.where("copies = 0").select("row"), "dropped-rows")
    return copy.join(dropped, "row", "left_anti").select("doc.*")

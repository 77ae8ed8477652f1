"""Mixing documents so that domains reach target weights, where membership of a domain is a matter of degree."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import SPACES, read_documents, stage, whole_texts

#: Labelled documents that the domain classifier learns from at most, chosen by a hash of their text.
LABELLED_SAMPLE = 4_000
WORD_SLOTS = 4_096
ROUNDS, TOLERANCE = 40, 1e-5    # of the rates' fit; shares may miss their targets by this much

# Shares of tokens by language that training aims at.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _word_counts(texts: DataFrame) -> DataFrame:
    words = texts.withColumn("words", F.filter(F.split(F.lower("text"), SPACES), lambda w: w != ""))
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS).transform(words)
    return Normalizer(inputCol="counts", outputCol="features", p=2.0).transform(hashed)


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Each document's token count and the probabilities of its domains.

    ``labelled`` holds ``doc_id, domain`` of known documents. A classifier on
    word counts learns from them, from equal texts once, and judges every whole
    text. Domains without labelled documents get probability 0; with fewer than
    two labelled domains, all are equally likely.
    """
    texts = whole_texts(documents)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    hashed = texts.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # Labels meet short hashes first: only the chosen documents are joined to texts, and of equal texts one.
    known = hashed.select("doc_id", "hash").join(
        labelled.filter(F.col("domain").isin(domains)).select("doc_id", "domain"), "doc_id").groupBy("hash").agg(
        F.min(F.struct("doc_id", "domain")).alias("row")).select("hash", "row.*")
    total = known.count()
    chance = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    chosen = known.filter(chance < LABELLED_SAMPLE / max(total, 1))
    sample = stage(_word_counts(hashed.join(F.broadcast(chosen), ["doc_id", "hash"])).select(
        "features", number.cast("double").alias("label")), "labelled-sample")
    n_words = F.size("words").cast("long").alias("n_tokens")
    if sample.select("label").distinct().count() < 2:
        return _word_counts(texts).select("doc_id", n_words, F.array(
            *[F.lit(1 / len(domains))] * len(domains)).alias("posterior"))
    model = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(sample)
    found = vector_to_array("probability")
    padded = F.concat(found, F.array_repeat(F.lit(0.0), F.lit(len(domains)) - F.size(found)))
    return model.transform(_word_counts(texts)).select("doc_id", n_words, padded.alias("posterior"))


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after the given steps, each projected to ``least`` or more."""
    rate = F.lit(1.0)
    if steps:
        table = F.array(*[F.array(*map(F.lit, map(float, s))) for s in steps])
        rate = F.aggregate(table, rate, lambda r, step: F.greatest(F.lit(least), r - sum(
            F.col("posterior")[k] * step[k] for k in range(len(steps[0])))))
    return rate


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 least_rate: float = 0.0) -> DataFrame:
    """Fit a rate for each document so that expected domain token totals match the targets.

    Returns ``doc_id, n_tokens, posterior, rate``. A document of rate 2 is to
    be read twice, one of rate 0.5 every other time. Starting from rate 1,
    projected gradient steps reduce the squared distance between the domains'
    totals and their ``targets`` (positive shares of all tokens), weighted so
    that small domains converge as fast as large ones. A round is one aggregate
    over documents; only domain sums reach the driver. Rates stay at
    ``least_rate`` or above; the whole grows by as much as the targets then ask
    for. Empty texts have no tokens and a rate like others of their posterior.
    """
    domains = list(targets)
    share = np.array([targets[d] for d in domains], float)
    judged = stage(domain_posteriors(documents, labelled, domains), "posteriors")
    p = [F.col("posterior")[k] for k in range(len(domains))]
    size = F.col("n_tokens").cast("double")
    sums = judged.agg(F.coalesce(F.sum(size), F.lit(0.0)), *(F.coalesce(F.sum(size * a * b), F.lit(0.0))
                                                             for a in p for b in p)).first()
    total, steps = sums[0], []
    if total:
        # A domain that no document belongs to can't be reached and takes no step.
        scale = np.linalg.pinv(np.array(sums[1:]).reshape(len(p), -1) / total, rcond=1e-6)
        goal = share
        for _ in range(ROUNDS):
            mixed = judged.withColumn("rate", _rate(steps, least_rate))
            reached = np.array(mixed.agg(*(F.sum(size * F.col("rate") * a) for a in p)).first()) / total
            if not steps:       # what must stay of the fullest domain sets how far the others grow
                goal = share * max(1.0, least_rate * (reached / share).max())
            if np.abs(reached - goal).max() < TOLERANCE:
                break
            steps.append(scale @ (reached - goal))
    return judged.withColumn("rate", _rate(steps, least_rate))


def repeat_by_rate(documents: DataFrame, rates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document as often as its rate says, with all its columns.

    ``rates`` name documents by ``id_column``, which must be unique and not null.
    The fraction of a rate decides by a hash of the id, so that of many
    documents with rate 1.5 half are repeated.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    copies = rates.select(F.col("doc_id").alias(id_column),
                          F.floor(F.col("rate") + chance).cast("int").alias("_copies"))
    return documents.join(copies.filter("_copies > 0"), id_column).withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(documents.columns)


def language_labels(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The language of the documents that people have labelled, with their ``id_column`` as ``doc_id``."""
    return documents.join(labels.select("doc_id"), "doc_id", "left_semi").select(
        F.col(id_column).alias("doc_id"), F.col("lang").alias("domain"))


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring every document's language to its target share."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return mixing_rates(documents, language_labels(documents, labels), LANGUAGE_TARGETS)

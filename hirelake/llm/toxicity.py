"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are TF-IDF vectors over the terms from `select_marker_terms`, with document frequencies from
the whole corpus. Each task holds a block-max index of the labelled examples and runs an exact kNN
search by cosine similarity. Votes are weighted by squared similarity. A logistic model, fitted to
the examples' leave-one-out votes, converts a text's vote and marker density into a probability
(Platt, 1999). Document text is never shuffled.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import arrow_type
from hirelake.llm.block_max import BlockMaxIndex
from hirelake.llm.simhash import find_near_duplicates
from hirelake.llm.terms import OTHER_WORDS, select_marker_terms, term_counts
from hirelake.operators.ranking import first_per_key
from hirelake.operators.salting import with_group_aggregates
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import written

NEIGHBOURS = 15
MAX_EXAMPLES = 100_000
MAX_VOCABULARY_BYTES = 4 << 20

# Limit on nonzero entries across all example vectors. Each takes 12 to 28 bytes in the index.
MAX_POSTINGS = 4_000_000

# Each vote is smoothed with the toxic class prior, weighted like a neighbour at similarity 0.5.
_PRIOR_WEIGHT = 0.25
_EVIDENCE_NEIGHBOURS = 3
_KNN_VOTE_SCHEMA = (
    "struct<vote:double,terms:array<string>,"
    "neighbours:array<struct<example_id:long,cosine:double,toxic:boolean>>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
    max_postings: int = MAX_POSTINGS,
) -> DataFrame:
    """Return each ``doc_id`` with a toxicity ``score`` from 0 to 1 and supporting ``evidence``.

    The evidence holds the marker ``terms`` of the text and its three nearest ``neighbours``.
    Similarity ties are broken by a hash of the example id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls are ignored, and an id with
    several labels is toxic if any of them is. Examples are sampled from the labelled documents by
    the same hash and deduplicated by text and label. The sample is capped at ``max_examples`` and
    halved until its marker terms fit in ``max_vocabulary_bytes``; the index holds as many examples
    as fit in ``max_postings`` entries. These limits bound the data collected and broadcast, and are
    enforced only by dropping examples. Every marker term in the sample is a vector dimension, and
    all other words share one out-of-vocabulary dimension.

    A `find_near_duplicates` group counts once per label in the toxic rate, both overall and per
    term. Members with the same label and terms are deduplicated into one example with one vote.

    Every text is scored, with or without marker terms. A text with no words, such as a null or
    empty one, has no neighbours and gets the class prior as its vote. If either class has no
    examples, there are no markers and all texts get the same score.
    """
    texts = docs.select("doc_id", "text")
    sample = _group_near_duplicates(
        texts, _sample_examples(texts, labels, max_examples)
    )
    while (
        markers := _collect_marker_terms(texts, sample, max_vocabulary_bytes)
    ) is None:
        sample = _group_near_duplicates(
            texts, sample.orderBy(_sampling_key()).limit(sample.count() // 2)
        )
    vocabulary = [OTHER_WORDS, *markers]

    term_bags = written(
        texts.select("doc_id", term_counts(F.col("text"), vocabulary).alias("bag"))
    )
    idf = _compute_idf(term_bags, len(vocabulary))
    examples = _select_index_examples(
        term_bags.join(F.broadcast(sample), "doc_id"), max_postings
    )
    num_toxic, num_non_toxic = _aggregate_by_label(sample, F.count_distinct("group"))
    prior = (num_toxic + 0.5) / (num_toxic + num_non_toxic + 1)
    model = _broadcast_model(examples, vocabulary, idf, prior, neighbours)

    knn_vote = partial(_knn_vote_column, model, neighbours)
    leave_one_out_vote = knn_vote(F.col("doc_id"))["vote"].alias("vote")
    calibration_data = (
        _repartition_for_search(examples)
        .select(leave_one_out_vote, _marker_density(), "label")
        .toArrow()
    )
    vote_coef, density_coef, intercept = _fit_logistic(
        *[c.to_numpy() for c in calibration_data.columns]
    )
    with_votes = _repartition_for_search(term_bags).withColumn(
        "ballot", knn_vote(F.lit(None).cast("long"))
    )
    log_odds = (
        vote_coef * F.col("ballot.vote") + density_coef * _marker_density() + intercept
    )
    score = 1 / (1 + F.exp(-log_odds))
    evidence = F.col("ballot").dropFields("vote")
    return with_votes.select("doc_id", score.alias("score"), evidence.alias("evidence"))


def _sampling_key() -> Column:
    """Return a deterministic pseudorandom sort key. Distinct document ids never collide."""
    return F.xxhash64(F.col("doc_id").cast("long"))


def _repartition_for_search(term_bags: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy rows, as size-based partitioning would overload tasks."""
    return term_bags.repartition(shuffle_partitions(term_bags.sparkSession))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ids with their ``label`` and ``rows`` count, keeping the lowest id of duplicates."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = doc_labels.orderBy(_sampling_key()).limit(max_examples)
    matched_docs = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    matched_docs = matched_docs.agg(
        F.count("*").alias("rows"), F.max(F.xxhash64("text")).alias("content")
    )
    return first_per_key(matched_docs, ["content", "label"], ["doc_id"]).drop("content")


def _group_near_duplicates(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Add each sampled id's near-duplicate ``group`` and its per-row ``weight`` in that group."""
    sample = written(sample.select("doc_id", "label", "rows"))
    near_duplicates = find_near_duplicates(
        texts.join(F.broadcast(sample), "doc_id", "left_semi")
    )
    groups = near_duplicates.groupBy("doc_id").agg(F.min("component_id").alias("group"))
    members = written(sample.join(groups, "doc_id"))
    with_group_size = with_group_aggregates(
        members, ["group", "label"], ["doc_id"], size=(F.sum, "rows")
    )
    return written(with_group_size.withColumn("weight", 1 / F.col("size")).drop("size"))


def _aggregate_by_label(sample: DataFrame, agg_expr: Column) -> tuple[int, int]:
    """Evaluate an aggregate per label and return the (toxic, non-toxic) values."""
    totals = dict(sample.groupBy("label").agg(agg_expr).collect())
    return totals.get(True, 0), totals.get(False, 0)


def _collect_marker_terms(
    texts: DataFrame, sample: DataFrame, max_bytes: int
) -> list[str] | None:
    """Return the sample's sorted marker terms, or None if their size exceeds ``max_bytes``."""
    group_counts = _aggregate_by_label(sample, F.count_distinct("group"))
    row_counts = _aggregate_by_label(sample, F.sum("rows"))
    labelled_texts = texts.join(F.broadcast(sample), "doc_id")
    markers = written(select_marker_terms(labelled_texts, group_counts, row_counts))
    total_bytes = markers.agg(F.sum(F.octet_length("term"))).first()[0]
    return (
        None
        if total_bytes and total_bytes > max_bytes
        else sorted(markers.toArrow()["term"].to_pylist())
    )


def _compute_idf(term_bags: DataFrame, num_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(num_terms)
    for term_id, doc_count in (
        term_bags.select(F.explode("bag.terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term_id] = doc_count
    return 1 + np.log((1 + term_bags.count()) / (1 + doc_frequencies))


def _select_index_examples(labelled_bags: DataFrame, max_postings: int) -> DataFrame:
    """Deduplicate examples and keep as many as fit in ``max_postings``, by sampling key order."""
    term_bags = labelled_bags.groupBy("doc_id", "label", "group").agg(
        F.max("bag").alias("bag")
    )
    term_bags = term_bags.withColumn("terms", F.col("bag.terms"))
    examples = first_per_key(term_bags, ["group", "label", "terms"], ["doc_id"])
    examples = written(
        examples.select("doc_id", "label", "bag", _sampling_key().alias("lot"))
    )
    posting_counts = (
        examples.select("lot", F.size("bag.terms").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    cutoff = np.searchsorted(
        np.cumsum(posting_counts["size"].to_numpy()), max_postings, "right"
    )
    if cutoff == len(posting_counts):
        return examples
    return examples.filter(F.col("lot") < posting_counts["lot"][cutoff].as_py())


def _broadcast_model(
    examples: DataFrame,
    vocabulary: list[str],
    idf: np.ndarray,
    prior: float,
    neighbours: int,
) -> Broadcast:
    # Examples without markers share one vector, and ties are broken by sampling key. Only the
    # first k + 1 of them can ever be returned, even by a leave-one-out search.
    max_term_id = F.array_max("bag.terms")
    oov_examples = (
        examples.filter(max_term_id == 0).orderBy("lot").limit(neighbours + 1)
    )
    index_examples = (
        examples.filter(max_term_id > 0).union(oov_examples).toArrow().sort_by("lot")
    )
    index = BlockMaxIndex.build(
        *_tfidf_vectors(index_examples["bag"].combine_chunks(), idf), len(idf)
    )
    example_ids = index_examples["doc_id"].to_numpy()
    is_toxic = index_examples["label"].to_numpy()
    model = tuple(index), example_ids, is_toxic, vocabulary, idf, prior
    return examples.sparkSession.sparkContext.broadcast(model)


def _tfidf_vectors(
    term_bags: pa.StructArray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return document indices, term ids and L2-normalized ``(1 + ln count) * idf`` weights.

    `OTHER_WORDS` counts once; otherwise length would outweigh an insult and make a long text most
    similar to texts with none. Length affects the score through `_marker_density` instead.
    """
    term_ids, counts = term_bags.flatten()
    doc_indices = np.repeat(
        np.arange(len(term_bags)), term_ids.value_lengths().to_numpy()
    )
    term_ids = term_ids.flatten().to_numpy()
    weights = (
        1 + np.log(np.where(term_ids > 0, counts.flatten().to_numpy(), 1))
    ) * idf[term_ids]
    return (
        doc_indices,
        term_ids,
        weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices],
    )


def _marker_density() -> Column:
    """Return the log-scaled marker density of ``bag``, so an insult weighs less in a long text."""
    total_count = F.aggregate("bag.counts", F.lit(0.0), lambda acc, count: acc + count)
    oov_count = F.when(F.get("bag.terms", 0) == 0, F.get("bag.counts", 0)).otherwise(0)
    return F.log1p(total_count - oov_count) / F.log(2 + total_count)


def _knn_vote_column(model: Broadcast, neighbours: int, left_out: Column) -> Column:
    """Return the kNN vote and evidence for each ``bag``, excluding the example id ``left_out``."""
    result_type = arrow_type(_KNN_VOTE_SCHEMA)

    def compute_votes(term_bags: pa.Array, left_out: pa.Array) -> pa.Array:
        return pa.array(
            list(
                _compute_knn_votes(model, neighbours, term_bags, left_out.to_pylist())
            ),
            result_type,
        )

    return F.arrow_udf(compute_votes, _KNN_VOTE_SCHEMA)("bag", left_out)


def _compute_knn_votes(
    model: Broadcast,
    neighbours: int,
    term_bags: pa.StructArray,
    left_out: list[int | None],
) -> Iterator[tuple]:
    index_arrays, example_ids, is_toxic, vocabulary, idf, prior = model.value
    index = BlockMaxIndex(*index_arrays)
    doc_indices, term_ids, weights = _tfidf_vectors(term_bags, idf)
    offsets = np.searchsorted(doc_indices, np.arange(len(term_bags) + 1)).tolist()
    get_oov_neighbours = cache(
        partial(index.nearest, np.zeros(1, int), np.ones(1), neighbours + 1)
    )
    for (start, end), excluded_id in zip(pairwise(offsets), left_out):
        markers = [
            vocabulary[term_id] for term_id in term_ids[start:end].tolist() if term_id
        ]
        if start == end:
            yield prior, [], []
            continue
        if markers:
            neighbour_indices, similarities = index.nearest(
                term_ids[start:end], weights[start:end], neighbours + 1
            )
        else:
            neighbour_indices, similarities = get_oov_neighbours()
        top_k = np.flatnonzero(example_ids[neighbour_indices] != excluded_id)[
            :neighbours
        ]
        neighbour_indices = neighbour_indices[top_k]
        similarities = similarities[top_k]
        vote_weights = similarities**2
        vote = (vote_weights @ is_toxic[neighbour_indices] + _PRIOR_WEIGHT * prior) / (
            vote_weights.sum() + _PRIOR_WEIGHT
        )
        evidence_indices = neighbour_indices[:_EVIDENCE_NEIGHBOURS]
        evidence_neighbours = list(
            zip(
                example_ids[evidence_indices].tolist(),
                similarities.tolist(),
                is_toxic[evidence_indices].tolist(),
            )
        )
        yield vote, markers, evidence_neighbours


def _fit_logistic(
    votes: np.ndarray, densities: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Fit both slopes and the intercept by Newton's method. Platt's soft targets keep them finite."""
    order = np.lexsort((labels, densities, votes))
    features = np.column_stack([votes, densities])[order]
    labels = labels[order]
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    # With only one class, zero out the features to fit an intercept-only model.
    design_matrix = np.column_stack(
        [features * (0 < num_positive < len(labels)), np.ones_like(votes)]
    )
    ridge, coefs = 1e-3 * np.eye(3), np.zeros(3)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefs))
        hessian = (
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None]) + ridge
        )
        coefs -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + ridge @ coefs
        )
    return coefs.tolist()

"""Toxicity scoring with a k-nearest-neighbour classifier that returns the neighbours as evidence.

Texts are TF-IDF vectors over the vocabulary of the labelled examples. Terms associated with the label are weighted
much higher than the rest; otherwise the nearest neighbours would match on language and topic regardless of toxicity.
A bounded number of examples are broadcast as a block-max inverted index, so the corpus is scanned twice and never
shuffled.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millwright.functions.values import column, coalesce_zero
from millwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    offsets_to_row_indices,
)
from millwright.llm.block_max import BlockMaxIndex
from millwright.llm.expressions import text_digest, sanitize_text
from millwright.llm.near_dedup import find_near_duplicates
from millwright.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    apply_sliced_udf,
    release_unused_memory,
    iter_slices,
    split_words,
)
from millwright.operators.matrices import sum_over_batches
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import materialize, store_and_observe, scratch

register_module_by_value(__name__)

# Smoothing term in the denominator of every vote, so a few distant neighbours cannot determine the score.
ABSTENTION_WEIGHT = 1.0

# Every slice looks up the full vocabulary, so slices should be large enough to amortize that cost.
TEXT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class KnnConfig:
    """Training parameters for the k-NN classifier.

    At most ``max_examples`` labelled documents are sampled by key hash. A term is discriminative if its odds ratio
    for the label is at least ``min_odds_ratio`` and its log-likelihood ratio (the G statistic) is at least
    ``min_association``. The weights of all other terms are scaled by ``background_weight``.
    ``neighbours`` is k. The index holds one posting of about 12 bytes per distinct term per example.
    If it would exceed ``max_postings``, fitting raises ``ValueError`` before collecting any postings.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    min_odds_ratio: float = 5.0
    min_association: float = 15.14
    background_weight: float = 0.01
    max_postings: int = 2**24


@dataclass(frozen=True)
class ExampleIndex:
    """Terms and their weights, plus example vectors, keys and labels. The first ``telling`` terms are discriminative."""

    terms: pa.BinaryArray
    telling: int
    scales: np.ndarray
    vectors: BlockMaxIndex
    keys: pa.Array
    labels: np.ndarray

    def nearest(self, k: int, texts: pa.Array) -> pa.ListArray:
        """Return the top ``k`` examples with positive cosine similarity, nearest first, breaking ties by index order."""
        offsets, rows, similarities = self.vectors.nearest(
            *_vectorize_texts(self.terms, self.scales, texts), k
        )
        return to_list_array(
            offsets,
            to_struct_array(
                key=self.keys.take(rows),
                label=self.labels[rows],
                similarity=similarities,
            ),
        )


class BroadcastIndex:
    """An index that is compressed, broadcast once and reused, since every executor keeps each broadcast on disk."""

    def __init__(self, spark: SparkSession, index: ExampleIndex) -> None:
        self.key_type = from_arrow_type(index.keys.type).simpleString()
        buffer = io.BytesIO()
        with zstandard.ZstdCompressor().stream_writer(buffer, closefd=False) as stream:
            cloudpickle.dump(index, stream)
        self._packed = spark.sparkContext.broadcast(buffer.getvalue())

    @cached_property
    def in_task(self) -> ExampleIndex:
        return cloudpickle.load(
            io.BufferedReader(
                zstandard.ZstdDecompressor().stream_reader(self._packed.value)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN classifier: the example index, the neighbour count and the Platt scaling coefficients."""

    index: ExampleIndex
    shared: BroadcastIndex
    neighbours: int
    slope: float
    intercept: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``evidence``, the nearest examples' ``(key, label, similarity)``, and ``score``, the probability of label 1.

        Both depend only on the full text, so duplicate rows get the same score. Ties are broken by index order,
        which is determined by the example texts. A text that shares no term with any example, including a null or
        empty one, gets empty evidence and the score of a zero vote. Existing ``evidence`` and ``score`` columns are
        replaced, and all others are preserved. Empty input gives empty output.
        """
        evidence_df = docs.withColumn(
            "evidence",
            _find_nearest_examples(self.shared, sanitize_text(text), self.neighbours),
        )
        return evidence_df.withColumn(
            "score",
            1
            / (
                1
                + F.exp(
                    -self.intercept - self.slope * _weighted_vote(F.col("evidence"))
                )
            ),
        )


@scratch()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    settings: KnnConfig = KnnConfig(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``. Document frequencies are counted over all ``docs``.

    Terms are lowercased runs of letters, digits and non-ASCII characters. A term's TF-IDF weight is (1 + ln count)
    times (1 + ln((1 + documents) / (1 + document frequency))). A neighbour at cosine distance d votes with weight
    (1 - d)^2, and votes are calibrated into scores by Platt scaling fitted on the examples' leave-one-out votes.

    Null keys and other label values are ignored. Identical texts are deduplicated and conflicting labels averaged.
    A near-duplicate cluster counts once in term selection and calibration, though each member can be evidence.
    Null text is treated as empty. With no examples, every score is 0.5.
    """
    examples = _select_examples(docs, labels, key, text, label, settings.max_examples)
    terms, num_discriminative = _select_terms(examples, settings)
    term_boosts = np.where(
        np.arange(len(terms)) < num_discriminative, 1, settings.background_weight
    )
    index = _build_index(
        examples,
        terms,
        num_discriminative,
        term_boosts * _compute_idf(docs, text, terms),
    )
    release_unused_memory()
    broadcast_index = BroadcastIndex(docs.sparkSession, index)

    evidence_df = examples.withColumn(
        "evidence",
        _find_nearest_examples(broadcast_index, F.col("text"), settings.neighbours + 1),
    )
    leave_one_out = F.slice(
        F.filter("evidence", lambda x: x["key"] != F.col("key")), 1, settings.neighbours
    )
    votes_df = evidence_df.select(
        F.round(_weighted_vote(leave_one_out), 3).alias("vote"), "label", "class_size"
    )
    counts_by_vote = sorted(votes_df.groupBy("vote").agg(*_label_counts()).collect())
    return ToxicityModel(
        index,
        broadcast_index,
        settings.neighbours,
        *fit_platt_scaling(*np.array(counts_by_vote).reshape(-1, 3).T),
    )


def fit_platt_scaling(
    votes: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Smoothed targets (Platt, 1999) keep them finite on separable data."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.stack([votes, np.ones_like(votes)])
    counts = positives + negatives
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-coefficients @ features))
        hessian = features * counts * probabilities * (1 - probabilities) @ features.T
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(2), features @ (targets - counts * probabilities)
        )
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _find_nearest_examples(index: BroadcastIndex, text: Column, k: int) -> Column:
    return_type = (
        f"array<struct<key: {index.key_type}, label: double, similarity: double>>"
    )
    return apply_sliced_udf(
        lambda texts: index.in_task.nearest(k, texts),
        return_type,
        text,
        limit=TEXT_BYTES,
        fill=True,
    )


def _weighted_vote(evidence: Column) -> Column:
    toxic_weight = F.aggregate(
        evidence, F.lit(0.0), lambda acc, x: acc + x["label"] * x["similarity"] ** 2
    )
    return toxic_weight / F.aggregate(
        evidence, F.lit(ABSTENTION_WEIGHT), lambda acc, x: acc + x["similarity"] ** 2
    )


def _select_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_examples: int,
) -> DataFrame:
    key_labels_df = labels.select(
        column(key).alias("key"), column(label).try_cast("double").alias("label")
    )
    key_labels_df = (
        key_labels_df.where("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
    )
    sampled_df = F.broadcast(
        key_labels_df.orderBy(F.xxhash64("key"), "key").limit(max_examples)
    )
    labelled_df = docs.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    ).join(sampled_df, "key")
    agg_exprs = (
        F.min("key").alias("key"),
        F.avg("label").alias("label"),
        F.first("text").alias("text"),
    )
    deduplicated_df = labelled_df.groupBy(text_digest("text").alias("digest")).agg(
        *agg_exprs
    )
    clustered_df = find_near_duplicates(materialize(deduplicated_df), "key").select(
        *deduplicated_df.columns, "class_size"
    )
    return materialize(
        clustered_df.repartition(get_parallelism(docs.sparkSession), "digest")
    )


def _label_counts() -> list[Column]:
    """Count ``toxic`` and ``clean`` examples, once per near-duplicate cluster. Rounding removes summation-order noise."""
    fractions = {"toxic": F.col("label"), "clean": 1 - F.col("label")}
    return [
        F.round(F.sum(fraction / F.col("class_size")), 6).alias(name)
        for name, fraction in fractions.items()
    ]


def _select_terms(
    examples: DataFrame, settings: KnnConfig
) -> tuple[pa.BinaryArray, int]:
    """Return all terms (discriminative first, then by descending document frequency) and the discriminative count."""

    def get_distinct_words(texts: pa.Array) -> pa.ListArray:
        words = _tokenize(texts)
        vocabulary = words.values.unique()
        offsets, term_ids, _ = _term_counts(vocabulary, words)
        return to_list_array(offsets, vocabulary.take(term_ids))

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            coalesce_zero(count * F.log(F.try_divide(count, trials)))
            for count in (successes, trials - successes)
        )

    num_toxic, num_clean = (
        F.lit(count or 0.0) for count in examples.agg(*_label_counts()).first()
    )
    tokenized_df = examples.withColumn(
        "words", apply_sliced_udf(get_distinct_words, "array<binary>", F.col("text"))
    )
    postings_df = tokenized_df.select(
        "label", "class_size", F.explode("words").alias("word")
    )
    counts_df = postings_df.groupBy("word").agg(
        F.count("*").alias("holders"), *_label_counts()
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    total = num_toxic + num_clean
    doc_freq = toxic_freq + clean_freq
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, total - doc_freq
    )
    meets_odds_ratio = toxic_freq * (
        num_clean - clean_freq
    ) >= settings.min_odds_ratio * clean_freq * (num_toxic - toxic_freq)
    is_significant = (
        F.round(2 * (alt_log_likelihood - log_likelihood(num_toxic, total)), 6)
        >= settings.min_association
    )
    flagged_df = counts_df.select(
        "word", "holders", (meets_odds_ratio & is_significant).alias("telling")
    )
    terms_df, metrics = store_and_observe(
        materialize,
        flagged_df,
        postings=coalesce_zero(F.sum("holders")),
        telling=F.count_if("telling"),
    )
    if metrics["postings"] > settings.max_postings:
        raise ValueError(
            f"The index needs {metrics['postings']} postings: lower max_examples or raise max_postings"
        )
    sorted_terms = terms_df.toArrow().sort_by(
        [("telling", "descending"), ("holders", "descending"), ("word", "ascending")]
    )
    return sorted_terms["word"].combine_chunks().cast(pa.binary()), metrics["telling"]


def _compute_idf(docs: DataFrame, text: str, terms: pa.BinaryArray) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        slices = iter_slices(batch["text"], limit=TEXT_BYTES)
        return sum(
            np.bincount(_term_counts(terms, _tokenize(texts))[1], minlength=len(terms))
            for (texts,) in slices
        )

    doc_freqs = sum_over_batches(
        docs.select(sanitize_text(text).alias("text")), count_doc_freqs, (len(terms),)
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _build_index(
    examples: DataFrame,
    terms: pa.BinaryArray,
    num_discriminative: int,
    term_weights: np.ndarray,
) -> ExampleIndex:
    """Index one text per key. Sorting by leading terms puts similar examples in one block, tightening block-max bounds.

    Texts are collected to the driver as compressed term counts, which are much smaller than their TF-IDF weights.
    """

    def encode_term_counts(texts: pa.Array) -> pa.StructArray:
        offsets, term_ids, counts = _term_counts(terms, _tokenize(texts))
        spans = list(map(slice, offsets, offsets[1:]))
        pairs = (
            np.array([np.diff(term_ids[span], prepend=0), counts[span]], np.int32)
            for span in spans
        )
        return to_struct_array(
            size=np.diff(offsets),
            first=pa.array(
                [term_ids[span][:4].tolist() for span in spans], pa.list_(pa.int32())
            ),
            counts=pa.array(
                (zstandard.compress(pair.tobytes()) for pair in pairs), pa.binary()
            ),
        )

    encoded = apply_sliced_udf(
        encode_term_counts,
        "struct<size: long, first: array<int>, counts: binary>",
        F.col("text"),
        limit=TEXT_BYTES,
    )
    non_empty_df = examples.select(
        "key", "digest", "label", encoded.alias("terms")
    ).where("terms.size > 0")
    first_by_digest = F.min_by(
        F.struct("digest", "label", "terms.size", "terms.first", "terms.counts"),
        "digest",
    ).alias("one")
    deduplicated_df = (
        non_empty_df.groupBy("key").agg(first_by_digest).select("key", "one.*")
    )
    table = deduplicated_df.withColumn(
        "profile", F.col("first").cast("string")
    ).toArrow()
    order = pc.sort_indices(table, [("profile", "ascending"), ("digest", "ascending")])
    compressed_counts = table["counts"]
    table = table.select(["key", "label", "size"]).take(order)
    sizes = table["size"].to_numpy()
    offsets = counts_to_offsets(sizes)
    term_ids = np.empty(offsets[-1], np.int32)
    weights = np.empty(offsets[-1])
    for i, span in zip(order.to_pylist(), map(slice, offsets, offsets[1:])):
        deltas, counts = np.frombuffer(
            zstandard.decompress(compressed_counts[i].as_py()), np.int32
        ).reshape(2, -1)
        _, term_ids[span], weights[span] = _normalized_tfidf(
            term_weights, np.array([0, len(deltas)]), np.cumsum(deltas), counts
        )
    row_indices = np.repeat(
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
    )
    index = BlockMaxIndex(row_indices, term_ids, weights, len(terms))
    return ExampleIndex(
        terms,
        num_discriminative,
        term_weights,
        index,
        table["key"].combine_chunks(),
        table["label"].to_numpy(),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _term_counts(
    terms: pa.BinaryArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's term frequencies in CSR form: row offsets, term ids and counts."""
    dict_encoded = words.values.dictionary_encode()
    code_to_term_id = np.full(len(dict_encoded.dictionary) + 1, len(terms))
    code_to_term_id[
        pc.index_in(terms, dict_encoded.dictionary).fill_null(-1).to_numpy()
    ] = np.arange(len(terms))
    term_ids = code_to_term_id[dict_encoded.indices.to_numpy()]
    matched_positions = np.flatnonzero(term_ids < len(terms))
    row_indices = np.searchsorted(words.bounds, matched_positions, "right") - 1
    row_term_keys, counts = np.unique(
        row_indices << 32 | term_ids[matched_positions], return_counts=True
    )
    return (
        np.searchsorted(row_term_keys >> 32, np.arange(len(words.bounds))),
        row_term_keys & 0xFFFFFFFF,
        counts,
    )


def _vectorize_texts(
    terms: pa.BinaryArray, term_weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    return _normalized_tfidf(term_weights, *_term_counts(terms, _tokenize(texts)))


def _normalized_tfidf(
    term_weights: np.ndarray,
    offsets: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    weights = (1 + np.log(counts)) * term_weights[term_ids]
    row_indices = offsets_to_row_indices(offsets)
    return (
        offsets,
        term_ids,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )

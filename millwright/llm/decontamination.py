"""Detect passages from evaluation benchmarks in a training corpus.

Benchmark n-grams are indexed in Wu-Manber tables that are shipped to the executors, so the corpus is never shuffled.
A benchmark too large to ship at once is searched in parts, with the same result. Each additional part rescans the
texts and materializes only its hits, which are merged and joined back once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    expand_counts,
    spans_by_row,
    merge_spans,
)
from millwright.llm.expressions import (
    SPANS_SCHEMA,
    total_span_length,
    text_digest,
    sanitize_text,
    merge_overlapping_spans,
)
from millwright.llm.tables import unused_column_name, left_join_as_struct, with_offsets
from millwright.llm.texts import NOT_ALPHANUMERIC, apply_sliced_udf, split_words
from millwright.llm.wu_manber import WuManber
from millwright.session import register_module_by_value
from millwright.workspace import materialize

register_module_by_value(__name__)

# Benchmark text per part. Its search tables use about twelve times this much memory.
PART_BYTES = 8 * 2**20

SEARCH_BYTES = 4 * 2**20

_MATCH_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag benchmark overlap, adding ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    Text is split into words on non-alphanumeric ASCII characters, and only A to Z are lowercased.
    An n-gram is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. Words inside a
    matching n-gram are hits: ``hit_spans`` holds their positions, and ``item_ids`` the matched items as sorted,
    distinct strings. A document is contaminated if it has hits and they make up at least ``min_share`` of its words.

    Null text in either table has no words. An item with a null id still matches but is not listed, and duplicate
    items count once. Documents are searched independently and in full, regardless of length. Existing columns with
    the names above are overwritten, and all others are preserved. Empty input produces no rows, and an empty
    benchmark matches nothing.
    """
    parts = _split_benchmark(benchmark, item_key, item_text, part_bytes)
    first_part_matches = _search(next(parts), window, text)
    hit_dfs = [
        _materialize_hits(docs, text, _search(items, window, text)) for items in parts
    ]
    spans = F.array().cast(SPANS_SCHEMA)
    item_ids = F.array().cast("array<string>")
    temp_cols = []
    if hit_dfs:
        docs, joined_col = left_join_as_struct(
            docs, _merge_hits(hit_dfs), digest=text_digest(text)
        )
        spans = F.coalesce(F.col(joined_col)["spans"], spans)
        item_ids = F.coalesce(F.col(joined_col)["item_ids"], item_ids)
        temp_cols.append(joined_col)
    match_col = unused_column_name(docs)
    matches = F.col(match_col)
    hit_columns = {
        "n_words": matches["n_words"],
        "hit_spans": merge_overlapping_spans(F.concat(spans, matches["spans"])),
        "item_ids": F.sort_array(
            F.array_compact(F.array_union(item_ids, matches["item_ids"]))
        ),
    }
    docs = (
        docs.withColumn(match_col, first_part_matches)
        .withColumns(hit_columns)
        .drop(match_col, *temp_cols)
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.try_divide("n_hit", "n_words") >= min_share
    )
    return docs.withColumn("n_hit", total_span_length(F.col("hit_spans"))).withColumn(
        "contaminated", is_contaminated
    )


def _search(items: pa.Table, window: int, text: str) -> Column:
    return apply_sliced_udf(
        _WindowIndex(items, window).search,
        _MATCH_SCHEMA,
        sanitize_text(text),
        limit=SEARCH_BYTES,
    )


def _materialize_hits(docs: DataFrame, text: str, search_expr: Column) -> DataFrame:
    """Materialize one part's hits, keyed by text ``digest``, so that no task loads the tables of several parts."""
    hits = docs.select(
        text_digest(text).alias("digest"), search_expr.alias("found")
    ).filter(F.size("found.spans") > 0)
    return materialize(
        hits.select("digest", "found.spans", "found.item_ids").dropDuplicates(
            ["digest"]
        )
    )


def _merge_hits(hit_dfs: list[DataFrame]) -> DataFrame:
    """Merge the parts' hits by digest. Each part has at most one row per digest, even for duplicate texts."""
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    return reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*aggregations)


def _split_benchmark(
    benchmark: DataFrame, key: str, text: str, part_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items as Arrow tables that exceed ``part_bytes`` by at most one item."""
    items = benchmark.select(
        column(key).cast("string").alias("id"), sanitize_text(text).alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "id", "text")).cast("bigint")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_offsets(items, ["id", text_digest("text")], offset=item_bytes)
    )
    for start in range(0, total_bytes, part_bytes):
        yield items_with_offsets.filter(
            F.col("offset").between(start, start + part_bytes - 1)
        ).toArrow()


class _WindowIndex:
    """Index of benchmark n-grams. Each length has its own tables, so short items do not slow down other searches."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        self.item_ids = items["id"].combine_chunks()
        self.vocabulary = words.values.unique()
        word_ids = words.ids_in(self.vocabulary)
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window)
        self.tables: list[tuple[WuManber, pa.ListArray]] = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx, offset = expand_counts(
                np.where(lengths == length, word_counts - length + 1, 0)
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                words.bounds[item_idx] + offset
            ]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            self.tables.append(
                (
                    WuManber(patterns),
                    self._item_lists(pattern_idx.ravel(), item_idx, len(patterns)),
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        word_ids = words.ids_in(self.vocabulary)
        spans = [np.zeros((2, 0), np.int64)]
        doc_item_pairs = [np.zeros((2, 0), np.int64)]
        for matcher, pattern_items in self.tables:
            starts, pattern_idx = matcher.search(word_ids)
            doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = starts + matcher.length <= words.bounds[doc_idx + 1]
            spans.append(np.stack([starts, starts + matcher.length])[:, within_doc])
            doc_idx, pattern_idx = np.divmod(
                np.unique(
                    doc_idx[within_doc] * len(pattern_items) + pattern_idx[within_doc]
                ),
                len(pattern_items),
            )
            items = pattern_items.take(pattern_idx)
            doc_item_pairs.append(
                np.stack(
                    [
                        doc_idx[items.value_parent_indices().to_numpy()],
                        items.flatten().to_numpy(),
                    ]
                )
            )
        spans = np.hstack(spans)
        items = self._item_lists(*np.hstack(doc_item_pairs), len(texts))
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=spans_by_row(
                words.bounds, *merge_spans(*spans[:, np.argsort(spans[0])])
            ),
            item_ids=pa.ListArray.from_arrays(
                items.offsets, self.item_ids.take(items.values)
            ),
        )

    def _item_lists(
        self, group_idx: np.ndarray, item_idx: np.ndarray, num_groups: int
    ) -> pa.ListArray:
        """Return the distinct item indices in each group."""
        stride = len(self.item_ids) + 1
        group_idx, item_idx = np.divmod(
            np.unique(group_idx * stride + item_idx), stride
        )
        return to_list_array(
            np.searchsorted(group_idx, np.arange(num_groups + 1)), item_idx
        )

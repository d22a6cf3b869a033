"""Inverted index from aligned token pairs to the documents containing them, for mapping one vocabulary to another.

Texts are tokenized once, and individual alignment links are never materialized as rows:

1. Each task numbers its documents and splits them into segments. The bitmaps of a segment's chunks are merged and
   written as one row per pair, with document and link counts.
2. Segments are disjoint, so summing those counts gives the corpus totals.
3. The totals are joined to the postings, repartitioned by segment and attributed to the documents whose bits are set.

Even a frequent pair has only one row per segment, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joblens import scratch
from joblens.llm import alignment
from joblens.llm.alignment import Aligner, TokenizerPair
from joblens.llm.batches import byte_lengths, compute_chunk_bounds
from joblens.llm.bitmaps import SEGMENT_SLOTS, Bitmaps

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

_PAIR_KEYS = ["a_id", "b_id"]
_POSTING_FIELDS = dict(
    segment="long",
    a_id="int",
    b_id="int",
    documents="long",
    links="long",
    planes="binary",
)
_ID_BITS = 23
# Flush a segment early once its bitmaps exceed this many words, to bound task memory.
_SEGMENT_WORDS = 1 << 21
# Overhead added to each row's size so that a chunk of short texts fits in one segment.
_BYTES_PER_ROW = 4 * alignment.CHUNK_BYTES // SEGMENT_SLOTS


@dataclass(frozen=True)
class PairIndex:
    """Inverted index of token pairs, stored as three tables.

    - ``documents``: ``doc_id``, a unique ``position``, and the retained alignment columns.
    - ``postings``: the bit ``planes`` per ``segment`` (identified by its first position) and pair ``(a_id, b_id)``.
    - ``pairs``: corpus-wide ``documents`` and ``links`` counts per pair. ``is_best`` flags the pairs with the highest
      document frequency for their ``a_id``, including ties.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    def scored_documents(self) -> DataFrame:
        """Return each document with its ``n_best`` and ``count_sum`` scores.

        ``n_best`` counts its links whose pair is flagged ``is_best``, and ``count_sum`` sums the document frequency
        of each link's pair. Both are 0 for a document without tokens.
        """
        scores = self.pairs.select(*_PAIR_KEYS, "documents", "is_best")
        joined = (
            self.postings.join(scores, _PAIR_KEYS)
            .drop(*_PAIR_KEYS)
            .repartition("segment")
            .sortWithinPartitions("segment")
        )
        partial_sums = joined.mapInArrow(
            _score_postings, "position long, n_best long, count_sum long"
        )
        totals = partial_sums.groupBy("position").agg(
            *[F.sum(name).alias(name) for name in partial_sums.columns[1:]]
        )
        return (
            self.documents.join(totals, "position", "left")
            .fillna(0, partial_sums.columns[1:])
            .drop("position")
        )

    def documents_linking(self, a_id: int, b_id: int) -> DataFrame:
        """Return the ``doc_id`` and ``links`` count of each document containing the given pair."""
        postings = self.postings.where((col("a_id") == a_id) & (col("b_id") == b_id))
        partial_sums = postings.select("segment", "planes").mapInArrow(
            _expand_postings, "position long, links long"
        )
        totals = partial_sums.groupBy("position").agg(F.sum("links").alias("links"))
        return (
            self.documents.select("position", "doc_id")
            .join(totals, "position")
            .drop("position")
        )


def build_pair_index(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    keep: Sequence[Column | str] = COUNT_COLUMNS,
) -> PairIndex:
    """Align and index every row of ``documents (doc_id, text)``; other columns are ignored.

    ``keep`` lists the columns to store per document, expressed over the fields of `TokenizerPair.align`. See that
    method for how null, empty and long texts are handled. Each row is a separate document, even if its id is null or
    duplicated. Empty input produces an empty index.
    """
    posting_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _POSTING_FIELDS.items()
    )
    schema = StructType.fromDDL(
        f"position long, doc_id long, {alignment.ALIGNMENT_SCHEMA}, {posting_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _index_batches(batches, Aligner(tokenizers)):
            yield from pa.concat_tables(
                [arrow_schema.empty_table(), table], promote_options="default"
            ).to_batches()

    position = monotonically_increasing_id().alias("position")
    texts = documents.select(
        position, col("doc_id").cast("long"), col("text").cast("string")
    )
    # Each task writes document and posting rows to one file, so their positions stay consistent if it is retried.
    indexed = texts.mapInArrow(index_partition, schema)
    staged = scratch.stage(
        indexed.select("position", "doc_id", *keep, *_POSTING_FIELDS)
    )
    postings = staged.where(isnotnull("segment"))
    totals = postings.groupBy(*_PAIR_KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    return PairIndex(
        documents=staged.where(isnotnull("position")).drop(*_POSTING_FIELDS),
        postings=postings.select("segment", *_PAIR_KEYS, "planes"),
        pairs=scratch.stage(totals.withColumn("is_best", is_best)),
    )


def _index_batches(
    batches: Iterator[pa.RecordBatch], aligner: Aligner
) -> Iterator[pa.Table]:
    """Yield document rows for each chunk and posting rows for each completed segment."""
    segment, parts = 0, []
    for chunk in _split_batches(batches, "text"):
        start = chunk["position"][0].as_py()
        is_full = (
            start + len(chunk) - segment > SEGMENT_SLOTS
            or sum(len(part.words) for part in parts) > _SEGMENT_WORDS
        )
        if parts and is_full:
            yield _build_posting_rows(segment, Bitmaps.merged(parts))
        if is_full or not parts:
            segment, parts = start, []
        aligned = aligner.align(chunk["text"].fill_null("").cast(pa.string()))
        pair_keys = aligned.a_ids.astype(np.int64) << _ID_BITS | aligned.b_ids
        parts.append(Bitmaps.of(pair_keys, start - segment + aligned.owners))
        document_rows = pa.Table.from_struct_array(aligned.fields)
        yield document_rows.append_column("position", chunk["position"]).append_column(
            "doc_id", chunk["doc_id"]
        )
    if parts:
        yield _build_posting_rows(segment, Bitmaps.merged(parts))


def _build_posting_rows(segment: int, bitmaps: Bitmaps) -> pa.Table:
    a_ids, b_ids = np.divmod(bitmaps.terms(), 1 << _ID_BITS)
    columns = [
        np.full(len(a_ids), segment),
        a_ids.astype(np.int32),
        b_ids.astype(np.int32),
    ]
    return pa.table(
        [*columns, bitmaps.documents(), bitmaps.occurrences(), bitmaps.to_binary()],
        list(_POSTING_FIELDS),
    )


def _score_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, "planes"):
        is_best, doc_freqs = (
            chunk[name].to_numpy(zero_copy_only=False)
            for name in ("is_best", "documents")
        )
        yield _sum_over_links(chunk, n_best=is_best, count_sum=doc_freqs)


def _expand_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, "planes"):
        yield _sum_over_links(chunk, links=np.ones(len(chunk), np.int64))


def _sum_over_links(postings: pa.RecordBatch, **values: np.ndarray) -> pa.RecordBatch:
    """Sum each array of per-posting ``values`` by document position, weighted by link count."""
    row_idx, slots, weights = Bitmaps.from_binary(postings["planes"]).postings()
    positions = pa.array(
        postings["segment"].to_numpy()[row_idx] + slots
    ).dictionary_encode()
    sums = {name: np.zeros(len(positions.dictionary), np.int64) for name in values}
    for name, value in values.items():
        np.add.at(sums[name], positions.indices.to_numpy(), weights * value[row_idx])
    return pa.record_batch({"position": positions.dictionary, **sums})


def _split_batches(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            compute_chunk_bounds(
                byte_lengths(batch[payload_col]) + _BYTES_PER_ROW, alignment.CHUNK_BYTES
            )
        ):
            yield batch.slice(start, stop - start)

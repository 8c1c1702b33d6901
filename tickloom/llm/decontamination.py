"""Detect exact and edited copies of benchmark items in training documents using seeding and local alignment.

Words are lowercased and stripped of punctuation before comparison. An item's rare n-grams serve as its seeds. Seeds
may skip single words in the item or the document, so they tolerate even an edit after every second word. Passages
around seeds are joined to the matching items, and each candidate pair is scored by Smith-Waterman alignment. Only a
Bloom filter of bounded size is broadcast, so the benchmark can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.alignment import GAP, MATCH, Alignment, align
from tickloom.llm.bloom import BloomFilter, build_bloom_filter
from tickloom.llm.frames import ResultColumnsFn, unique_column_name, with_lookup
from tickloom.llm.staging import stage, stored
from tickloom.llm.tasks import iter_chunk_slices, sanitize_text, add_computed_columns
from tickloom.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
)

_NOT_ALPHANUMERIC = r"[^\pL\pN]+"
_DOCUMENT_KEYS = ("doc_id", "text_hash")
# The seed Bloom filter is probed several times per corpus word, and each false positive extracts a needless passage.
_SPARE_FILTER_BITS = 5


@dataclass(frozen=True)
class MatchingSettings:
    """A seed is an n-gram of ``seed_words`` words whose corpus frequencies multiply to at most ``max_chance``.

    Rarity is based on unigram frequencies, so a seed stays rare however often its item has leaked. An item's
    ``min_seeds`` rarest n-grams are always seeds, as is the rarest in every window of ``enough_words`` words. A match
    must score at least as high as a verbatim copy of ``min_similarity`` of the item, with that length clamped between
    ``min_words`` and ``enough_words``. A verbatim run of ``enough_words`` words is therefore never missed. An item
    shorter than ``min_words`` must match in full.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_seeds: int = 8
    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Word offsets of each skip-gram pattern. Shorter seeds are used only if rare or equal to a whole item."""
        full_shapes = [
            tuple(accumulate(steps, initial=0))
            for steps in product((1, 2), repeat=self.seed_words - 1)
        ]
        return [
            *full_shapes,
            *(tuple(range(size)) for size in range(1, self.seed_words)),
        ]


def flag_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchingSettings = MatchingSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of each matched ``item_id``, its ``similarity`` and its span.

    ``items`` must have ``item_id`` and ``text``. ``start`` and ``end`` are word offsets that count only words with a
    letter or digit. If an item matches more than once, the best match is reported, with ties going to the earliest.

    Null and empty texts are never flagged, and long texts are not truncated. Items with no id or no words match
    nothing, and items are deduplicated. Documents may have null ids or duplicates; every row is returned, and existing
    columns with the two output names are overwritten. An empty benchmark flags nothing; empty input returns no rows.
    """
    return _with_leaks(
        docs,
        items,
        settings,
        lambda leaks: {
            "contaminated": leaks.isNotNull(),
            "leaks": F.coalesce(leaks, F.array()),
        },
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchingSettings = MatchingSettings()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving all columns unchanged."""
    clean_col = unique_column_name(docs, "_clean")
    return (
        _with_leaks(docs, items, settings, lambda leaks: {clean_col: leaks.isNull()})
        .filter(clean_col)
        .drop(clean_col)
    )


def _with_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: MatchingSettings,
    result_fn: ResultColumnsFn,
) -> DataFrame:
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    texts = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()), sanitize_text()
    )
    return with_lookup(
        docs,
        _find_leaks(texts, items, settings),
        join_keys,
        lambda entry: result_fn(entry["leaks"]),
    )


@stored
def _find_leaks(
    texts: DataFrame, items: DataFrame, settings: MatchingSettings
) -> DataFrame:
    items = stage(_hash_items(items, settings))
    seeds = stage(_select_rare_seeds(items, texts, settings))
    passages = stage(
        _extract_passages(
            texts,
            build_bloom_filter(seeds.select("seed"), _SPARE_FILTER_BITS),
            _reach(items),
            settings,
        )
    )
    return _group_leaks_by_document(
        _align_candidates(_join_on_seeds(passages, seeds, items)), settings
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).folded(_NOT_ALPHANUMERIC)


def _seed_hashes(hashes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Hash the skip-gram starting at each position. The caller must discard those that cross text boundaries."""
    count = max(len(hashes) - shape[-1], 0)
    return hash_rows(hashes[offset : offset + count] for offset in shape)


def _hash_items(items: DataFrame, settings: MatchingSettings) -> DataFrame:
    """Compute each item's word hashes and its candidate seed hashes for every shape."""
    shape_cols = [f"shape_{index}" for index in range(len(settings.shapes))]

    def hash_words(texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts)
        hashes = words.hashes()[words.codes]
        columns = [to_list_array(hashes.view(np.int64), words.offsets)]
        for shape in settings.shapes:
            starts = words.window_starts(shape[-1] + 1)
            seeds = _seed_hashes(hashes, shape)[starts].view(np.int64)
            columns.append(to_list_array(seeds, np.searchsorted(starts, words.offsets)))
        return columns

    distinct_items = items.select("item_id", sanitize_text()).dropna().distinct()
    schema = ", ".join(f"{name} array<bigint>" for name in ("item_words", *shape_cols))
    hashed_items = add_computed_columns(
        distinct_items, F.col("text"), hash_words, schema
    )
    return hashed_items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "item_words",
        *shape_cols,
    )


def _count_words(texts: DataFrame, word_filter: Broadcast) -> DataFrame:
    """Return the count ``n`` of each ``word`` passing the Bloom filter. The null word holds the corpus total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                hashes = words.hashes()
                hits = word_filter.value.find(hashes)
                yield pa.record_batch(
                    {"word": hashes[hits].view(np.int64), "n": words.counts()[hits]}
                )
                yield pa.record_batch(
                    {"word": pa.nulls(1, pa.int64()), "n": [len(words.codes)]}
                )

    return (
        texts.select("text")
        .mapInArrow(count_partition, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, settings: MatchingSettings
) -> DataFrame:
    """Select each item's rare n-grams and return them as distinct (``item``, ``seed``) pairs."""
    hashes = F.arrays_zip(*items.drop("item", "item_id").columns)
    words = items.select(
        "item",
        F.size("item_words").alias("length"),
        F.posexplode(hashes).alias("offset", "at"),
    )
    words = words.withColumn("word", F.col("at.item_words"))
    word_counts = stage(_count_words(texts, build_bloom_filter(words.select("word"))))
    total_words = word_counts.filter("word IS NULL").agg(F.sum("n")).first()[0] or 0

    def build_candidate(shape_index: int, shape: tuple[int, ...]) -> Column:
        """Build a candidate seed struct. ``log_chance`` is null if any of its words is missing from the corpus."""
        log_frequency = F.log((F.col("n") + 1) / (total_words + 1))
        item_window = Window.partitionBy("item").orderBy("offset")
        return F.struct(
            F.lit(shape_index).alias("shape"),
            F.lit(len(shape)).alias("size"),
            F.col(f"at.shape_{shape_index}").alias("seed"),
            sum(
                F.lead(log_frequency, offset).over(item_window) for offset in shape
            ).alias("log_chance"),
        )

    shape_window = Window.partitionBy("item", "shape")
    offset_window = shape_window.orderBy("offset")
    lookahead = max(settings.enough_words - settings.seed_words, 0)
    run_window = offset_window.rangeBetween(0, lookahead)
    log_prob = F.col("log_chance")
    is_among_rarest = f"size = least(length, {settings.seed_words}) AND (rank <= {settings.min_seeds} OR rarest_in_a_run)"
    return (
        words.join(word_counts, "word", "left")
        .withColumn(
            "candidates",
            F.array(
                *(
                    build_candidate(*indexed_shape)
                    for indexed_shape in enumerate(settings.shapes)
                )
            ),
        )
        .select("item", "length", "offset", F.inline("candidates"))
        .filter(log_prob.isNotNull())
        .withColumn(
            "rank", F.row_number().over(shape_window.orderBy("log_chance", "offset"))
        )
        .withColumn(
            "lowest_in_run",
            F.when(
                F.count("*").over(run_window) > lookahead,
                F.min(log_prob).over(run_window),
            ),
        )
        .withColumn(
            "rarest_in_a_run",
            log_prob
            == F.max("lowest_in_run").over(offset_window.rangeBetween(-lookahead, 0)),
        )
        .filter(f"log_chance <= {math.log(settings.max_chance)} OR ({is_among_rarest})")
        .select("item", "seed")
        .distinct()
    )


def _max_alignment_span(item_words: Column) -> Column:
    """Return an upper bound on the passage words that a positive-scoring alignment of the item can span."""
    return F.size(item_words) * (1 + MATCH // -GAP)


def _reach(items: DataFrame) -> int:
    return items.agg(F.max(_max_alignment_span(F.col("item_words")))).first()[0] or 0


def _find_candidate_seeds(
    hashes: np.ndarray,
    offsets: np.ndarray,
    seed_filter: BloomFilter,
    settings: MatchingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of skip-grams that lie within one text and pass the filter, sorted by position."""
    positions, hit_hashes = [], []
    for shape in settings.shapes:
        shape_hashes = _seed_hashes(hashes, shape)
        hits = seed_filter.find(shape_hashes)
        positions.append(
            hits[hits + shape[-1] < offsets[np.searchsorted(offsets, hits, "right")]]
        )
        hit_hashes.append(shape_hashes[positions[-1]])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(hit_hashes)[order]


def _extract_passages(
    texts: DataFrame, seed_filter: Broadcast, max_span: int, settings: MatchingSettings
) -> DataFrame:
    """Extract the passages within ``max_span`` words of a candidate seed, with their seeds and seed positions.

    Each passage holds the seeds from one bucket of ``max_span`` words, which bounds its size even in seed-dense text.
    """

    def extract_from_chunk(chunk: pa.Array) -> list[pa.Array]:
        words = _tokenize(chunk)
        hashes = words.hashes()[words.codes]
        hits, hit_hashes = _find_candidate_seeds(
            hashes, words.offsets, seed_filter.value, settings
        )
        doc_indices = np.searchsorted(words.offsets, hits, "right") - 1
        positions = hits - words.offsets[doc_indices]

        first_hits = np.flatnonzero(
            np.diff(doc_indices, prepend=-1)
            | np.diff(positions // max(max_span, 1), prepend=-1)
        )
        hit_offsets = np.append(first_hits, len(hits))
        doc_indices = doc_indices[first_hits]
        starts = np.maximum(positions[first_hits] - max_span, 0)
        lengths = (
            np.minimum(
                positions[hit_offsets[1:] - 1] + max_span, words.lengths[doc_indices]
            )
            - starts
        )
        word_indices = concat_ranges(words.offsets[doc_indices] + starts, lengths)
        columns = {
            "start": pa.array(starts),
            "words": to_list_array(
                hashes[word_indices].view(np.int64), lengths_to_offsets(lengths)
            ),
            "seeds": to_list_array(hit_hashes.view(np.int64), hit_offsets),
            "places": to_list_array(positions, hit_offsets),
        }
        passages = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return [
            to_list_array(
                passages, np.searchsorted(doc_indices, np.arange(len(words.offsets)))
            )
        ]

    schema = "passages array<struct<start: bigint, words: array<bigint>, seeds: array<bigint>, places: array<bigint>>>"
    return (
        add_computed_columns(texts, F.col("text"), extract_from_chunk, schema)
        .select(*_DOCUMENT_KEYS, F.inline("passages"))
        .withColumn("passage", F.monotonically_increasing_id())
    )


def _join_on_seeds(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Join items to passages on shared seeds, trimming each passage to the range an alignment could cover."""
    max_span = _max_alignment_span(F.col("item_words"))
    return (
        passages.select(
            "passage", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place")
        )
        .join(seeds, "seed")
        .groupBy("passage", "item")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
        .join(passages, "passage")
        .join(items, "item")
        .withColumn("origin", F.greatest("start", F.col("first_place") - max_span))
        .withColumn("skipped", (F.col("origin") - F.col("start")).cast("int"))
        .withColumn(
            "length", (F.col("last_place") + max_span - F.col("origin")).cast("int")
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "item_id",
            "origin",
            "item_words",
            "slice(words, skipped + 1, length) AS words",
        )
    )


def _align_candidates(pairs: DataFrame) -> DataFrame:
    def align_pairs(sequence_pairs: pa.ListArray) -> np.ndarray:
        flattened = sequence_pairs.flatten()
        sequences = np.split(
            flattened.flatten().to_numpy(),
            lengths_to_offsets(flattened.value_lengths().to_numpy())[1:-1],
        )
        return np.array(list(map(align, sequences[0::2], sequences[1::2]))).T

    schema = ", ".join(f"{name} bigint" for name in Alignment._fields)
    return add_computed_columns(
        pairs, F.array("item_words", "words"), align_pairs, schema
    )


def _group_leaks_by_document(
    alignments: DataFrame, settings: MatchingSettings
) -> DataFrame:
    item_length = F.size("item_words")
    required_words = F.greatest(
        item_length * settings.min_similarity, F.lit(settings.min_words)
    )
    span_cols = [
        (F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return (
        alignments.filter(
            F.col("score")
            >= MATCH
            * F.least(required_words, item_length, F.lit(settings.enough_words))
        )
        .groupBy(*_DOCUMENT_KEYS, "item_id")
        .agg(
            F.min(
                F.struct(
                    (-F.col("score") / (MATCH * item_length)).alias("cost"), *span_cols
                )
            ).alias("best")
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "struct(item_id, -best.cost AS similarity, best.start, best.end) AS leak",
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )

"""Executor-side logic of a boosting pass: each task sums its partition's gradients for every growing tree.

Gradients are rounded to multiples of 2**-20, so float64 sums are exact for up to eight billion rows. Rows are sampled
by a hash of their ID columns. Training results therefore do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tickloom.models.trees import NO_SPLIT, BoostingParams, Splits
from tickloom.models.workers import prepare_worker

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 2.0**20
# The multipliers of the SplitMix64 finaliser.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Minimum rows per cell for accumulating two features in one joint histogram.
ROWS_PER_JOINT_CELL = 2
# Maximum leaf combinations for trees accumulated in one scan; more would not fit in the CPU cache.
TEAM_COMBINATIONS = 48
# Up to this many leaves, splitting per-leaf row bitmaps is cheaper than looking up each row's split.
BITMAP_LEAVES = 128
# Chunk size for chained array operations, small enough to stay in the per-core cache.
STRETCH_ROWS = 16_384
# If a tree samples less than this fraction of a block, its rows are first copied into contiguous arrays.
SPARSE_SHARE = 0.66
# Held-out scores that differ only in this many low bits share a bucket.
SCORE_RANGE_BITS = 17
# Below this many scores, sorting is cheaper than scanning the bucket's full range.
FEW_SCORES = 10_000

# A tree's row sampling seed and fraction.
SampleSpec = tuple[int, float]
# A columnar batch of rows sorted by ``part`` (fold): ``bins`` (features x rows), ``target``, ``key`` and ``part``,
# plus margins keyed by model index and cached sample bitmaps keyed by SampleSpec.
Block = dict[str | int | SampleSpec, np.ndarray]
Levels = Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
# Returns each row's leaf index for a given tree.
LeafLocator = Callable[[Levels], np.ndarray]
# Aggregation key (model, kind, index), where kind is TREE for a growing tree or SCORES for a held-out score bucket.
HistogramKey = tuple[int, int, int]
TREE, SCORES = 0, 1
# Per model: the splits of each growing tree, and (negatives, positives, concordant pairs) for each score bucket.
PassResults = dict[int, tuple[list[Splits], list[tuple[float, float, float]]]]


class GrowingTree(NamedTuple):
    levels: Levels
    leaves: int
    features: np.ndarray
    row_seed: int


class PassRequest(NamedTuple):
    """One model's work for a pass. ``finished`` holds the trees and leaf values not yet added to the cached margins.

    ``draws`` holds the sample specs of the trees that may grow before the next margin update.
    """

    finished: Sequence[tuple[Levels, np.ndarray]]
    growing: Sequence[GrowingTree]
    settings: BoostingParams
    held_out: int | None
    validate: bool
    draws: Sequence[SampleSpec] = ()


def with_trees_added(
    blocks: Iterable[Block], requests: Mapping[int, PassRequest]
) -> Iterator[Block]:
    """Yield blocks with updated margins and sample bitmaps, dropping entries that are no longer requested."""
    prepare_worker()
    sample_specs = {spec for request in requests.values() for spec in request.draws}
    for block in blocks:
        locate_leaves = make_leaf_locator(block["bins"])
        margins = {
            model: _compute_margins(block[model], request, locate_leaves)
            for model, request in requests.items()
        }
        bitmaps = {
            spec: (
                block[spec]
                if spec in block
                else np.packbits(_is_drawn(block["key"], *spec))
            )
            for spec in sample_specs
        }
        yield {
            name: values for name, values in block.items() if isinstance(name, str)
        } | margins | bitmaps


def sum_gradients(
    blocks: Iterable[Block], requests: Mapping[int, PassRequest], bins: int
) -> Iterator[tuple[HistogramKey, np.ndarray]]:
    prepare_worker()
    # Complex values let one addition accumulate both the gradient (real) and the Hessian (imaginary).
    histograms = {
        model: [
            np.zeros((tree.leaves, len(tree.features), bins), complex)
            for tree in request.growing
        ]
        for model, request in requests.items()
    }
    scores = {model: [np.zeros(0, np.int32)] for model in requests}
    for block in blocks:
        locate_leaves = make_leaf_locator(block["bins"])
        # Cache the masks, since all folds of a model sample the same rows.
        get_mask = cache(partial(_get_sample_mask, block))
        for model, request in requests.items():
            margins = _compute_margins(block[model], request, locate_leaves)
            held_out = _get_part_slice(block["part"], request.held_out)
            if request.validate:
                quantized_scores = np.rint(STEPS * _sigmoid(margins[held_out])).astype(
                    np.int32
                )
                scores[model].append(2 * quantized_scores + block["target"][held_out])
            sample_masks = [
                get_mask(tree.row_seed, request.settings.row_share)
                for tree in request.growing
            ]
            _accumulate_block(
                histograms[model],
                request.growing,
                sample_masks,
                block,
                margins,
                held_out,
                locate_leaves,
            )
    for model in requests:
        for index, histogram in enumerate(histograms[model]):
            yield (model, TREE, index), histogram[..., None].view(float)
        score_counts = np.stack(
            np.unique(np.concatenate(scores[model]), return_counts=True), dtype=np.int32
        )
        bucket_ids, offsets = np.unique(
            score_counts[0] >> SCORE_RANGE_BITS, return_index=True
        )
        for index, bucket_counts in zip(
            bucket_ids.tolist(), np.split(score_counts, offsets[1:], axis=1)
        ):
            yield (model, SCORES, index), bucket_counts


def conclude(
    sums: Iterable[tuple[HistogramKey, np.ndarray]],
    settings: Mapping[int, BoostingParams],
) -> Iterator[tuple[HistogramKey, tuple]]:
    """Merge partial sums by key, then yield the best splits per tree and the AUC statistics per score bucket."""
    histograms, score_counts = {}, {}
    for key, partial_sum in sums:
        if key[1] == TREE:
            histograms[key] = histograms.get(key, 0) + partial_sum
        else:
            chunks = score_counts.setdefault(key, [])
            chunks.append(partial_sum)
            if sum(chunk.shape[1] for chunk in chunks) > 2 << SCORE_RANGE_BITS:
                chunks[:] = [_merge_score_counts(*chunks)]
    for key, histogram in histograms.items():
        yield key, settings[key[0]].best_splits(histogram)
    for key, chunks in score_counts.items():
        encoded_scores, counts = np.concatenate(chunks, axis=1)
        indices = encoded_scores % (1 << SCORE_RANGE_BITS)
        if len(indices) < FEW_SCORES:
            indices = 2 * np.unique(indices >> 1, return_inverse=True)[1] + (
                indices & 1
            )
        negatives, positives = (
            np.bincount(indices, counts, (indices.max() | 1) + 1).reshape(-1, 2).T
        )
        yield key, (
            negatives.sum(),
            positives.sum(),
            (positives * (negatives.cumsum() - negatives / 2)).sum(),
        )


def compute_roc_auc(bucket_stats: Sequence[tuple[float, float, float]]) -> float | None:
    """Return the ROC AUC from ascending score buckets, or None if a class is missing. Scores within 2**-20 may tie."""
    negatives, positives, concordant = np.reshape(bucket_stats, (-1, 3)).T
    num_pairs = negatives.sum() * positives.sum()
    return (
        float(
            (concordant + positives * (negatives.cumsum() - negatives)).sum()
            / num_pairs
        )
        if num_pairs
        else None
    )


def _merge_score_counts(*score_counts: np.ndarray) -> np.ndarray:
    """Sum counts by score. In each array, row 0 holds scores with the target in the lowest bit and row 1 holds counts."""
    encoded_scores, counts = np.concatenate(score_counts, axis=1)
    distinct, inverse = np.unique(encoded_scores, return_inverse=True)
    return np.stack([distinct, np.bincount(inverse, counts).astype(np.int64)])


def _get_part_slice(parts: np.ndarray, part: int | None) -> slice:
    return (
        slice(0, 0)
        if part is None
        else slice(np.count_nonzero(parts < part), np.count_nonzero(parts <= part))
    )


def iter_row_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + STRETCH_ROWS) for start in range(0, count, STRETCH_ROWS)
    )


def _compute_margins(
    cached_margins: np.ndarray, request: PassRequest, locate_leaves: LeafLocator
) -> np.ndarray:
    margins = cached_margins.copy() if request.finished else cached_margins
    leaf_assignments = [
        (locate_leaves(levels), leaf_values) for levels, leaf_values in request.finished
    ]
    for rows in iter_row_slices(len(margins)):
        for leaf_ids, leaf_values in leaf_assignments:
            margins[rows] += leaf_values.take(leaf_ids[rows], mode="clip")
    return margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins * 0.5)) * 0.5


def _compute_gradients(margins: np.ndarray, target: np.ndarray) -> np.ndarray:
    grad_hess = np.empty(len(margins), complex)
    for rows in iter_row_slices(len(margins)):
        prob = _sigmoid(margins[rows])
        for exact, rounded in (
            (prob - target[rows], grad_hess.real),
            (prob * (1 - prob), grad_hess.imag),
        ):
            exact *= STEPS
            np.multiply(np.rint(exact, out=exact), 1 / STEPS, out=rounded[rows])
    return grad_hess


def make_leaf_locator(bins: np.ndarray) -> LeafLocator:
    """Build a leaf locator that caches a row bitmap per (feature, threshold), since trees often reuse the same splits."""
    return partial(
        _assign_leaves,
        bins=bins,
        above=cache(lambda feature, threshold: np.packbits(bins[feature] > threshold)),
    )


def _assign_leaves(
    levels: Levels, bins: np.ndarray, above: Callable[[int, int], np.ndarray]
) -> np.ndarray:
    num_rows = bins.shape[1]
    bitmap_levels = [level for level in levels if len(level[0]) <= BITMAP_LEAVES]
    leaf_ids = _assign_leaves_by_bitmap(bitmap_levels, num_rows, above)
    for features, thresholds, right_leaf_ids in levels[len(bitmap_levels) :]:
        leaf_ids = leaf_ids.astype(np.min_scalar_type(right_leaf_ids[-1]), copy=False)
        parent_ids = leaf_ids.astype(np.intp)
        flat_indices = (features * np.intp(num_rows)).take(parent_ids, mode="clip")
        flat_indices += np.arange(num_rows)
        goes_right = bins.take(flat_indices, mode="clip") > thresholds.take(
            parent_ids, mode="clip"
        )
        leaf_ids += goes_right.view(np.uint8) * (
            right_leaf_ids.astype(leaf_ids.dtype).take(parent_ids, mode="clip")
            - leaf_ids
        )
    return leaf_ids


def _assign_leaves_by_bitmap(
    levels: Levels, count: int, above: Callable[[int, int], np.ndarray]
) -> np.ndarray:
    """Build a row bitmap per leaf, level by level, then decode each row's leaf index, most significant bit first."""
    bitmaps = [np.full(-(-count // 8), 255, np.uint8)]
    for features, thresholds, _ in levels:
        for leaf_id, split in enumerate(zip(features.tolist(), thresholds.tolist())):
            if split[1] != NO_SPLIT:
                bitmaps.append(bitmaps[leaf_id] & above(*split))
                bitmaps[leaf_id] ^= bitmaps[-1]
    leaf_ids = np.zeros(count, np.min_scalar_type(len(bitmaps) - 1))
    for bit in reversed(range((len(bitmaps) - 1).bit_length())):
        bitmaps, high_bitmaps, has_bit = (
            bitmaps[: 1 << bit],
            bitmaps[1 << bit :],
            np.zeros_like(bitmaps[0]),
        )
        for low, high in zip(bitmaps, high_bitmaps):
            has_bit |= high
            low |= high
        leaf_ids += leaf_ids
        leaf_ids += np.unpackbits(has_bit, count=count)
    return leaf_ids


def _accumulate_block(
    histograms: Sequence[np.ndarray],
    trees: Sequence[GrowingTree],
    sample_masks: Sequence[np.ndarray],
    block: Block,
    margins: np.ndarray,
    held_out: slice,
    locate_leaves: LeafLocator,
) -> None:
    """Accumulate a block's gradients into one model's tree histograms, excluding the ``held_out`` rows."""

    def drop_held_out(values: np.ndarray) -> np.ndarray:
        return (
            np.delete(values, held_out, axis=-1)
            if held_out.start < held_out.stop
            else values
        )

    def locate_train_leaves(levels: Levels) -> np.ndarray:
        return drop_held_out(locate_leaves(levels))

    bins = drop_held_out(block["bins"])
    gradients = _compute_gradients(
        drop_held_out(margins), drop_held_out(block["target"])
    )
    for group in _group_trees(histograms, len(gradients)):
        members = [
            (histograms[index], trees[index], drop_held_out(sample_masks[index]))
            for index in group
        ]
        if len(members) > 1:
            _accumulate_together(members, bins, gradients, locate_train_leaves)
        else:
            histogram, tree, sample_mask = members[0]
            _accumulate(
                histogram, tree, bins, gradients, sample_mask, locate_train_leaves
            )


def _group_trees(histograms: Sequence[np.ndarray], num_rows: int) -> list[list[int]]:
    """Group trees so that each group has few enough leaf combinations to use joint histograms."""
    groups: list[list[int]] = []
    for index in sorted(
        range(len(histograms)), key=lambda index: -len(histograms[index])
    ):
        max_combinations = min(
            num_rows / (ROWS_PER_JOINT_CELL * histograms[index].shape[2] ** 2),
            TEAM_COMBINATIONS,
        )
        for group in groups:
            if (
                math.prod(len(histograms[member]) + 1 for member in (*group, index))
                <= max_combinations
            ):
                group.append(index)
                break
        else:
            groups.append([index])
    return groups


def _accumulate(
    histogram: np.ndarray,
    tree: GrowingTree,
    bins: np.ndarray,
    gradients: np.ndarray,
    sample_mask: np.ndarray,
    locate_leaves: LeafLocator | None = None,
) -> None:
    """Accumulate the sampled rows. If few are excluded, routing those to a dummy leaf is cheaper than filtering."""
    locate_leaves = locate_leaves or make_leaf_locator(bins)
    if np.count_nonzero(sample_mask) >= SPARSE_SHARE * len(sample_mask):
        _accumulate_together(
            [(histogram, tree, sample_mask)], bins, gradients, locate_leaves
        )
    else:
        rows = np.flatnonzero(sample_mask)
        columns = [bins[feature].take(rows, mode="clip") for feature in tree.features]
        _scatter_add_gradients(
            histogram,
            locate_leaves(tree.levels).take(rows, mode="clip"),
            columns,
            gradients.take(rows, mode="clip"),
        )


def _accumulate_together(
    members: Sequence[tuple[np.ndarray, GrowingTree, np.ndarray]],
    bins: np.ndarray,
    gradients: np.ndarray,
    locate_leaves: LeafLocator,
) -> None:
    """Sum gradients once per leaf combination, then marginalize per tree. Unsampled rows go to a dummy leaf at index 0."""
    features = np.unique(np.concatenate([tree.features for _, tree, _ in members]))
    sizes = [tree.leaves + 1 for _, tree, _ in members]
    num_bins = members[0][0].shape[2]
    index_type = np.min_scalar_type(math.prod(sizes)).type
    group_ids = index_type(0)
    for (_, tree, sample_mask), size in zip(members, sizes):
        group_ids = group_ids * index_type(size) + (
            locate_leaves(tree.levels) + index_type(1)
        ) * sample_mask.view(np.uint8)
    sums = np.zeros((*sizes, len(features), num_bins), complex)
    _scatter_add_gradients(
        sums.reshape(-1, len(features), num_bins),
        group_ids,
        [bins[feature] for feature in features],
        gradients,
    )
    for axis, (histogram, tree, _) in enumerate(members):
        leaf_sums = sums.sum(
            axis=tuple(other for other in range(len(members)) if other != axis)
        )
        histogram += leaf_sums[1:, features.searchsorted(tree.features)]


def _scatter_add_gradients(
    histogram: np.ndarray,
    group_ids: np.ndarray,
    columns: Sequence[np.ndarray],
    gradients: np.ndarray,
) -> None:
    """Add each row's gradient to ``histogram[group, feature, bin]`` for every feature column."""
    num_groups, num_features, num_bins = histogram.shape
    index_type = np.min_scalar_type(num_groups * num_bins**2).type
    offsets = group_ids * index_type(num_bins)
    index_buffer = np.empty(len(gradients), np.intp)
    joint_indices = np.empty(len(gradients), offsets.dtype)

    def sum_by_cell(cell_indices: np.ndarray, *shape: int) -> np.ndarray:
        cells = np.zeros((num_groups, *shape), complex)
        index_buffer[:] = cell_indices
        np.add.at(cells.reshape(-1), index_buffer, gradients)
        return cells

    num_paired = (
        num_features // 2 * 2
        if len(gradients) >= ROWS_PER_JOINT_CELL * num_groups * num_bins**2
        else 0
    )
    # Multiplying by a vector of ones reduces a short axis as exactly as ``sum`` and several times faster.
    real_ones = np.ones(num_bins)
    complex_ones = np.ones(num_bins, complex)
    for feature in range(0, num_paired, 2):
        np.add(offsets, columns[feature], out=joint_indices)
        joint_indices *= index_type(num_bins)
        joint_indices += columns[feature + 1]
        joint_histogram = sum_by_cell(joint_indices, num_bins, num_bins)
        histogram[:, feature] += (
            joint_histogram.reshape(-1, num_bins) @ complex_ones
        ).reshape(num_groups, num_bins)
        histogram[:, feature + 1] += (real_ones @ joint_histogram.view(float)).view(
            complex
        )
    for feature in range(num_paired, num_features):
        histogram[:, feature] += sum_by_cell(offsets + columns[feature], num_bins)


def _get_sample_mask(block: Block, seed: int, share: float) -> np.ndarray:
    if (seed, share) in block:
        return np.unpackbits(block[seed, share], count=len(block["key"])).view(bool)
    return _is_drawn(block["key"], seed, share)


def _is_drawn(keys: np.ndarray, seed: int, share: float) -> np.ndarray:
    """Return a sample mask: True where the top 53 bits of a key's seeded hash, as a fraction, are below ``share``."""
    mask = np.empty(len(keys), bool)
    max_hash = np.uint64((math.ceil(share * 2**53) << 11) - 1)
    for rows in iter_row_slices(len(keys)):
        hashes = keys[rows] ^ np.uint64(seed)
        for multiplier in _MIXERS:
            hashes ^= hashes >> np.uint64(30)
            hashes *= multiplier
        np.less_equal(hashes, max_hash, out=mask[rows])
    return mask

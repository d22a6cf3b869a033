"""Build a packing plan from the length histogram alone (Krell et al., "Efficient Sequence Packing", 2021).

A *pattern* is a combination of lengths that fills a sequence exactly. Repeat counts for the patterns are fitted to the
histogram by non-negative least squares and rounded to the available pieces. Remaining pieces are packed with best-fit
decreasing. The cost depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, piece count) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

# There are about capacity^2 / 12 patterns of three pieces.
MAX_CAPACITY_FOR_TRIPLES = 8192

_STEPS_PER_ROUND = 150
_MIN_IMPROVEMENT = 0.01
_TOLERANCE = 1e-7


def plan_packing(histogram: np.ndarray, depth: int = 3) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to hold exactly ``histogram[n]`` pieces of length n.

    The capacity is the histogram's last index. Fitted patterns have up to ``depth`` pieces.
    """
    candidates = enumerate_exact_patterns(histogram, depth)
    # Weight residuals by length: short pieces are easy to place later, but long ones are not.
    repeats = fit_repeats(
        candidates, histogram, weights=np.arange(len(histogram)) / len(histogram)
    )
    plan, remaining = _round_repeats(candidates, repeats, histogram)
    return plan + pack_best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all ways to fill a sequence with up to ``depth`` observed lengths, as zero-padded rows of three."""
    capacity = len(histogram) - 1
    if depth not in (2, 3) or (depth == 3 and capacity > MAX_CAPACITY_FOR_TRIPLES):
        raise ValueError(
            f"Patterns have depth 2, or 3 up to a capacity of {MAX_CAPACITY_FOR_TRIPLES}"
        )
    is_present = np.append(True, histogram[1:] > 0)
    patterns = []
    for shortest in (
        np.flatnonzero(is_present[: capacity // 3 + 1]) if depth == 3 else [0]
    ):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        rows = np.column_stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(rows[is_present[rows].all(axis=1)])
    return np.vstack(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit non-negative repeat counts for ``patterns`` that minimise the weighted squared error against the histogram.

    The solution is sparse, so each round optimises a working set: the patterns in use plus a sample of those that
    would reduce the loss. It stops when no pattern would reduce the loss, or the improvement is negligible.
    """
    sq_weights = np.append(0, weights[1:] ** 2)
    rng = np.random.RandomState(0)
    repeats = np.zeros(len(patterns))
    residual = histogram.astype(float)
    loss = initial_loss = sq_weights @ residual**2
    while loss > _TOLERANCE * initial_loss:
        gain = (sq_weights * residual)[patterns].sum(axis=1)
        improving = np.flatnonzero(gain > 0)
        sampled = improving[
            np.argsort(rng.exponential(size=len(improving)) / gain[improving] ** 2)[
                : 2 * len(histogram)
            ]
        ]
        pairs = improving[patterns[improving, -1] == 0]
        working_set = np.unique(
            np.concatenate([np.flatnonzero(repeats), pairs, sampled])
        )
        repeats[working_set] = _run_projected_gradient_descent(
            patterns[working_set], repeats[working_set], histogram, sq_weights
        )
        residual = histogram - _count_length_usage(
            patterns[working_set], repeats[working_set], len(histogram)
        )
        loss, prev_loss = sq_weights @ residual**2, loss
        if loss > prev_loss * (1 - _MIN_IMPROVEMENT):
            break
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack with best-fit decreasing, batching sequences that share a pattern. Creates at most 3 patterns per length."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, num_sequences = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // copies)
            insort(
                bins,
                (free_space - copies * length, (*pattern, (length, copies)), num_used),
            )
            if num_used < num_sequences:
                insort(bins, (free_space, pattern, num_sequences - num_used))
            remaining -= num_used * copies
    plan: Counter[Pattern] = Counter()
    for _, pattern, num_sequences in bins:
        plan[pattern] += num_sequences
    del plan[()]
    return plan


def _count_length_usage(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns.T)


def _run_projected_gradient_descent(
    patterns: np.ndarray,
    initial: np.ndarray,
    histogram: np.ndarray,
    sq_weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, with per-pattern step sizes from the Hessian's row sums."""
    patterns = np.asfortranarray(patterns)
    curvature = (
        sq_weights
        * _count_length_usage(patterns, np.ones(len(patterns)), len(histogram))
    )[patterns].sum(axis=1)
    repeats = lookahead = initial
    for step in range(_STEPS_PER_ROUND):
        weighted_residual = sq_weights * (
            histogram - _count_length_usage(patterns, lookahead, len(histogram))
        )
        repeats, previous = (
            np.maximum(
                lookahead
                + sum(weighted_residual[lengths] for lengths in patterns.T) / curvature,
                0,
            ),
            repeats,
        )
        lookahead = repeats + (repeats - previous) * (step / (step + 3))
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Round down, then up by largest remainder while pieces remain. Return the plan and the leftover histogram."""
    plan: Counter[Pattern] = Counter()
    remaining = histogram.tolist()
    floored, fractional = np.divmod(repeats, 1)
    for target_counts, priority in (
        (floored, repeats),
        (np.ceil(fractional), fractional),
    ):
        for idx in np.argsort(-priority, kind="stable")[
            : np.count_nonzero(target_counts)
        ]:
            pattern = tuple(Counter(filter(None, patterns[idx].tolist())).items())
            num_sequences = min(
                int(target_counts[idx]),
                *(remaining[length] // copies for length, copies in pattern),
            )
            plan[pattern] += num_sequences
            for length, copies in pattern:
                remaining[length] -= num_sequences * copies
    return plan, np.array(remaining)

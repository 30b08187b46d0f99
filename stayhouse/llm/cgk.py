"""Approximate matching of word sequences under edit distance, using CGK embeddings and bit-sampling LSH.

The CGK embedding is a random walk over a sequence: each step emits the current word, and a random bit
derived from the step and the word decides whether to advance. The walks of two sequences a few edits
apart quickly realign after each edit, so their embeddings are close in Hamming distance.
See Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime", 2016, and Zhang and Zhang, "EmbedJoin", 2017.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stayhouse.llm.batches import sizes_to_offsets, ranges
from stayhouse.llm.words import WordHashes

# Items are bucketed into size classes. Windows longer than the largest span would only reduce recall.
SPANS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
SAMPLED_STEPS = 5
TABLES_PER_WALK = 8
RECALL_TRIALS = 1000

_WINDOW_BATCH_SIZE = 8192
_MARK_BITS = 18


def words_to_symbols(words: WordHashes) -> np.ndarray:
    """Map word hashes to odd 32-bit integers, reserving 0 for end-of-window padding."""
    return words.hashes.astype(np.uint32) | 1


def extract_windows(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row per start offset, holding `width` symbols followed by a padding zero."""
    windows = np.zeros((len(starts), width + 1), np.uint32)
    windows[:, :width] = sliding_window_view(symbols, width)[starts]
    return windows


def embed_windows(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the CGK embedding of every window, with one row per step and one column per window.

    Each step hashes the current symbol with an odd multiplier and advances if the product's top bit is set.
    Padding hashes to 0, so the walk stops there.
    """
    flat_windows = windows.ravel()
    positions = np.arange(len(windows)) * windows.shape[1]
    embeddings = np.empty((len(multipliers), len(windows)), np.uint32)
    for step_values, multiplier in zip(embeddings, multipliers):
        flat_windows.take(positions, out=step_values, mode="wrap")
        step_values *= multiplier
        positions += step_values >> 31
    return embeddings


class _LshTable:
    """LSH table of item windows, keyed by their embedding values at a few sampled steps."""

    def __init__(self, steps: np.ndarray, embeddings: np.ndarray, items: np.ndarray):
        self._steps = steps
        entries = np.unique(
            self._keys_of(embeddings).astype(np.uint64) << 32 | items.astype(np.uint64)
        )
        self._keys = (entries >> 32).astype(np.uint32)
        self._items = entries.astype(np.uint32)
        self._shift = 32 - max(_MARK_BITS, len(entries).bit_length() + 4)
        self._marks: np.ndarray | None = None

    def _keys_of(self, embeddings: np.ndarray) -> np.ndarray:
        return sum(embeddings[step] for step in self._steps)

    def collisions(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of window indices and item ids, one entry per collision."""
        if self._marks is None:
            self._marks = np.zeros(2 ** (32 - self._shift), bool)
            self._marks[self._keys >> self._shift] = True
        keys = self._keys_of(embeddings)
        window_indices = np.flatnonzero(
            self._marks.take(keys >> self._shift, mode="wrap")
        )
        left = self._keys.searchsorted(keys[window_indices])
        right = self._keys.searchsorted(keys[window_indices], "right")
        if (left == right).all():
            return window_indices[:0], self._items[:0]
        return (
            np.repeat(window_indices, right - left),
            self._items[ranges(left, right - left)],
        )


class SizeClassIndex:
    """LSH index for items that retain at least `span` words after any edits within their budget.

    Texts are scanned in sliding windows of `width` words every `stride` words, so any occurrence fully
    contains at least one window. Items are indexed at every offset, so an exact copy always collides.
    Embeddings are added until recall, measured on trial copies with their full budget of random edits,
    reaches `target_recall` with a margin of two standard errors.
    """

    def __init__(
        self,
        span: int,
        items: dict[int, np.ndarray],
        edit_rate: float,
        target_recall: float,
    ):
        self.stride = max(1, span // 4)
        self.width = span - self.stride + 1
        self.walks: list[tuple[np.ndarray, list[_LshTable]]] = []
        rng = np.random.default_rng(span)
        sequences = list(items.values())
        item_windows, item_ids = self._windows_of(sequences, 1)
        item_ids = np.array(list(items))[item_ids]
        trial_windows, trial_ids = self._windows_of(
            _generate_edited_copies(sequences, edit_rate, self.stride, rng), self.stride
        )
        expected_ids = np.array(list(items))[trial_ids % len(items)]

        found = np.zeros(RECALL_TRIALS, bool)
        while found.mean() < min(
            1,
            target_recall
            + 2 * math.sqrt(target_recall * (1 - target_recall) / RECALL_TRIALS),
        ):
            multipliers = rng.integers(2**32, size=2 * self.width, dtype=np.uint32) | 1
            item_embeddings, trial_embeddings = embed_windows(
                item_windows, multipliers
            ), embed_windows(trial_windows, multipliers)
            stratified_steps = (
                (
                    np.arange(SAMPLED_STEPS)
                    + rng.random((TABLES_PER_WALK, SAMPLED_STEPS))
                )
                * len(multipliers)
                / SAMPLED_STEPS
            )
            tables = [
                _LshTable(np.unique(steps), item_embeddings, item_ids)
                for steps in stratified_steps.astype(int)
            ]
            for table in tables:
                window_indices, matched_ids = table.collisions(trial_embeddings)
                found[
                    trial_ids[
                        window_indices[expected_ids[window_indices] == matched_ids]
                    ]
                ] = True
            self.walks.append((multipliers, tables))

    def _starts(self, offsets: np.ndarray, stride: int) -> np.ndarray:
        return ranges(
            offsets[:-1],
            np.maximum(0, (np.diff(offsets) - self.width) // stride + 1),
            stride,
        )

    def _windows_of(
        self, sequences: Sequence[np.ndarray], stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
        starts = self._starts(offsets, stride)
        return (
            extract_windows(np.concatenate(sequences), starts, self.width),
            offsets.searchsorted(starts, "right") - 1,
        )

    def candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (item id, window start) for each text window that collides with an item in any table."""
        candidate_pairs = set()
        all_starts = self._starts(offsets, self.stride)
        for batch_start in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
            starts = all_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            windows = extract_windows(symbols, starts, self.width)
            for multipliers, tables in self.walks:
                embeddings = embed_windows(windows, multipliers)
                for table in tables:
                    window_indices, item_ids = table.collisions(embeddings)
                    candidate_pairs.update(
                        zip(item_ids.tolist(), starts[window_indices].tolist())
                    )
        return candidate_pairs


def max_allowed_edits(num_words: int, edit_rate: float) -> int:
    return math.floor(num_words * edit_rate + 1e-9)


def _generate_edited_copies(
    items: Sequence[np.ndarray], edit_rate: float, stride: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Generate trial copies of the items round-robin, with random edits and a random window alignment.

    Very long items are truncated. This is conservative, since more windows can only improve recall.
    """
    vocabulary, copies = np.concatenate(items), []
    for trial in range(RECALL_TRIALS):
        words = items[trial % len(items)][: 4 * SPANS[-1]].tolist()
        for position_draw, op_draw, word_draw in rng.random(
            (max_allowed_edits(len(words), edit_rate), 3)
        ):
            position, (num_deleted, num_inserted) = (
                int(position_draw * len(words)),
                ((1, 1), (1, 0), (0, 1))[int(3 * op_draw)],
            )
            words[position : position + num_deleted] = [
                vocabulary[int(word_draw * len(vocabulary))]
            ] * num_inserted
        copies.append(
            np.array([*rng.choice(vocabulary, rng.integers(stride)), *words], np.uint32)
        )
    return copies


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers' bit-vector algorithm (1999). `vp`/`vn` and `hp`/`hn` are the positive and negative
    vertical and horizontal delta vectors, and `d0` marks zero diagonal deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for word in text:
        x = match_masks.get(word, 0) | vn
        d0 = (((x & vp) + vp) ^ vp) | x
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


class ItemIndex:
    """Index for finding items that occur in a text within their word-level edit budget."""

    def __init__(self, items: WordHashes, edit_rate: float, target_recall: float):
        self._items = np.split(words_to_symbols(items), items.offsets[1:-1])
        self._budgets = [
            max_allowed_edits(len(item), edit_rate) for item in self._items
        ]
        items_by_span: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for item_id, (item, budget) in enumerate(zip(self._items, self._budgets)):
            if len(item):
                items_by_span[
                    max(span for span in SPANS if span <= len(item) - budget)
                ][item_id] = item
        self.classes = [
            SizeClassIndex(span, span_items, edit_rate, target_recall)
            for span, span_items in items_by_span.items()
        ]

    def matches(self, texts: WordHashes) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item id, exact edit distance) for each verified match."""
        symbols = words_to_symbols(texts)
        for size_class in self.classes:
            for text_index, item_id, start, stop in self._regions(
                size_class, symbols, texts.offsets
            ):
                item = self._items[item_id].tolist()
                region = symbols[start:stop].tolist()
                budget = self._budgets[item_id]
                # Each item word missing from the region costs an edit, so this lower bound prunes most false positives.
                if len(set(item).difference(region)) <= budget:
                    if (distance := substring_edit_distance(item, region)) <= budget:
                        yield text_index, item_id, distance

    def _regions(
        self, size_class: SizeClassIndex, symbols: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return merged [text index, item id, start, stop] regions covering any match that contains a candidate window."""
        candidates = sorted(size_class.candidates(symbols, offsets))
        text_indices = (
            offsets.searchsorted([start for _, start in candidates], "right") - 1
        )
        bounds, regions = offsets.tolist(), []
        for (item_id, window_start), text_index in zip(
            candidates, text_indices.tolist()
        ):
            margin = len(self._items[item_id]) + self._budgets[item_id]
            start, stop = max(bounds[text_index], window_start - margin), min(
                bounds[text_index + 1], window_start + size_class.width + margin
            )
            if (
                regions
                and regions[-1][:2] == [text_index, item_id]
                and start <= regions[-1][3]
            ):
                regions[-1][3] = stop
            else:
                regions.append([text_index, item_id, start, stop])
        return regions

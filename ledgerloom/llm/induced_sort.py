"""Build the suffix array of one shard by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
An LMS (leftmost S-type) position is one where the text stops decreasing and next increases. Given
the sorted LMS suffixes, an ascending pass over a priority queue induces the order of the L-type
suffixes, with each popped suffix pushing its predecessor in the text. A descending pass then sorts
the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text of LMS substring
names, at most half as long. In the final two passes each tuple also carries the length of the
longest common prefix (LCP) with its neighbour. All large arrays are allocated in a ``Workspace``
and processed in blocks.
"""

import numpy as np

from ledgerloom.llm.spill import PagedQueue, AppendOnlyArray, Workspace

# Bytes per symbol needed for prefix doubling. Recursion stops once the text fits in memory.
DOUBLING_BYTES = 64


def build_suffix_array(
    text: np.ndarray,
    workspace: Workspace,
    max_lcp: int,
    wanted: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a byte array, with LCPs capped at ``max_lcp``.

    Each LCP is relative to the preceding suffix in sorted order. If a ``wanted`` mask is given, the
    final passes induce only the flagged positions and their neighbours.
    """
    return _RecursionLevel(text, 256, 0, workspace).sort(max_lcp, wanted)


def _sort_by_prefix_doubling(names: np.ndarray) -> np.ndarray:
    ranks, prefix_len = names.astype(np.int64), 1
    while True:
        keys = ranks * (len(names) + 1)
        keys[:-prefix_len] += ranks[prefix_len:] + 1
        order = keys.argsort()
        ranks[order] = np.cumsum(np.diff(keys.take(order), prepend=-1) > 0) - 1
        if ranks[order[-1]] == len(names) - 1:
            return order
        prefix_len *= 2


class _RecursionLevel:
    """Suffix sorter for the text at one recursion level.

    In a reduced text, each symbol is the midpoint of its bucket in the suffix array. A queue page
    of adjacent symbols is therefore either small or holds a single symbol.
    """

    def __init__(
        self, text: np.ndarray, symbols: int, page_bits: int, workspace: Workspace
    ):
        self.text = text
        self.page_bits = page_bits
        self.workspace = workspace
        self.position_type = np.int32 if len(text) < 2**31 else np.int64
        self.capacities = np.zeros(((symbols - 1) >> page_bits) + 1, np.int64)
        for block in workspace.blocks(len(text)):
            self.capacities += np.bincount(
                text[block] >> page_bits, minlength=len(self.capacities)
            )

    def sort(
        self, max_lcp: int = 0, wanted: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and, if ``max_lcp`` is nonzero, the LCP array."""
        if not len(self.text):
            return np.zeros(0, int), np.zeros(0, int)
        lms = self._valleys()
        sorted_lms = self._sorted(lms)
        if wanted is not None:
            sorted_lms = self._inducing(wanted, lms, sorted_lms)
        lcp = self.workspace.array(len(sorted_lms), np.min_scalar_type(max_lcp))
        for block in self.workspace.blocks(len(sorted_lms) - 1 if max_lcp else 0):
            lcp[1:][block] = self._compare(
                sorted_lms[block], sorted_lms[1:][block], max_lcp, 16
            )
        return self._induce(sorted_lms, lcp, max_lcp)

    def _inducing(
        self, wanted: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
    ) -> np.ndarray:
        """Filter ``sorted_lms`` to entries with a wanted position since the previous LMS position."""
        is_needed = self.workspace.array(len(self.text), bool)
        prev_lms = 0
        for block in self.workspace.blocks(len(lms)):
            starts = np.append(prev_lms, lms[block][:-1])
            prev_lms = lms[block][-1]
            is_needed[lms[block]] = np.logical_or.reduceat(wanted[:prev_lms], starts)
        return self._marked(sorted_lms, is_needed)

    def _marked(self, positions: np.ndarray, mask: np.ndarray) -> np.ndarray:
        selected = AppendOnlyArray(self.workspace, self.position_type)
        for block in self.workspace.blocks(len(positions)):
            selected.append(positions[block].compress(mask.take(positions[block]) != 0))
        return selected.written()

    def _sorted(self, lms: np.ndarray) -> np.ndarray:
        if len(lms) < 2:
            return lms
        sorted_lms, names, all_unique = self._name(lms)
        if all_unique:
            return sorted_lms
        if len(names) * DOUBLING_BYTES <= self.workspace.array_bytes:
            order = _sort_by_prefix_doubling(names)
        else:
            page_bits = len(names).bit_length() // 2 + 1
            order, _ = _RecursionLevel(
                names, len(names), page_bits, self.workspace
            ).sort()
        for block in self.workspace.blocks(len(order)):
            sorted_lms[block] = lms[order[block]]
        return sorted_lms

    def _valleys(self) -> np.ndarray:
        lms = AppendOnlyArray(self.workspace, self.position_type)
        run_starts = np.zeros(0, int)
        for block in self.workspace.blocks(len(self.text) - 1):
            changes = (
                np.flatnonzero(self.text[1:][block] != self.text[block])
                + block.start
                + 1
            )
            run_starts = np.concatenate([run_starts[-1:], changes])
            is_increase = self.text[run_starts] > self.text[run_starts - 1]
            lms.append(run_starts[:-1][~is_increase[:-1] & is_increase[1:]])
        return lms.written()

    def _name(self, lms: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """Sort and name the LMS substrings.

        Returns the sorted positions, the names in text order, and whether all names are unique.
        """
        workspace, num_lms = self.workspace, len(lms)
        # Holds each LMS substring's length at first and is later reused for its name. The last
        # substring extends past the end of the text, so it is always unique.
        scratch = workspace.array(len(self.text), self.position_type)
        scratch[lms[-1]] = len(self.text)
        for block in workspace.blocks(num_lms - 1):
            scratch[lms[block]] = lms[1:][block] - lms[block] + 1

        partially_sorted, _ = self._induce(lms, None, 0)
        sorted_lms = self._marked(partially_sorted, scratch)

        bounds_buffer = AppendOnlyArray(workspace, np.int64)
        bounds_buffer.append([0])
        for block in workspace.blocks(num_lms - 1):
            left = sorted_lms[block]
            right = sorted_lms[1:][block]
            lengths = scratch.take(sorted_lms[block.start : block.stop + 1])
            compare_len = lengths[1:] * (lengths[1:] == lengths[:-1])
            differs = self._compare(left, right, compare_len, 4) < lengths[1:]
            bounds_buffer.append(np.flatnonzero(differs) + block.start + 1)
        bounds_buffer.append([num_lms])
        bounds = bounds_buffer.written()

        names = workspace.array(num_lms, self.position_type)
        for block in workspace.blocks(num_lms):
            end_idx = np.searchsorted(
                bounds, np.arange(block.start, block.stop), side="right"
            )
            scratch[sorted_lms[block]] = (bounds[end_idx - 1] + bounds[end_idx]) // 2
        for block in workspace.blocks(num_lms):
            names[block] = scratch[lms[block]]
        return sorted_lms, names, len(bounds) > num_lms

    def _induce(self, lms: np.ndarray, lcp: np.ndarray | None, max_lcp: int):
        return self._sweep(
            *self._sweep(lms, lcp, max_lcp, upwards=True), max_lcp, upwards=False
        )

    def _sweep(
        self,
        seeds: np.ndarray,
        seed_lcp: np.ndarray | None,
        max_lcp: int,
        upwards: bool,
    ):
        """Run one induction pass: pop suffixes in order, pushing each predecessor that sorts later.

        Returns the suffixes in reverse pop order with their LCPs. The ascending pass omits the seeds.
        """
        text, workspace = self.text, self.workspace
        position_bits = len(text).bit_length()
        key_shift = position_bits + max_lcp.bit_length()
        max_symbol = (len(self.capacities) << self.page_bits) - 1
        if key_shift + max_symbol.bit_length() >= 63:
            raise ValueError(
                "a shard of several gigabytes does not fit the queue's 64-bit tuples"
            )

        def get_keys(positions):
            symbols = text.take(positions).astype(np.int64)
            return (symbols if upwards else max_symbol - symbols) << 1

        capacities = self.capacities if upwards else self.capacities[::-1]
        is_single_symbol = (capacities > 4 << self.page_bits) | (self.page_bits == 0)
        queue = PagedQueue(
            workspace, capacities, is_single_symbol, self.page_bits, key_shift
        )
        for block in workspace.blocks(len(seeds)):
            packed_lcp = (
                seed_lcp[block].astype(np.int64) << position_bits if max_lcp else 0
            )
            queue.push(
                (get_keys(seeds[block]) | 1) << key_shift | packed_lcp | seeds[block]
            )
        if upwards:
            # The empty suffix sorts first and induces the suffix at the last position.
            queue.push(get_keys([-1]) << key_shift | len(text) - 1)

        suffixes = AppendOnlyArray(workspace, self.position_type)
        lcps = AppendOnlyArray(workspace, np.min_scalar_type(max_lcp))
        lcp_tracker = _MinLcpTracker(max_lcp)
        last_position = np.array([len(text)])
        while len(items := queue.peek()):
            keys, positions = items >> key_shift, items & (1 << position_bits) - 1
            pred_keys = get_keys(positions - 1)
            can_induce = (pred_keys >= keys) & (positions > 0)
            pop_count = len(items)
            if keys[0] != keys[-1]:
                # Items can be popped as a batch until an item they induce would be next in order.
                min_induced_key = np.minimum.accumulate(
                    np.where(can_induce, pred_keys, keys[-1])
                )
                pop_count = 1 + np.count_nonzero(keys[1:] <= min_induced_key[:-1])
            queue.drop(pop_count)
            parents = np.flatnonzero(can_induce[:pop_count])
            pred_keys = pred_keys.take(parents)
            induced_items = pred_keys << key_shift | positions.take(parents) - 1
            output_idx = (
                np.flatnonzero(keys[:pop_count] & 1 == 0)
                if upwards
                else slice(pop_count)
            )
            suffixes.append(positions[output_idx])
            if max_lcp:
                lcp = items >> position_bits & (1 << max_lcp.bit_length()) - 1
                lcp[:1] = self._compare(last_position, positions[:1], max_lcp, max_lcp)
                last_position = positions[-1:]
                lcps.append(lcp[output_idx])
                induced_items |= (
                    lcp_tracker.induced(lcp, parents, pred_keys >> 1) << position_bits
                )
            queue.push(induced_items)
        lcps.append([0])
        return suffixes.written()[::-1], lcps.written()[:0:-1]

    def _compare(
        self, left_pos: np.ndarray, right_pos: np.ndarray, limit, stride: int
    ) -> np.ndarray:
        """Return each suffix pair's LCP, up to ``limit``, comparing ``stride`` symbols at a time."""
        text = self.text
        stride = min(stride, len(text))
        window_type = np.dtype((np.void, stride * text.itemsize))
        windows = np.ndarray(
            len(text) - stride + 1, window_type, text, strides=text.strides
        )
        available = len(text) - np.maximum(left_pos, right_pos)
        limit = np.minimum(limit, available)
        lcp = np.zeros(len(left_pos), np.int64)
        active, offset = np.flatnonzero((limit > 0) & (available >= stride)), 0
        while len(active):
            left, right = (
                windows[pos[active] + offset].view(text.dtype)
                for pos in (left_pos, right_pos)
            )
            mismatches = (left != right).reshape(-1, stride)
            first_mismatch = mismatches.argmax(axis=1)
            full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active] = offset + first_mismatch + full_match * stride
            active, offset = active[full_match], offset + stride
            active = active[
                (limit[active] > offset) & (available[active] >= offset + stride)
            ]
        near_end = np.flatnonzero((lcp < limit) & (available < lcp + stride))
        if len(near_end):
            lcp[near_end] = self._compare(
                left_pos[near_end], right_pos[near_end], limit[near_end], 1
            )
        return np.minimum(lcp, limit)


class _MinLcpTracker:
    """Track, per byte value, the minimum LCP popped since a suffix starting with it was pushed.

    The LCP of two suffixes pushed consecutively for the same byte is one more than the LCP of their
    parents, which is the minimum of the LCPs between those parents.
    """

    def __init__(self, max_lcp: int):
        self._cap = max_lcp
        self._least = np.zeros(256, np.min_scalar_type(max_lcp))

    def induced(
        self, lcp: np.ndarray, parents: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by ``parents`` in a popped block."""
        padded = np.append(lcp, self._cap).astype(self._least.dtype)
        order = np.argsort(symbols.astype(np.uint8), kind="stable")
        parents, symbols = parents[order], symbols[order]
        first_idx = np.flatnonzero(np.diff(symbols, prepend=-1))
        last_idx = np.flatnonzero(np.diff(symbols, append=-1))

        range_min = np.roll(np.minimum.reduceat(padded, parents + 1), 1)
        prefix_min = np.minimum.accumulate(padded)
        range_min[first_idx] = np.minimum(
            self._least[symbols[first_idx]], prefix_min[parents[first_idx]]
        )
        np.minimum(self._least, prefix_min[-1], out=self._least)
        self._least[symbols[last_idx]] = np.minimum.accumulate(padded[::-1])[::-1][
            parents[last_idx] + 1
        ]

        parent_lcp = np.empty(len(order), np.int64)
        parent_lcp[order] = range_min
        return np.minimum(parent_lcp + 1, self._cap)

"""Find duplicate fixed-length substrings in a block of text using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in increasing order by breadth-first backward
extension of suffix-array intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform", 2013). The search stops at the target length, so adjacent suffixes
whose LCP is still unresolved share at least that many symbols.
"""

import numpy as np

from skyledger.llm.arrays import mark_run_starts, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key, which limits the block size.
_RANK_BITS = 21
MAX_BLOCK_BYTES = (1 << _RANK_BITS) - 2
_SYMBOL_BITS = 9


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    prefix_length = 2 * _RANK_BITS // _SYMBOL_BITS
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffix_order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    slots = np.arange(size)
    tied_suffixes = np.arange(size)
    while len(tied_suffixes):
        keys <<= _RANK_BITS
        keys |= tied_suffixes
        keys.sort()
        suffix_order[slots] = tied_suffixes = keys & ((1 << _RANK_BITS) - 1)
        is_group_start = mark_run_starts(keys >> _RANK_BITS)
        rank[tied_suffixes] = group_rank = np.maximum.accumulate(slots * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (group_rank[unresolved] << _RANK_BITS) | rank[
            tied_suffixes + prefix_length
        ]
        prefix_length *= 2
    return suffix_order


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``max_lcp``.

    The queue holds intervals of suffixes with a common prefix of ``length`` symbols. Prepending a symbol gives the
    interval of a longer prefix. If the LCP at that interval's right boundary is still unresolved, it is exactly
    ``length``, and the new interval is enqueued.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    # For each row, find the previous and next occurrence of its BWT symbol.
    is_new_symbol = mark_run_starts(bwt[symbol_order])
    prev_occurrence = np.where(is_new_symbol, -1, np.roll(symbol_order, 1)).astype(
        np.int32
    )[lf_mapping]
    next_occurrence = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    ).astype(np.int32)[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for length in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        # Each symbol's first and last rows bound its extended interval. These are disjoint, so sorting pairs them up.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        stops = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(stops, widths)]])
            + 1
        )
        unresolved = np.flatnonzero(lcp[stops] == max_lcp)
        if not len(unresolved):
            break
        starts = starts[unresolved]
        stops = stops[unresolved]
        lcp[stops] = length
    return lcp[:size]


def substring_class_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Ids are equal if and only if the ``length``-byte substrings there match."""
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds {MAX_BLOCK_BYTES} bytes at most")
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_order = suffix_array(symbols)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_order] = (
        np.cumsum(bounded_lcp_array(symbols[suffix_order - 1], length) < length) - 1
    )
    return class_ids[:-1]

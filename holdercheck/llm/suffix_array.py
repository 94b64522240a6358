"""Use a suffix array to find tokens in substrings that are repeated across pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from holdercheck.llm.batches import run_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens, then by position.

    Each pass packs as many ranks from the previous pass as fit into a 63-bit sort key, so the sorted prefix length at
    least doubles. Tokens must be integers in ``[0, 2 * len(tokens))``. Returns the sorted suffix positions and the rank
    of each suffix's prefix. Adjacent suffixes with equal rank share a prefix of at least ``depth`` tokens.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        bits = int(ranks.max(initial=1)).bit_length()
        keys = ranks.copy()
        stride = prefix_length
        prefix_length = min(stride * (63 // bits), depth)
        for offset in (
            *range(stride, prefix_length - stride, stride),
            prefix_length - stride,
        ):
            keys <<= bits
            keys[:-offset] |= ranks[offset:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
    bits = len(tokens).bit_length()
    sorted_keys = np.sort(ranks << bits | np.arange(len(tokens)))
    return sorted_keys & ((1 << bits) - 1), sorted_keys >> bits


def flag_repeated_tokens(
    tokens: np.ndarray,
    page_ids: np.ndarray,
    min_length: int,
    min_supports: Sequence[int | np.ndarray],
    page_mask: np.ndarray | None = None,
    external_counts: int | np.ndarray = 0,
) -> list[np.ndarray]:
    """Return one mask per support threshold, flagging tokens in substrings that occur on at least that many pages.

    Only substrings of at least ``min_length`` tokens count. A longer repeat is covered by its repeats of exactly
    ``min_length``, so the suffixes only need sorting to that depth.

    ``page_ids`` holds each token's page and must be non-decreasing. Every page must end with a unique sentinel token.
    ``page_mask`` selects the pages to count (all by default). ``external_counts`` is the number of pages outside this
    input that contain the substring starting at each token. A threshold may be a scalar or a per-token array.
    """
    positions, ranks = build_suffix_array(tokens, min_length)
    is_new_prefix = run_start_mask(ranks)
    interval_ids = np.cumsum(is_new_prefix) - 1
    n_pages = np.empty(len(tokens), np.int64)
    is_new_page = is_new_prefix | run_start_mask(page_ids[positions])
    weights = None if page_mask is None else page_mask[page_ids[positions[is_new_page]]]
    n_pages[positions] = np.bincount(interval_ids[is_new_page], weights)[interval_ids]
    n_pages += external_counts

    def build_coverage_mask(is_repeat_start: np.ndarray) -> np.ndarray:
        active_repeats = np.cumsum(is_repeat_start)
        active_repeats[min_length:] -= active_repeats[:-min_length].copy()
        return active_repeats > 0

    return [build_coverage_mask(n_pages >= min_support) for min_support in min_supports]

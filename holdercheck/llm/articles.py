"""Extract a page's article text from its HTML blocks, given which blocks are repeated across the host."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from holdercheck.llm.html_blocks import ARTICLE, FURNITURE, MAIN, UNMARKED, Block

# Per-character weights for selecting the main container. Unique, unmarked prose has weight 1.
_ZONE_WEIGHTS = {UNMARKED: 1, MAIN: 5, ARTICLE: 8}
_REPEATED_WEIGHT = 0.2
_TEMPLATE_WEIGHT = 0.05
_HINT_WEIGHT = 0.3
_LINK_WEIGHT = 0.01

# Matches prose: eight consecutive words, or eighty characters of a script without spaces, containing no digits.
_PROSE_PATTERN = re.compile(r"(?<![^ ])(?:[^\d ]++ ){7}[^\d ]|[^\d ]{80}")


class _ClassifiedBlock(NamedTuple):
    block: Block
    repeated: bool
    template: bool

    def run(self) -> tuple[int, int]:
        """Return the key of the block's container: its ``<article>`` or ``<main>``, or else its parent element."""
        return self.block.zone, self.block.region or self.block.parent

    def weight(self) -> float:
        weight = len(self.block.text) * _ZONE_WEIGHTS[self.block.zone]
        weight *= (
            _TEMPLATE_WEIGHT
            if self.template
            else _REPEATED_WEIGHT if self.repeated else 1
        )
        return (
            weight
            * (_HINT_WEIGHT if self.block.hint else 1)
            * (_LINK_WEIGHT if self.block.is_link else 1)
        )


def _select_content_blocks(
    blocks: Sequence[_ClassifiedBlock], main_container: tuple[int, int]
) -> list[_ClassifiedBlock]:
    """Select the blocks spanned by the main container and the unique prose around it, on a page without article markup."""
    blocks = [item for item in blocks if item.block.zone == UNMARKED]
    main_indices = [
        i
        for i, item in enumerate(blocks)
        if item.run() == main_container and not item.block.is_link
    ]
    main_range = range(main_indices[0], main_indices[-1] + 1) if main_indices else ()
    allowed_hints = {0, *(blocks[i].block.hint for i in main_indices)}
    return [
        item
        for i, item in enumerate(blocks)
        if i in main_range
        or not (
            item.repeated or item.block.is_link or item.block.hint not in allowed_hints
        )
    ]


def extract_article_text(
    blocks: Sequence[Block], repeated: Sequence[bool], template: Sequence[bool]
) -> str:
    """Return the text of the page's highest-weighted container, with the host's boilerplate removed.

    Template blocks and repeated links are dropped. A name that only hints at boilerplate drops a block only if it is
    also a link or repeated, and never when the hinted element wraps the whole container. If no prose remains, the page
    is treated as one of many near-duplicates that differ in a counter or a date, and the container is kept in full.
    """
    blocks = [
        item
        for item in map(_ClassifiedBlock, blocks, repeated, template)
        if item.block.zone != FURNITURE
    ]
    weights = Counter()
    for item in blocks:
        weights[item.run()] += item.weight()
    main_container = max(weights, key=weights.get, default=(UNMARKED, 0))
    is_marked = main_container[0] > UNMARKED
    candidates = (
        [item for item in blocks if item.run() == main_container]
        if is_marked
        else _select_content_blocks(blocks, main_container)
    )
    if not candidates:
        return ""
    top_block = max(candidates, key=_ClassifiedBlock.weight)

    def is_boilerplate(item: _ClassifiedBlock) -> bool:
        is_hinted = item.block.hint not in (0, top_block.block.hint)
        if item.block.is_link:
            return item.repeated or is_hinted
        return item.template or (is_hinted and item.repeated and not top_block.repeated)

    content_texts = [item.block.text for item in candidates if not is_boilerplate(item)]
    is_near_duplicate = len(content_texts) < len(candidates) and not any(
        map(_PROSE_PATTERN.search, content_texts)
    )
    return "\n\n".join(
        [item.block.text for item in candidates] if is_near_duplicate else content_texts
    )

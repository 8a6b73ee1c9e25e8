"""Extracts a web page's main text by two-pass block classification, based on Pomikálek (2011).

The first pass classifies unambiguous blocks by length, stop word density and link density.
The second pass labels the remaining blocks from their nearest classified neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Set
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from postweir.llm.batches import map_slices, sanitize_text
from postweir.llm.html_blocks import HEADING_TAGS, Block, ContentZone, split_blocks
from postweir.llm.stop_words import STOP_WORDS

_PROSE_TAGS = HEADING_TAGS | {"blockquote", "li", "p", "pre"}


class _Neighbour(NamedTuple):
    """A classified block or page boundary, and its common ancestor depth with the current block."""

    block: Block | None
    is_good: bool
    shared_depth: int


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for classifying blocks. Lengths are in characters."""

    max_link_density: float = 0.5
    long_block: int = 150
    # Stop word densities: a long block is prose at or above the first, non-prose below the second.
    prose_stop_words: float = 0.2
    fewest_stop_words: float = 0.05
    # Only trust a marked-up content zone if it contains this fraction of the page's prose.
    min_marked_share: float = 0.2
    stop_words: Set[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the content blocks of a page, one per line."""
        blocks = split_blocks(html)
        content_zone, labels = self._first_pass(blocks)
        shared_depths = [block.shared_depth for block in blocks]
        preceding = _nearest_classified_neighbours(zip(blocks, labels, shared_depths))
        following = reversed(
            [
                *_nearest_classified_neighbours(
                    reversed([*zip(blocks, labels, [*shared_depths[1:], 0])])
                )
            ]
        )
        return "\n".join(
            block.text
            for block, label, left, right in zip(blocks, labels, preceding, following)
            if (
                _is_content_by_context(block, left, right, content_zone)
                if label is None
                else label
            )
        )

    def _first_pass(
        self, blocks: Sequence[Block]
    ) -> tuple[ContentZone, list[bool | None]]:
        """Return the content zone and labels: True (content), False (boilerplate) or None."""
        labels = [self._classify(block) for block in blocks]
        content_zone = self._home_zone(blocks, labels)
        for index, block in enumerate(blocks):
            # The title is often just outside the element marked as the article.
            if block.zone < content_zone and (block.tag != "h1" or labels[index]):
                labels[index] = False
        unclassified = [index for index, label in enumerate(labels) if label is None]
        if content_zone == ContentZone.UNMARKED and unclassified and not any(labels):
            # If there is no long paragraph, seed the content with the longest unclassified block.
            labels[max(unclassified, key=lambda index: len(blocks[index].text))] = True
        return content_zone, labels

    def _classify(self, block: Block) -> bool | None:
        if (
            block.zone == ContentZone.FURNITURE
            or block.link_density > self.max_link_density
        ):
            return False
        if len(block.text) < self.long_block:
            return None
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density >= self.prose_stop_words:
            return True
        # Code, tables and other languages also lack stop words, so check markup before rejecting.
        has_content_markup = (
            block.zone > ContentZone.UNMARKED or block.tag in _PROSE_TAGS
        )
        return (
            None if has_content_markup or density >= self.fewest_stop_words else False
        )

    def _home_zone(
        self, blocks: Sequence[Block], labels: Sequence[bool | None]
    ) -> ContentZone:
        prose_lengths = [
            len(block.text) for block, label in zip(blocks, labels) if label
        ]
        # Exclude the longest block so one paragraph, e.g. a legal notice, cannot override markup.
        min_length = self.min_marked_share * (
            sum(prose_lengths) - max(prose_lengths, default=0)
        )
        candidates = [
            block for block, label in zip(blocks, labels) if label is not False
        ]
        for zone in (ContentZone.ARTICLE, ContentZone.MAIN):
            zone_blocks = [block for block in candidates if block.zone >= zone]
            has_body = not prose_lengths or any(
                block.tag not in HEADING_TAGS for block in zone_blocks
            )
            if has_body and sum(len(block.text) for block in zone_blocks) > min_length:
                return zone
        return ContentZone.UNMARKED


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    thresholds: BlockThresholds = BlockThresholds(),
) -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line. Does not shuffle.

    Removes menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and markup.
    Pages that are null, empty or have no main content yield an empty string. Malformed or truncated
    HTML is parsed on a best-effort basis. Each row is processed independently, in linear time.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [thresholds.main_text(page) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_slices(sanitize_text(html_col), extract_batch, "string")
    )


def _nearest_classified_neighbours(
    labelled_blocks: Iterable[tuple[Block, bool | None, int]],
) -> Iterator[_Neighbour]:
    """Yield the nearest preceding classified block for each block, in iteration order."""
    last_classified = None
    is_content = False
    shared_depth = 0
    for block, label, adjacent_shared_depth in labelled_blocks:
        shared_depth = min(shared_depth, adjacent_shared_depth)
        yield _Neighbour(last_classified, is_content, shared_depth)
        if label is not None:
            last_classified = block
            is_content = label
            shared_depth = block.depth


def _is_content_by_context(
    block: Block, left: _Neighbour, right: _Neighbour, content_zone: ContentZone
) -> bool:
    """Classify a block from its neighbours, preferring the closer in the DOM if they disagree."""
    content = [side for side in (left, right) if side.is_good]
    boilerplate = [side for side in (left, right) if not side.is_good]
    if not boilerplate or (block.tag == "h1" and right.is_good):
        return True
    if block.zone >= content_zone > ContentZone.UNMARKED:
        # Treat the zone's element as a content neighbour, and only links inside it as boilerplate.
        link_depths = [
            side.shared_depth
            for side in boilerplate
            if side.block and side.block.zone >= content_zone
        ]
        content_depth = max(
            [block.zone_depth, *(side.shared_depth for side in content)]
        )
        return block.tag == "p" or content_depth >= max(link_depths, default=0)
    if not content:
        return False
    (content_block, _, shared_depth), boilerplate_side = content[0], boilerplate[0]
    if (
        shared_depth < content_block.depth - 1
        or shared_depth < boilerplate_side.shared_depth
    ):
        return False
    return shared_depth > boilerplate_side.shared_depth or block.tag in _PROSE_TAGS | {
        content_block.tag
    }

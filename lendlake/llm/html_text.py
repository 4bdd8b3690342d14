"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block by its link density, length and stop-word density. Many blocks are
too short to classify, so the second pass labels them from the nearest classified blocks on either
side. See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Every block goes through both passes, and markup is only a hint to the first. Ambiguous blocks
inside marked content are biased towards good. Blocks outside it, or in marked boilerplate, are
discarded even if they look like prose.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from lendlake.llm.corpus import sanitize_utf8
from lendlake.llm.html_blocks import Block, Zone, iter_page_parses
from lendlake.llm.stop_words import STOP_WORDS

_SENTINEL_BLOCK = Block("", 0.0, Zone.UNMARKED, heading=0, parent=0)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    """Undecided; needs only one good neighbour to become good."""
    SHORT = auto()
    """Undecided; if its neighbours disagree, inherits the label of the structurally related one."""
    NEAR_BAD = auto()
    """Non-prose, such as a table or code; kept only within a page region that has good blocks."""
    ASIDE = auto()
    """Boilerplate that can appear anywhere, so it does not affect its neighbours' labels."""


class Hint(Enum):
    """A block's location relative to the main content, according to the markup."""

    NONE = auto()
    IN_STORY = auto()
    OUTSIDE = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    min_familiar_share: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, hint: Hint, stop_density: float | None) -> Label:
        """Classify a block in isolation, skipping the stop-word check if `stop_density` is None."""
        in_content = hint is Hint.IN_STORY
        is_short = len(block.text) < self.short_chars
        is_byline = block.in_header and is_short and not block.heading
        if hint is Hint.OUTSIDE or is_byline:
            return Label.ASIDE
        if in_content and block.heading:
            return Label.NEAR_GOOD
        link_limit = (
            self.max_link_density_in_article if in_content else self.max_link_density
        )
        if block.link_density > link_limit:
            return Label.BAD
        if block.names_page:
            return Label.GOOD
        if is_short:
            return Label.NEAR_GOOD if in_content else Label.SHORT
        density = self.high_stop_density if stop_density is None else stop_density
        if density >= self.high_stop_density and len(block.text) >= self.long_chars:
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if in_content or density >= self.low_stop_density
            else Label.NEAR_BAD
        )

    def stop_densities(self, blocks: Sequence[Block]) -> list[float | None]:
        """Return each block's stop-word density, or all None if the language is unsupported.

        The language is considered unsupported when less than `min_familiar_share` of the page's
        prose reaches `low_stop_density`.
        """
        densities = []
        prose_chars = 0
        recognized_chars = 0
        for block in blocks:
            words = block.text.lower().split()
            densities.append(sum(map(self.stop_words.__contains__, words)) / len(words))
            if (
                len(block.text) >= self.short_chars
                and block.link_density <= self.max_link_density
            ):
                prose_chars += len(block.text)
                recognized_chars += len(block.text) * (
                    densities[-1] >= self.low_stop_density
                )
        return (
            densities
            if recognized_chars >= self.min_familiar_share * prose_chars
            else [None] * len(blocks)
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` per row.

    Null or empty HTML, or a page without content, produces an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or nesting depth. Rows are processed
    independently, so duplicate rows and null ids or URLs are preserved. Other columns are ignored,
    and empty input returns an empty result. No shuffle is required.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), rules) for html in html_batch), pa.string()
        )

    extracted_df = pages.select(
        "page_id", "url", extract_text_udf(sanitize_utf8("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's good blocks, one per line, from the first parse that has any."""
    return next(
        filter(
            None,
            (_extract_content_text(blocks, rules) for blocks in iter_page_parses(html)),
        ),
        "",
    )


def _extract_content_text(blocks: Sequence[Block], rules: BlockRules) -> str:
    labels = list(
        map(
            rules.label, blocks, _get_markup_hints(blocks), rules.stop_densities(blocks)
        )
    )
    keep_mask = [label is Label.GOOD for label in _propagate_labels(blocks, labels)]
    return "\n".join(block.text for block in compress(blocks, keep_mask))


def _get_markup_hints(blocks: Sequence[Block]) -> list[Hint]:
    if content := set(_find_marked_content(blocks)):
        return [Hint.IN_STORY if block in content else Hint.OUTSIDE for block in blocks]
    return [
        Hint.OUTSIDE if block.zone == Zone.BOILERPLATE else Hint.NONE
        for block in blocks
    ]


def _find_marked_content(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks that the markup identifies as main content, or an empty list.

    Prefer the longest article, falling back to the main zone. If the title is in the main zone
    rather than the article, return the article with that title, or the main zone itself if the
    articles are only shorter teasers. Markup covering under a tenth of the page's text is ignored.
    """
    articles = defaultdict(list)
    for block in blocks:
        if block.zone == Zone.ARTICLE:
            articles[block.article].append(block)
    content = max(articles.values(), key=_count_non_link_chars, default=[])
    main, unmarked = (
        [b for b in blocks if b.zone == zone] for zone in (Zone.MAIN, Zone.UNMARKED)
    )
    if content and not _has_title(content) and _has_title(main):
        is_teaser = _count_non_link_chars(main) > _count_non_link_chars(content)
        content = (
            main
            if is_teaser
            else content + [block for block in main if block.heading == 1]
        )
    content = content or main
    return (
        content
        if 9 * _count_non_link_chars(content) >= _count_non_link_chars(unmarked)
        else []
    )


def _has_title(blocks: Sequence[Block]) -> bool:
    return any(block.heading == 1 for block in blocks)


def _count_non_link_chars(blocks: Sequence[Block]) -> float:
    return sum(
        len(block.text) * (1 - block.link_density)
        for block in blocks
        if not block.heading
    )


def _propagate_labels(blocks: Sequence[Block], labels: Sequence[Label]) -> list[Label]:
    """Label undecided blocks from their nearest classified neighbours, likeliest content first."""
    blocks, labels = [_SENTINEL_BLOCK, *blocks, _SENTINEL_BLOCK], [
        Label.BAD,
        *labels,
        Label.BAD,
    ]
    if Label.GOOD not in labels:
        # With no good block to inherit from, a short page would lose its only paragraphs.
        labels = [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]
    for target_label in (Label.NEAR_GOOD, Label.SHORT, Label.NEAR_BAD):
        for idx, prev_idx, next_idx in _find_labelled_neighbours(labels, target_label):
            neighbours = _deciding_neighbours(
                blocks, idx, prev_idx, next_idx, target_label
            )
            combine = any if target_label is Label.NEAR_GOOD else all
            is_good = combine(labels[i] is Label.GOOD for i in neighbours)
            labels[idx] = Label.GOOD if is_good else Label.BAD
    return labels[1:-1]


def _deciding_neighbours(
    blocks: Sequence[Block], idx: int, prev_idx: int, next_idx: int, label: Label
) -> list[int]:
    """Return the indices of the neighbours that determine a block's label.

    A short heading uses the next neighbour; other blocks prefer a sibling. No block inherits from a
    page title that follows it. Blocks directly under the body, including the sentinels at either
    end of the page, count as siblings only for a short block.
    """
    block = blocks[idx]
    neighbours = [prev_idx, next_idx]
    if blocks[next_idx].names_page:
        return [prev_idx]
    if block.heading and label is Label.SHORT:
        return [next_idx]
    if not block.parent and label is not Label.SHORT:
        return neighbours
    return [i for i in neighbours if blocks[i].parent == block.parent] or neighbours


def _find_labelled_neighbours(
    labels: Sequence[Label], target_label: Label
) -> list[tuple[int, int, int]]:
    """Return the indices of each `target_label` block and its nearest classified neighbours."""
    classified_indices = [
        idx for idx, label in enumerate(labels) if label in (Label.GOOD, Label.BAD)
    ]
    return [
        (idx, prev_idx, next_idx)
        for prev_idx, next_idx in pairwise(classified_indices)
        for idx in range(prev_idx + 1, next_idx)
        if labels[idx] is target_label
    ]

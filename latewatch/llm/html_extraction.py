"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently: long text with high stop word density and low link density is
content, while link lists and anything marked up as a menu, advert, form or comment are boilerplate. Short blocks such
as headings remain undecided, and the second pass labels them from their nearest decided neighbours.
See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Pages are processed
independently, so no shuffle is needed.

Class names and the title's container are hints: their blocks are classified leniently, and all others by the standard
rules. An ``<article>`` or ``<main>`` containing the title and most of the prose excludes only unmarked blocks.

Null or empty HTML and pages without content produce an empty string. Pages are parsed in full, even if very long or
malformed. Every row is processed, including duplicates and rows with null ids. Empty input returns no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import replace
from enum import Enum, auto
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.html_blocks import ARTICLE, CONTENT, UNMARKED, Block, split_page
from latewatch.llm.stop_words import STOP_WORDS

SHORT_LENGTH, LONG_LENGTH = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.08, 0.15
# Within a region marked as content, a block must be nearly all links to be dropped.
FEW_LINKS = 0.25
MANY_LINKS = 0.5
NEARLY_ALL_LINKS = 0.8
# Minimum fraction of the page's text that a marked region without the title needs to be accepted.
_MIN_MARKED_SHARE = 0.25
# Comment section headings, in the languages that have stop word lists.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |leave a )?(?:comments?|reply|replies|reacties|commentaires?|kommentare?|commenti"
    r"|coment[aá]rios?)[ :(\d)]*",
    re.IGNORECASE,
)
# The author line of a comment.
_SIGNATURE = re.compile(
    r"[A-Z][^\W\d]+(?: [A-Z][^\W\d]*\.?){0,2}|.{1,40} (?:says|said|wrote):?"
)
_COOKIE_NOTICE = re.compile(
    r"\b(?:uses?|accept|gebruik|utili[sz]|verwende|usa)\w{0,6} (?:\w+ )?cookie",
    re.IGNORECASE,
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    UNSURE = auto()


def extract_main_text(
    pages_df: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column."""
    return pages_df.withColumn(
        "text", main_text_column(pages_df["html"].cast("string"), stop_words)
    ).drop("html")


def main_text_column(html: Column, stop_words: frozenset[str] = STOP_WORDS) -> Column:
    """Return a column with each page's content blocks in document order, separated by blank lines."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py() or "", stop_words) for page in pages],
            pa.string(),
        )

    return extract(html)


def html_to_main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    page = split_page(html)
    content = select_content_blocks(page.blocks, stop_words)
    if page.around_lost_title and not any(block.place.in_title for block in content):
        # An element with the title and most of the prose is content, even if it is a form or named "sidebar-left".
        fallback_content = select_content_blocks(
            split_page(html, page.around_lost_title).blocks, stop_words
        )
        if _total_text_length(fallback_content) >= max(
            2 * _total_text_length(content), SHORT_LENGTH
        ):
            content = fallback_content
    return "\n\n".join(block.text for block in content)


def select_content_blocks(
    blocks: Sequence[Block], stop_words: frozenset[str]
) -> list[Block]:
    """Select content blocks by running both passes outwards from the core region identified by the markup or title."""
    blocks = _restrict_to_content_element(
        _remove_teasers(list(_remove_comments(blocks)))
    )
    mark = _select_content_mark(blocks)
    core_indices = (
        _find_article_blocks(blocks)
        if mark == ARTICLE
        else _find_title_container_blocks(blocks, mark)
    )
    if mark == CONTENT:
        core_indices = [
            i
            for i in core_indices or range(len(blocks))
            if blocks[i].place.mark >= mark
        ]
    is_marked = mark != UNMARKED or all(
        blocks[i].link_share <= MANY_LINKS for i in core_indices
    )
    if is_marked:
        # An advert embedded in an article should not affect the labels of adjacent paragraphs.
        core_indices = [i for i in core_indices if blocks[i].text]
    blocks = _clear_blocks(
        blocks,
        {
            *_find_preamble(blocks, core_indices),
            *_find_cookie_notices(blocks, core_indices),
            *_find_comment_threads(blocks, core_indices),
        },
    )
    lenient_indices = {
        *(core_indices if is_marked else []),
        *_find_marked_content(blocks, core_indices),
    }

    labels = [
        classify_block(block, i in lenient_indices, stop_words)
        for i, block in enumerate(blocks)
    ]
    labels = _classify_sections(blocks, labels, core_indices, stop_words)
    scopes = (
        (core_indices, is_marked),
        (sorted(lenient_indices), True),
        (range(len(blocks)), False),
    )
    for indices, is_lenient in scopes:
        boundary_label = Label.GOOD if is_lenient else Label.BAD
        for i, label in zip(
            indices,
            propagate_labels(
                [blocks[i] for i in indices],
                [labels[i] for i in indices],
                boundary_label,
            ),
        ):
            labels[i] = label
    return [block for block, label in zip(blocks, labels) if label is Label.GOOD]


def classify_block(
    block: Block, is_marked: bool, stop_words: frozenset[str] | None
) -> Label:
    """First pass: label a block by link density, length and, if ``stop_words`` is given, stop word density."""
    too_many_links = block.link_share > (NEARLY_ALL_LINKS if is_marked else MANY_LINKS)
    if not block.text or (too_many_links and not (is_marked and block.place.in_title)):
        return Label.BAD
    if not is_marked and "©" in block.text and len(block.text) < LONG_LENGTH:
        return Label.BAD
    if len(block.text) < SHORT_LENGTH:
        return Label.UNSURE
    words = block.text.lower().split()
    stop_word_density = (
        1
        if stop_words is None
        else sum(map(stop_words.__contains__, words)) / len(words)
    )
    if (
        len(block.text) >= LONG_LENGTH
        and stop_word_density >= MANY_STOP_WORDS
        and block.link_share <= FEW_LINKS
    ):
        return Label.GOOD
    return Label.LIKELY if stop_word_density >= FEW_STOP_WORDS else Label.UNSURE


def propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], boundary_label: Label
) -> list[Label]:
    """Second pass: label each run of undecided blocks from the decided blocks on either side.

    Positions outside the sequence take ``boundary_label``. A run is GOOD between GOOD neighbours and BAD between BAD
    ones. Otherwise GOOD propagates up to the furthest block that is LIKELY, is the title, or is in the same container.
    If no block is GOOD, as in a language without a stop word list, the longest undecided block is used as the seed.
    """
    labels = list(labels)
    undecided = [
        i for i, label in enumerate(labels) if label in (Label.LIKELY, Label.UNSURE)
    ]
    if undecided and Label.GOOD not in labels:
        labels[max(undecided, key=lambda i: len(blocks[i].text))] = Label.GOOD
    decided = [i for i, label in enumerate(labels) if label in (Label.GOOD, Label.BAD)]
    for left, right in zip([-1, *decided], [*decided, len(blocks)]):
        run = range(left + 1, right)
        good_sides = [
            side
            for side in (left, right)
            if (labels[side] if 0 <= side < len(blocks) else boundary_label)
            is Label.GOOD
        ]
        is_content = len(good_sides) == 2 or (
            bool(good_sides) and boundary_label is Label.GOOD
        )
        for i in reversed(run) if good_sides == [left] else run:
            if good_sides and not is_content:
                context = blocks[i].place
                neighbour_context = blocks[good_sides[0]].place
                is_content = (
                    labels[i] is Label.LIKELY
                    or context.in_title
                    or context.container == neighbour_context.container
                )
            labels[i] = Label.GOOD if is_content else Label.BAD
    return labels


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _is_paragraph(block: Block) -> bool:
    return (
        len(block.text) >= SHORT_LENGTH
        and block.link_share <= MANY_LINKS
        and not block.place.in_title
    )


def _clear_blocks(blocks: Sequence[Block], indices: Container[int]) -> list[Block]:
    return [
        replace(block, text="") if block.text and i in indices else block
        for i, block in enumerate(blocks)
    ]


def _find_sections(
    blocks: Sequence[Block], core_indices: Sequence[int]
) -> list[list[int]]:
    """Group consecutive block indices outside the core by container. Return an empty list if there is no core."""
    non_core_indices = (
        sorted(
            {i for i, block in enumerate(blocks) if block.text}.difference(core_indices)
        )
        if core_indices
        else []
    )
    return [
        list(run)
        for _, run in groupby(non_core_indices, lambda i: blocks[i].place.container)
    ]


def _elements_after(
    blocks: Sequence[Block], core_indices: Sequence[int]
) -> list[list[int]]:
    """Return the block indices of each outermost element that follows the core."""
    elements, depth = [], 0
    for i in range(core_indices[-1] + 1, len(blocks)) if core_indices else []:
        if not elements or blocks[i].shared_depth <= depth:
            elements.append([])
            depth = blocks[i].shared_depth
        if blocks[i].text:
            elements[-1].append(i)
    return elements


def _classify_sections(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    core_indices: Sequence[int],
    stop_words: frozenset[str],
) -> list[Label]:
    """Apply the first pass to each section outside the core as a unit, so short paragraphs are classified together.

    Text under a heading is labelled LIKELY. The stop word check is skipped if the core has low stop word density too.
    """

    def classify_merged(
        indices: Iterable[int], stop_words: frozenset[str] | None
    ) -> Label:
        candidates = [blocks[i] for i in indices if labels[i] is not Label.BAD]
        if not candidates:
            return Label.BAD
        link_density = sum(
            block.link_share * len(block.text) for block in candidates
        ) / _total_text_length(candidates)
        merged_block = replace(
            candidates[0],
            text=" ".join(block.text for block in candidates),
            link_share=link_density,
        )
        return classify_block(merged_block, False, stop_words)

    labels, sections = list(labels), _find_sections(blocks, core_indices)
    if not sections:
        return labels
    section_stop_words = (
        stop_words
        if classify_merged(core_indices, stop_words) in (Label.GOOD, Label.LIKELY)
        else None
    )
    section_labels = [
        (section, classify_merged(section, section_stop_words)) for section in sections
    ]
    for indices in (*sections, *_elements_after(blocks, core_indices)):
        if (
            len(indices) > 1
            and blocks[indices[0]].place.in_heading
            and all(labels[i] is not Label.BAD for i in indices)
        ):
            section_labels.append((indices, Label.LIKELY))
    for indices, section_label in section_labels:
        for i in indices:
            if section_label in (Label.GOOD, Label.LIKELY) and labels[i] in (
                Label.LIKELY,
                Label.UNSURE,
            ):
                labels[i] = section_label
    return labels


def _find_marked_content(
    blocks: Sequence[Block], core_indices: Sequence[int]
) -> list[int]:
    """Return the indices of blocks marked as content, starting at the core or at an earlier marked title."""
    marked_indices = [
        i
        for i, block in enumerate(blocks)
        if block.text and block.place.mark != UNMARKED
    ]
    start = (
        min([core_indices[0], *(i for i in marked_indices if blocks[i].place.in_title)])
        if core_indices
        else len(blocks)
    )
    return [i for i in marked_indices if i >= start]


def _find_preamble(blocks: Sequence[Block], core_indices: Sequence[int]) -> list[int]:
    """Return the indices of unmarked blocks that precede a titled core and are not part of the article.

    This covers a site name without prose, a few lines above the first title, or a single paragraph above a menu.
    """
    title_indices = [
        i for i, block in enumerate(blocks) if block.text and block.place.in_title
    ]
    if set(title_indices).isdisjoint(core_indices):
        return []
    end = (
        min(title_indices[0], core_indices[0])
        if any(map(_is_paragraph, blocks[: core_indices[0]]))
        else core_indices[0]
    )
    if _total_text_length(list(filter(_is_paragraph, blocks[:end]))) >= LONG_LENGTH:
        end = max(
            (
                i
                for i in range(end)
                if not blocks[i].text or blocks[i].link_share > MANY_LINKS
            ),
            default=0,
        )
        if sum(map(_is_paragraph, blocks[:end])) > 1:
            return []
    return [i for i in range(end) if blocks[i].place.mark == UNMARKED]


def _find_cookie_notices(
    blocks: Sequence[Block], core_indices: Sequence[int]
) -> Iterator[int]:
    """Yield the block indices of non-core sections that hold only cookie notices, unless the core mentions cookies."""
    sections = _find_sections(blocks, core_indices)
    if not sections or any("cookie" in blocks[i].text.lower() for i in core_indices):
        return
    for section in sections:
        paragraphs = [blocks[i].text for i in section if _is_paragraph(blocks[i])]
        if paragraphs and all(map(_COOKIE_NOTICE.search, paragraphs)):
            yield from section


def _find_comment_threads(
    blocks: Sequence[Block], core_indices: Sequence[int]
) -> Iterator[int]:
    """Yield the block indices of unmarked comment threads.

    A thread is an element after the article with multiple entries, at least half of which start with an author line.
    """
    if _total_text_length([blocks[i] for i in core_indices]) < LONG_LENGTH:
        return
    for element in _elements_after(blocks, core_indices):
        runs = (
            list(run)
            for _, run in groupby(
                (blocks[i] for i in element), attrgetter("place.container")
            )
        )
        first_blocks = [run[0] for run in runs if any(map(_is_paragraph, run))]
        n_author_lines = sum(
            not block.place.in_heading and bool(_SIGNATURE.fullmatch(block.text))
            for block in first_blocks
        )
        if 2 * n_author_lines >= len(first_blocks) > 1:
            yield from element


def _remove_comments(blocks: Sequence[Block]) -> Iterator[Block]:
    """Clear the text of each element outside an article that starts with a heading such as "3 comments"."""
    comments_depth = previous_container = 0
    for block, next_block in zip(blocks, [*blocks[1:], None]):
        if block.shared_depth < comments_depth:
            comments_depth = 0
        context = block.place
        starts_section = (
            context.in_heading
            and not context.in_title
            and context.mark != ARTICLE
            and context.container != previous_container
        )
        if (
            starts_section
            and next_block
            and not comments_depth
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_depth = max(next_block.shared_depth, block.shared_depth + 1)
        previous_container = context.container
        yield replace(block, text="") if comments_depth else block


def _remove_teasers(blocks: Sequence[Block]) -> Sequence[Block]:
    """Clear teasers and comments: untitled ``<article>`` elements next to or inside one with a title and body text.

    A titled element that only has an article-like name may be a header, so an ``<article>`` with more text is kept.
    """
    article_blocks = [
        block for block in blocks if block.text and block.place.mark == ARTICLE
    ]
    titled_ids = {
        block.place.article for block in article_blocks if block.place.in_title
    }
    body_lengths = Counter()
    for block in article_blocks:
        body_lengths[block.place.article] += (
            0 if block.place.in_title else len(block.text)
        )
    main_length = sum(
        body_lengths.pop(article_id, 0) for article_id in {0, *titled_ids}
    )
    if not titled_ids or main_length < SHORT_LENGTH:
        return blocks
    teaser_ids = {
        article_id
        for article_id, length in body_lengths.items()
        if any(titled_ids) or length < main_length
    }
    return _clear_blocks(
        blocks,
        {i for i, block in enumerate(blocks) if block.place.article in teaser_ids},
    )


def _restrict_to_content_element(blocks: Sequence[Block]) -> Sequence[Block]:
    """Clear unmarked blocks outside a ``<main>`` or ``<article>`` containing most of the prose and the title, if any.

    Blocks with a weaker mark than that element keep their text but become UNMARKED, so the standard rules apply.
    """
    for is_inside, mark in (
        (attrgetter("place.in_main"), CONTENT),
        (attrgetter("place.article"), ARTICLE),
    ):
        titles = [block for block in blocks if block.text and block.place.in_title]
        prose = [
            block
            for block in blocks
            if block.link_share <= NEARLY_ALL_LINKS and not block.place.in_title
        ]
        has_most_prose = _total_text_length(list(filter(is_inside, prose))) >= max(
            _total_text_length(prose) / 2, SHORT_LENGTH
        )
        if has_most_prose and (not titles or any(map(is_inside, titles))):
            blocks = _clear_blocks(
                blocks,
                {i for i, block in enumerate(blocks) if block.place.mark == UNMARKED},
            )
            for i, block in enumerate(blocks):
                if block.text and block.place.mark < mark:
                    blocks[i] = replace(
                        block, place=replace(block.place, mark=UNMARKED)
                    )
    return blocks


def _find_article_blocks(blocks: Sequence[Block]) -> list[int]:
    """Return the indices of blocks marked ARTICLE, prepending the title if it sits just outside the article."""
    article_indices = [
        i
        for i, block in enumerate(blocks)
        if block.text and block.place.mark == ARTICLE
    ]
    if any(blocks[i].place.in_title for i in article_indices):
        return article_indices
    preceding_indices = (
        i
        for i in range(article_indices[0])
        if blocks[i].text and blocks[i].place.mark == CONTENT
    )
    return [i for i in preceding_indices if blocks[i].place.in_title][
        -1:
    ] + article_indices


def _select_content_mark(blocks: Sequence[Block]) -> int:
    """Return the most specific content mark that covers both a title and body text, or enough of the page's prose."""
    prose = [
        block for block in blocks if block.text and block.link_share <= NEARLY_ALL_LINKS
    ]
    min_length = _MIN_MARKED_SHARE * _total_text_length(prose)
    for mark in (ARTICLE, CONTENT):
        marked_blocks = [block for block in prose if block.place.mark >= mark]
        has_title_and_body = len({block.place.in_title for block in marked_blocks}) == 2
        if marked_blocks and (
            has_title_and_body or _total_text_length(marked_blocks) >= min_length
        ):
            return mark
    return UNMARKED


def _find_title_container_blocks(blocks: Sequence[Block], mark: int) -> Sequence[int]:
    """Return the block indices of the smallest element containing the page's last title and enough of its text.

    That element is treated as part of the article even if unmarked. Two long paragraphs in the title's container are
    sufficient, regardless of how much text follows. The result is empty if only the whole page qualifies.
    """
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.text and block.place.in_title and block.place.mark >= mark
    ]
    cum_lengths = [
        0,
        *accumulate(
            len(block.text) * (block.link_share <= MANY_LINKS) for block in blocks
        ),
    ]
    depths = [-1, *(block.shared_depth for block in blocks[1:]), -1]
    title_containers = [blocks[i].place.container for i in title_indices[-1:]]
    cum_long_counts = [
        0,
        *accumulate(
            len(block.text) >= LONG_LENGTH and block.place.container in title_containers
            for block in blocks
        ),
    ]
    start, end = (
        (title_indices[-1], title_indices[-1] + 1)
        if title_indices
        else (0, len(blocks))
    )
    while end - start < len(blocks):
        if cum_long_counts[end] - cum_long_counts[start] >= 2:
            return range(start, end)
        # A title with a single paragraph may be just the article's lead, so the threshold is doubled.
        if (
            cum_lengths[end] - cum_lengths[start]
            >= (1 if end - start > 2 else 2) * _MIN_MARKED_SHARE * cum_lengths[-1]
            and end - start > 1
        ):
            return range(start, end)
        depth = max(depths[start], depths[end])
        while depths[start] >= depth:
            start -= 1
        while depths[end] >= depth:
            end += 1
    return []

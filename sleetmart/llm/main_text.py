"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path with high text and punctuation counts per node. Both ratios and the path's
total text length are smoothed over the path tree, so headings, lists and short paragraphs are boosted by adjacent
prose. The three values are combined into one score, and paths that score close to the page's maximum are kept
(based on Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013).
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from sleetmart.llm.blocks import apply_text_udf, encode_utf8, with_struct_fields
from sleetmart.llm.html_blocks import HEADING_TAGS, Block, PageParser, TagPath

CONTENT_THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.5

# Decay factors for a ratio that propagates out of a layout container, or into a widget between paragraphs.
_CONTAINER_DECAY = 0.3
_WIDGET_DECAY = 0.4

# Minimum share of the text for a container to count as the article. The remaining text can therefore be four times
# as large, and is downweighted enough to stay below the threshold even in that case.
_MIN_ARTICLE_SHARE = 0.2
_OUTSIDE_ARTICLE_WEIGHT = 0.1

_CONTAINER_TAGS = frozenset({"div", "td", "center", "main", "article"})
_POST_TAGS = frozenset({"div", "li", "section", "article", "blockquote"})
_MAX_HEADLINE_DISTANCE = 3

# Sentence punctuation of the Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add ``blocks`` (content blocks in page order) and ``text`` (those blocks joined by spaces).

    A path is content if it scores at least ``threshold`` times the page's maximum, so tied paths are all kept. HTML
    entities are decoded and whitespace is collapsed. The entire page is parsed, regardless of length, nesting depth or
    malformed markup. Null, empty and boilerplate-only pages yield no blocks and empty text. Rows are processed
    independently, so there is no shuffle and duplicate rows get the same result. Existing columns with the same names
    are replaced.
    """

    def extract_batch(batch: Sequence[bytes]) -> dict[str, object]:
        return {
            "blocks": [
                extract_content_blocks(page.decode("utf-8-sig", "replace"), threshold)
                for page in batch
            ]
        }

    extracted_df = with_struct_fields(
        pages, apply_text_udf(extract_batch, "blocks array<string>", encode_utf8(html))
    )
    return extracted_df.withColumn("text", array_join("blocks", " "))


def extract_content_blocks(
    html: str, threshold: float = CONTENT_THRESHOLD
) -> list[str]:
    """Return the text of each content block in a page."""
    page = PageParser(html)
    blocks = _remove_boilerplate(page)
    if not (ratios := compute_path_ratios(blocks)):
        return []

    secondary_paths = _find_secondary_article_paths(page.paths, blocks, ratios)
    ratios = _downweight_outside_article(page.paths, blocks, ratios, secondary_paths)
    smoothed = _smooth_ratios(page.paths, blocks, ratios, secondary_paths)
    scores = {path: _combine_ratios(smoothed[path]) for path in ratios}
    min_score = threshold * max(scores.values())
    content_indices = [
        index
        for index, block in enumerate(blocks)
        if scores.get(block.path, -1) >= min_score
    ]
    content = [blocks[index] for index in content_indices]
    if content and not any(block.path.tag == "h1" for block in content):
        preceding = blocks[
            max(content_indices[0] - _MAX_HEADLINE_DISTANCE, 0) : content_indices[0]
        ]
        content[:0] = [
            block
            for block in preceding
            if block.path in ratios and _heads(block.path, content[0].path)
        ][-1:]
    return [block.text for block in content]


def compute_path_ratios(blocks: Sequence[Block]) -> dict[TagPath, np.ndarray]:
    """Compute non-link characters per node, punctuation per node and total non-link characters for each path.

    Paths with high link density are excluded. Headings next to non-link text are exempt, since they often link to
    their own page.
    """
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, link_chars in blocks:
        for index, count in enumerate(
            (1, len(text), link_chars, len(_PUNCTUATION.findall(text)))
        ):
            totals[path][index] += count

    text_paths = {
        path
        for path, (_, chars, linked, _) in totals.items()
        if linked <= MAX_LINK_DENSITY * chars
    }
    text_parents = {path.parent for path in text_paths}
    headings = {
        path
        for path in totals
        if path.tag in HEADING_TAGS and path.parent in text_parents
    }
    return {
        path: np.array(
            [(chars - linked) / nodes, (punctuation + 0.5) / nodes, chars - linked]
        )
        for path, (nodes, chars, linked, punctuation) in totals.items()
        if path in text_paths
        or path in headings
        or (path.tag == "h1" and path.in_article)
    }


def _combine_ratios(ratios: np.ndarray) -> float:
    return np.cbrt(ratios.prod())


def _heads(path: TagPath, content_path: TagPath) -> bool:
    """Check if ``path`` is the headline for content starting at ``content_path``, often just outside its container."""
    return path.tag == "h1" or (
        path.tag == "h2"
        and content_path.tag == "p"
        and path.parent is content_path.parent.parent
    )


def _remove_boilerplate(page: PageParser) -> list[Block]:
    """Return candidate content blocks, recovering articles nested inside elements that look like boilerplate."""

    def get_candidate_blocks() -> list[Block]:
        return [block for block in page.blocks if not block.path.is_furniture]

    blocks = get_candidate_blocks()
    headlines = {block.path for block in page.blocks if block.path.tag == "h1"}
    if headlines and all(path.is_furniture for path in headlines):
        # A form or a container like "sidebar-right" is only a page wrapper if it holds the headline and most prose.
        wrappers = _with_ancestors(page.paths, headlines)
        for path in page.paths[1:]:
            path.classify(is_wrapper=path in wrappers and not path.is_header)
        if _count_prose_chars(
            unwrapped := get_candidate_blocks()
        ) > 2 * _count_prose_chars(blocks):
            blocks = unwrapped
    return (
        blocks
        if compute_path_ratios(blocks)
        else [block for block in page.blocks if block.path.is_article_text]
    )


def _count_prose_chars(blocks: Iterable[Block]) -> int:
    return sum(
        len(text) - linked
        for path, text, linked in blocks
        if path.tag != "h1" and _PUNCTUATION.search(text)
    )


def _downweight_outside_article(
    paths: Sequence[TagPath],
    blocks: Sequence[Block],
    ratios: dict[TagPath, np.ndarray],
    secondary_paths: set[TagPath],
) -> dict[TagPath, np.ndarray]:
    """Downweight paths outside the headline's container, and outside its articles unless those are teasers or a lead.

    Article elements only affect the weights. One that contains just the headline and lead is scaled up to match the
    adjacent body. Comment threads outside the headline's container are dropped regardless of length.
    """
    thread_paths = _find_thread_paths(paths)
    primary_ratios = {
        path: values
        for path, values in ratios.items()
        if path not in thread_paths and path not in secondary_paths
    }
    lead_paths = _find_lead_paths(paths, blocks, primary_ratios)
    body_ratios = {
        path: values
        for path, values in primary_ratios.items()
        if path not in lead_paths or path.tag == "h1"
    }
    main_paths = (
        _find_headline_container_paths(paths, body_ratios) & ratios.keys()
    ) - secondary_paths
    article_paths = {path for path in main_paths if path.in_article or path.is_article}
    article_chars, total_chars = (
        sum(ratios[path][-1] for path in group)
        for group in (article_paths, article_paths | main_paths - thread_paths)
    )
    if lead_paths:
        main_paths = article_paths | main_paths - thread_paths
    elif article_paths and (
        article_chars >= _MIN_ARTICLE_SHARE * total_chars
        or any(path.tag == "h1" for path in article_paths)
    ):
        main_paths = article_paths

    # The larger a complete article's share of the text, the lower the weight of everything outside it.
    is_complete = not lead_paths and _has_headline_and_paragraph(article_paths)
    article_share = sum(ratios[path][-1] for path in article_paths - thread_paths) / (
        1 + sum(values[-1] for values in primary_ratios.values())
    )
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT * (1 - article_share if is_complete else 1)
    weights = dict.fromkeys(
        secondary_paths - thread_paths, _OUTSIDE_ARTICLE_WEIGHT**2
    ) | dict.fromkeys(primary_ratios, outside_weight)
    weights |= dict.fromkeys(main_paths, 1)
    if (
        lead_paths
        and (
            max_lead_ratios := np.max([ratios[path] for path in lead_paths], axis=0)
        ).all()
    ):
        best_ratios = max(
            (
                values
                for path, values in ratios.items()
                if path in main_paths or path in lead_paths
            ),
            key=_combine_ratios,
        )
        weights |= dict.fromkeys(lead_paths, best_ratios / max_lead_ratios)
    return {
        path: values * weights[path]
        for path, values in ratios.items()
        if path in weights
    }


def _find_lead_paths(
    paths: Sequence[TagPath], blocks: Sequence[Block], ratios: dict[TagPath, np.ndarray]
) -> set[TagPath]:
    """Return the paths of a lead-only article element: one paragraph or a small share of the text, followed by more."""
    headline_ancestors = _with_ancestors(
        paths, (path for path in ratios if path.tag == "h1")
    )
    if not (
        article_paths := _with_descendants(
            paths, (path for path in headline_ancestors if path.is_article)
        )
        & ratios.keys()
    ):
        return set()
    last_index = max(
        index for index, block in enumerate(blocks) if block.path in article_paths
    )
    trailing_chars = _count_prose_chars(
        block for block in blocks[last_index + 1 :] if block.path in ratios
    )
    article_chars = sum(ratios[path][-1] for path in article_paths)
    is_lead = article_chars < trailing_chars and (
        article_chars < _MIN_ARTICLE_SHARE * (article_chars + trailing_chars)
        or _count_paragraphs(blocks, article_paths) <= 1
    )
    return article_paths if is_lead else set()


def _count_paragraphs(blocks: Sequence[Block], paths: set[TagPath]) -> int:
    texts = (
        text
        for path, text, _ in blocks
        if path in paths and path.tag not in HEADING_TAGS
    )
    return sum(bool(_PUNCTUATION.search(text[-2:])) for text in texts)


def _find_secondary_article_paths(
    paths: Sequence[TagPath], blocks: Sequence[Block], ratios: dict[TagPath, np.ndarray]
) -> set[TagPath]:
    """Return the paths in article elements that have no headline, such as teasers and comments.

    Applies only if another article element has a headline and paragraphs. If that article has just one paragraph and
    there is only one secondary element, the element is treated as the rest of the article.
    """
    headline_ancestors = _with_ancestors(
        paths, (path for path in ratios if path.tag == "h1")
    )
    roots = [
        path
        for path in _with_ancestors(paths, ratios) - headline_ancestors
        if path.tag == "article"
    ]
    secondary_paths = _with_descendants(paths, roots)
    primary_paths = {
        path for path in ratios.keys() - secondary_paths if path.in_article
    }
    return (
        secondary_paths
        if _has_headline_and_paragraph(primary_paths)
        and (len(roots) != 1 or _count_paragraphs(blocks, primary_paths) > 1)
        else set()
    )


def _has_headline_and_paragraph(paths: Iterable[TagPath]) -> bool:
    return {"h1", "p"} <= {path.tag for path in paths}


def _find_thread_paths(paths: Sequence[TagPath]) -> set[TagPath]:
    """Return the paths in comment threads, detected as similar sibling elements that each start with a byline."""
    post_paths = [
        path for path in paths if path.signed_elements and path.tag in _POST_TAGS
    ]
    post_counts = Counter()
    for path in post_paths:
        post_counts[path.parent, path.tag, path.words] += path.signed_elements
    return _with_descendants(
        paths,
        (
            path
            for path in post_paths
            if post_counts[path.parent, path.tag, path.words] > 1
        ),
    )


def _find_headline_container_paths(
    paths: Sequence[TagPath], ratios: dict[TagPath, np.ndarray]
) -> set[TagPath]:
    """Return the paths in the smallest containers with a headline and enough text, or all paths if none qualifies."""
    subtree_chars = dict.fromkeys(paths, 0)
    min_chars = _MIN_ARTICLE_SHARE * sum(values[-1] for values in ratios.values())
    headline_ancestors = {path.parent for path in ratios if path.tag == "h1"}
    containers = set()
    for path in reversed(paths[1:]):
        subtree_chars[path] += (
            ratios[path][-1] if path in ratios and path.tag != "h1" else 0
        )
        subtree_chars[path.parent] += subtree_chars[path]
        if (
            path in headline_ancestors
            and subtree_chars[path] >= min_chars
            and not path.in_article
        ):
            containers.add(path)
        elif path in headline_ancestors:
            headline_ancestors.add(path.parent)
    return _with_descendants(paths, containers) or set(paths)


def _with_descendants(
    paths: Sequence[TagPath], roots: Iterable[TagPath]
) -> set[TagPath]:
    """Return ``roots`` and all their descendants."""
    descendants = set(roots)
    for path in paths:
        if path.parent in descendants:
            descendants.add(path)
    return descendants


def _with_ancestors(
    paths: Sequence[TagPath], start_paths: Iterable[TagPath]
) -> set[TagPath]:
    """Return ``start_paths`` and all their ancestors."""
    ancestors = set(start_paths)
    for path in reversed(paths[1:]):
        if path in ancestors:
            ancestors.add(path.parent)
    return ancestors


def _smooth_ratios(
    paths: Sequence[TagPath],
    blocks: Sequence[Block],
    ratios: dict[TagPath, np.ndarray],
    secondary_paths: set[TagPath],
) -> dict[TagPath, np.ndarray]:
    """Propagate ratios up and down the tree with decay at container boundaries, keeping the maximum for each path."""
    subtree_nodes = dict.fromkeys(paths, 0)
    for block in blocks:
        subtree_nodes[block.path] += 1
    smoothed = dict.fromkeys(paths, np.zeros(3)) | ratios

    for path in reversed(paths[1:]):
        subtree_nodes[path.parent] += subtree_nodes[path]
        is_container = (
            path.is_article
            or path.tag in _CONTAINER_TAGS
            and (subtree_nodes[path] > 1 or path.is_main)
        )
        decay = (
            _CONTAINER_DECAY
            if is_container and not path.in_article or _is_top_level_container(path)
            else 1
        )
        smoothed[path.parent] = np.maximum(
            smoothed[path.parent], decay * smoothed[path]
        )
    paragraph_parents = {path.parent for path in ratios if path.tag == "p"}
    for path in paths[1:]:
        is_widget = path.is_named_box and path.parent in paragraph_parents
        is_standalone = (
            _is_top_level_container(path)
            or path.tag == "article"
            and path in secondary_paths
        )
        decay = _CONTAINER_DECAY if is_standalone else _WIDGET_DECAY if is_widget else 1
        smoothed[path] = np.maximum(smoothed[path], decay * smoothed[path.parent])
    return smoothed


def _is_top_level_container(path: TagPath) -> bool:
    return path.parent.parent is None and (
        path.tag in _CONTAINER_TAGS or path.tag == "section"
    )

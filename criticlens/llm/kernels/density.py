"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from dataclasses import dataclass
from itertools import groupby

from criticlens.llm.kernels.dom import Element, Page

# Markers of non-article content: tags, ARIA roles, and words in class names or ids.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe context, not the element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Tags eligible as a content root. Paragraphs, lists and tables are excluded regardless of density.
_CONTAINERS = frozenset("article body center div form main section td".split())
_MENU_LINK_RATIO = 0.7
# Additional subtrees count as content if they reach this fraction of the maximum density sum.
_EXTRA_CONTENT_RATIO = 0.3


@dataclass
class Subtree:
    """Character, tag, link and headline counts for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    headlines: int = 0

    def density(self, body: "Subtree") -> float:
        """Return characters per tag, penalised by link ratio. Zero divisors are treated as 1."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        expected = max(body.link_chars, 1) / body.chars * self.chars
        base = math.log(
            self.chars / non_link_chars * max(self.link_chars, 1) + expected + math.e
        )
        ratio = self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        return self.chars / tags * math.log(ratio, base)


def compute_subtree_stats(page: Page, excluded: list[bool]) -> list[Subtree]:
    """Compute subtree counts for every element, skipping excluded elements."""
    in_link = _propagate_to_descendants(
        page, [element.tag == "a" for element in page.elements]
    )
    subtrees = [
        Subtree(headlines=element.tag in ("h1", "main")) for element in page.elements
    ]
    for index, _, text in page.texts:
        if not excluded[index]:
            chars = len(text.strip())
            subtrees[index].chars += chars
            subtrees[index].link_chars += chars * in_link[index]
    for element in reversed(page.elements[1:]):
        if not excluded[element.number]:
            child = subtrees[element.number]
            parent = subtrees[element.parent]
            parent.chars += child.chars
            parent.link_chars += child.link_chars
            parent.tags += child.tags + 1
            parent.link_tags += child.link_tags + (element.tag == "a")
            parent.headlines += child.headlines
    return subtrees


def main_text(html: str) -> str:
    """Extract the main text of a page, one block per line."""
    page = Page(html)
    invisible = [
        element.tag in ("script", "style", "title") for element in page.elements
    ]
    raw_stats = compute_subtree_stats(page, invisible)
    is_boilerplate = _mark_boilerplate(page, raw_stats)
    is_content = _mark_content(
        page, compute_subtree_stats(page, is_boilerplate), raw_stats
    )
    texts = (
        text
        for text in page.texts
        if is_content[text[0]] and not is_boilerplate[text[0]]
    )
    lines = (
        "".join(text[2] for text in line)
        for _, line in groupby(texts, lambda text: text[1])
    )
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


def _mark_content(
    page: Page, subtrees: list[Subtree], raw_stats: list[Subtree]
) -> list[bool]:
    """Flag the subtree with the maximum sum of child densities, plus related content.

    The threshold is the minimum density on the path from that subtree to the body. If the path
    includes an `article` or a page section containing a headline, that element is the content root.
    Otherwise, every element reachable from the body without falling below the threshold contributes
    its highest-scoring subtree. Link lists below the threshold are excluded in both cases.
    """
    elements = page.elements
    densities = [subtree.density(subtrees[0]) for subtree in subtrees]
    max_sums = _max_density_sums(page, subtrees, densities)
    max_sum, best_idx = max_sums[0]
    path = [best_idx]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    threshold = min(densities[index] for index in path)
    sparse = [density < threshold for density in densities]

    for i in path:
        is_headline_section = (
            subtrees[i].headlines and raw_stats[i].chars < raw_stats[0].chars
        )
        if is_headline_section or elements[i].tag == "article":
            roots = {i}
            break
    else:
        candidates = (
            best
            for best, pruned in zip(max_sums, _propagate_to_descendants(page, sparse))
            if not pruned
        )
        roots = {
            root
            for total, root in candidates
            if total >= _EXTRA_CONTENT_RATIO * max_sum
        }
        roots.update(
            [element.number for element in elements[:best_idx] if element.tag == "h1"][
                -1:
            ]
        )

    in_content = _propagate_to_descendants(
        page, [element.number in roots for element in elements]
    )
    menus = [
        is_sparse and _is_link_list(*node)
        for is_sparse, *node in zip(sparse, elements, subtrees)
    ]
    return [
        selected and not in_menu
        for selected, in_menu in zip(in_content, _propagate_to_descendants(page, menus))
    ]


def _max_density_sums(
    page: Page, subtrees: list[Subtree], densities: list[float]
) -> list[tuple[float, int]]:
    """Return (maximum sum of child densities, index of that element) for each subtree."""
    sums = [0.0] * len(subtrees)
    direct_chars = [subtree.chars for subtree in subtrees]
    for element in page.elements[1:]:
        sums[element.parent] += densities[element.number]
        direct_chars[element.parent] -= subtrees[element.number].chars
    # Treat an element's direct text as one additional child.
    max_sums = [
        (
            (sums[i] + Subtree(direct_chars[i]).density(subtrees[0]), i)
            if element.tag in _CONTAINERS
            else (-1.0, i)
        )
        for i, element in enumerate(page.elements)
    ]
    for element in reversed(page.elements[1:]):
        max_sums[element.parent] = max(
            max_sums[element.parent], max_sums[element.number]
        )
    return max_sums


def _is_link_list(element: Element, subtree: Subtree) -> bool:
    return (
        (element.tag in _CONTAINERS or element.tag in ("ul", "ol"))
        and subtree.link_tags > 1
        and subtree.link_chars > _MENU_LINK_RATIO * subtree.chars
    )


def _mark_boilerplate(page: Page, raw_stats: list[Subtree]) -> list[bool]:
    """Flag subtrees marked as boilerplate, unless they contain a headline and most of the text."""
    elements = page.elements
    article_mask = _propagate_to_descendants(
        page, [element.tag in ("article", "main") for element in elements]
    )
    flags = [
        _has_boilerplate_marker(element, in_article)
        and not (stats.headlines and 2 * stats.chars > raw_stats[0].chars)
        for element, in_article, stats in zip(elements, article_mask, raw_stats)
    ]
    return _propagate_to_descendants(page, flags)


def _has_boilerplate_marker(element: Element, in_article: bool) -> bool:
    get_attr = element.attributes.get
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{get_attr('class', '')} {get_attr('id', '')}"
    )
    names = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or get_attr("role") in _BOILERPLATE_ROLES
        or names & _BOILERPLATE_NAMES
        or ("header" in (element.tag, *names) and not in_article)
        or "hidden" in element.attributes
        or _HIDDEN_STYLE.search(get_attr("style") or "")
    )


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    flags = list(flags)
    for element in page.elements:
        flags[element.number] |= flags[element.parent]
    return flags

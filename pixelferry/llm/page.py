"""Extract the main text of a single page, given the subtrees that recur across its site."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Iterator
from itertools import accumulate

from pixelferry.llm import markup
from pixelferry.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    NAMED_FURNITURE,
    Element,
)

_HEADLINE_FACTOR = 3
_MIN_MENU_LINKS = 3
_TABLE_PARTS = frozenset("table tbody td tfoot th thead tr".split())


class Page:
    """A parsed HTML page with markup-declared boilerplate (menus, ads, comments, etc.) removed."""

    def __init__(self, html: str) -> None:
        self._elements, self._pieces = markup.parse(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        self._root = self._elements[0]
        self._links = [element for element in self._elements if element.tag == "a"]
        self._remove_declared_furniture()

    def subtree_hashes(self) -> list[int]:
        """Return the distinct hashes of the page's block elements in ascending order."""
        return sorted(
            {
                element.hash
                for element in self._elements
                if element.tag in markup.BLOCK_TAGS
            }
        )

    def declared_text(self) -> str:
        """Return the main text based on markup alone, without template detection."""
        return self._text(self._articles or [self._root])

    def main_text(
        self, recurring_hashes: Container[int], site_wide_hashes: Container[int]
    ) -> str:
        """Remove the site template and return the remaining main text.

        If no article is marked up, the content is located by its non-recurring text. Within the
        content, recurring prose such as a quotation is kept unless it is in ``site_wide_hashes``.
        """
        template = _find_outermost(
            self._root, lambda element: element.hash in recurring_hashes
        )
        # A headline with prose counts as an article, even if the site published it several times.
        unique_length = self._scale(
            e for e in template if e.hash in site_wide_hashes or not _is_article(e)
        )
        text_length = self._scale()
        content_roots = self._articles or [
            self._descend(unique_length if unique_length(self._root) else text_length)
        ]
        prose_tags = (
            markup.PROSE_TAGS | _TABLE_PARTS if self._articles else markup.PROSE_TAGS
        )
        for content_root in content_roots:
            template = list(
                _find_template_elements(
                    content_root,
                    recurring_hashes,
                    site_wide_hashes,
                    unique_length,
                    prose_tags,
                )
            )
            # If most of an article matches the template, the site has several versions of it.
            removal_limit = (
                text_length(content_root) / 2
                if self._articles
                else text_length(content_root)
            )
            if sum(map(text_length, template)) < removal_limit:
                self._remove(template)
        if not self._articles:
            self._remove(
                _find_outermost(
                    self._root, lambda e: not text_length(e) and _is_menu(e)
                )
            )
        return self._text(content_roots)

    def _remove_declared_furniture(self) -> None:
        text_length = self._scale()

        def is_boilerplate(element: Element) -> bool:
            if element.kind != NAMED_FURNITURE or 2 * text_length(
                element
            ) <= text_length(self._root):
                return element.kind in (FURNITURE, NAMED_FURNITURE)
            # A form or a "sidebar-layout" may wrap the whole page.
            if _is_article(element) or "main" in element.holds:
                return False
            return not (
                "article" in element.holds
                and text_length(element) == text_length(self._root)
            )

        boilerplate = set(_find_outermost(self._root, is_boilerplate))
        self._remove(boilerplate)
        candidates = _find_outermost(
            self._root, lambda e: e.kind == ARTICLE or e in boilerplate
        )
        self._articles = [
            element for element in candidates if element not in boilerplate
        ]
        candidates = _find_outermost(
            self._root, lambda e: e.kind == MAIN or e in boilerplate
        )
        self._main = next(
            (element for element in candidates if element not in boilerplate),
            self._root,
        )

        top_level = _find_outermost(
            self._root, lambda e: e.kind in (ARTICLE, MAIN, HEADER)
        )
        self._remove(element for element in top_level if element.kind == HEADER)
        for header in _find_outermost(self._root, lambda e: e.kind == HEADER):
            headings = list(
                _find_outermost(header, lambda e: e.tag in markup.HEADING_TAGS)
            )
            self._pieces[header.start : header.stop] = self._only(headings, header)
        for article in self._articles:
            # Treat nested articles as user comments.
            comments = list(_find_outermost(article, lambda e: e.kind == ARTICLE))
            if sum(map(text_length, comments)) < text_length(article):
                self._remove(comments)

    def _descend(self, text_length: Callable[[Element], int]) -> Element:
        """Return the deepest element that holds most of the text without splitting any prose."""
        element = self._main
        headline = next(
            (e for e in self._elements if e.tag == "h1" and text_length(e)), None
        )
        cum_breaks = [0, *accumulate(piece == markup.BREAK for piece in self._pieces)]

        def has_headline(child: Element) -> bool:
            return headline is not None and child.start <= headline.start < child.stop

        def score_child(child: Element) -> int:
            # Boost prose next to the headline so it outranks comments and ads several times longer.
            if has_headline(child):
                return _HEADLINE_FACTOR * (text_length(child) - text_length(headline))
            return text_length(child)

        while element.children:
            best = max(element.children, key=score_child)
            siblings = [
                child
                for child in element.children
                if child is not best and text_length(child)
            ]
            has_similar_sibling = best.look not in ("div", *_TABLE_PARTS) and any(
                sibling.look == best.look for sibling in siblings
            )
            if (
                score_child(best) <= sum(map(text_length, siblings))
                or cum_breaks[best.start] == cum_breaks[best.stop]
                or text_length(element)
                > text_length(best) + sum(map(text_length, siblings))
                or has_similar_sibling
                or any(child.tag in markup.PROSE_TAGS for child in [best, *siblings])
                or any(map(has_headline, siblings))
            ):
                break
            element = best
        return element

    def _scale(self, excluded: Iterable[Element] = ()) -> Callable[[Element], int]:
        """Build a function that returns an element's text length, skipping links and ``excluded``."""
        lengths = [len(piece.strip(" \t\r\n\0|·»")) for piece in self._pieces]
        masked_end = 0
        for element in sorted(
            [*self._links, *excluded], key=lambda element: element.start
        ):
            start = max(element.start, masked_end)
            masked_end = max(element.stop, masked_end)
            lengths[start:masked_end] = [0] * (masked_end - start)
        prefix_sums = [0, *accumulate(lengths)]
        return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]

    def _remove(self, elements: Iterable[Element]) -> None:
        for element in elements:
            self._pieces[element.start : element.stop] = self._only([], element)

    def _only(self, blocks_to_keep: list[Element], element: Element) -> list[str]:
        """Return the element's text pieces, blanking those outside ``blocks_to_keep``."""
        pieces = [""] * (element.stop - element.start)
        for block in blocks_to_keep:
            start, stop = block.start - 1, block.stop
            pieces[start - element.start : stop - element.start] = self._pieces[
                start:stop
            ]
        return pieces

    def _text(self, elements: list[Element]) -> str:
        raw_text = markup.BREAK.join(
            "".join(self._pieces[e.start : e.stop]) for e in elements
        )
        return "\n".join(
            filter(None, (" ".join(b.split()) for b in raw_text.split(markup.BREAK)))
        )


def _find_outermost(
    root: Element, predicate: Callable[[Element], bool]
) -> Iterator[Element]:
    """Yield the outermost descendants of ``root`` that match ``predicate``, in document order."""
    stack = root.children[::-1]
    while stack:
        element = stack.pop()
        if predicate(element):
            yield element
        else:
            stack += element.children[::-1]


def _find_template_elements(
    content_root: Element,
    recurring_hashes: Container[int],
    site_wide_hashes: Container[int],
    unique_length: Callable[[Element], int],
    prose_tags: Container[str],
) -> Iterator[Element]:
    stack = [content_root]
    while stack:
        children = stack.pop().children
        unique_children = [child for child in children if unique_length(child)]
        signatures = {child.look for child in unique_children}
        for child in children:
            is_among_similar = (
                child.look in signatures
                and unique_children[0].start <= child.start <= unique_children[-1].start
            )
            is_prose = child.tag in prose_tags or is_among_similar
            if child.hash in site_wide_hashes or (
                child.hash in recurring_hashes and not is_prose
            ):
                yield child
            else:
                stack.append(child)


def _is_article(element: Element) -> bool:
    return {"h1", "p"} <= element.holds


def _is_menu(element: Element) -> bool:
    items = (node for child in element.children for node in [child, *child.children])
    return sum(item.tag == "a" for item in items) >= _MIN_MENU_LINKS

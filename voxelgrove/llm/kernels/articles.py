"""Extract a page's article using per-node statistics from the host's wrapper.

A block's weight is the average non-link text length of its slots across the host. Template text gets a
near-zero weight, and repeated records, such as comments, weigh less than repeated paragraphs. The article is
found by descending to the highest-weight block that directly contains prose. A headline or article markup
boosts a block's weight. Blocks marked up as boilerplate, such as menus and adverts, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

from voxelgrove.llm.kernels.markup import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    PROSE_TAGS,
    TEXT_TAG,
    Node,
)
from voxelgrove.llm.kernels.wrappers import align, are_similar, to_literal

_TEMPLATE_WEIGHT = 0.02
_DECLARED_WEIGHT = 8
_HEADLINE_WEIGHT = 3
_RECORD_DAMPING = 0.5
_OWN_PROSE_RATIO = 0.2
_LINK_LIST_RATIO = 0.8
# Within an article, text counts as template text only if it is identical on at least this many pages.
_TEMPLATE_PAGES = 5
_LAYOUT_LABELS = frozenset({"div.:", "table.:", "tr.:", "td.:"})


class _Block:
    """A page node paired with its matching wrapper node, `model`. An unmatched node is its own model."""

    def __init__(self, node: Node, model: Node):
        self.term = node
        self.model = model
        self.children = []
        self.is_constant = (
            model.count > 1
            and model.text is not None
            and to_literal(model.text) == to_literal(node.text)
        )
        self.has_headline = node.tag == "h1"
        self.has_main = node.tag == MAIN
        self.has_declared = node.tag in (MAIN, ARTICLE)
        text_weight = (
            (model.chars - model.link_chars + 1) / model.count
            if node.tag == TEXT_TAG
            else 0.0
        )
        self.weight = self.gross_weight = (
            text_weight * _TEMPLATE_WEIGHT if self.is_constant else text_weight
        )

        if node.children:
            alignment = (
                [None] * len(node.children)
                if model is node
                else align(model.children, node.children)
            )
            for child, match in zip(node.children, alignment):
                self._adopt(_Block(child, match[1] if match else child))

    def _adopt(self, child: _Block) -> None:
        self.children.append(child)
        self.has_headline |= child.has_headline
        self.has_main |= child.has_main
        self.has_declared |= child.has_declared
        self.gross_weight += child.gross_weight

    def drop_furniture(self, page_weight: float, in_article: bool = False) -> None:
        """Remove blocks marked up as boilerplate and compute the weights of the remaining blocks."""
        in_article = in_article or self.term.role in (MAIN, ARTICLE)
        content_blocks = []
        for child in self.children:
            if child.term.role != FURNITURE or child.holds_the_article(page_weight):
                content_blocks.append(child)
            elif in_article:
                content_blocks += child.headlines()
        self.children, weight_by_model = content_blocks, {}
        for child in content_blocks:
            child.drop_furniture(page_weight, in_article)
            repeats = max(child.model.count / self.model.count, 1)
            weight = child.weight * (
                repeats ** _RECORD_DAMPING if child.is_container() else repeats
            )
            weight_by_model[id(child.model)] = max(
                weight, weight_by_model.get(id(child.model), 0)
            )
        self.weight += sum(weight_by_model.values())
        if self.term.role in (MAIN, ARTICLE):
            self.weight *= _DECLARED_WEIGHT
        if any(
            child.term.tag == "h1" and not child.is_all_constant()
            for child in content_blocks
        ):
            self.weight *= _HEADLINE_WEIGHT

    def is_container(self) -> bool:
        return self.term.tag != TEXT_TAG and self.term.tag not in PROSE_TAGS

    def holds_the_article(self, page_weight: float) -> bool:
        """Return whether this apparent boilerplate wraps the article, e.g. a page-wide form or `with-sidebar` layout."""
        could_wrap = self.has_declared or self.term.tag in ("div", "form")
        return (
            self.has_main
            or could_wrap
            and self.has_headline
            and 2 * self.gross_weight > page_weight
        )

    def headlines(self) -> list[_Block]:
        return (
            [self]
            if self.term.tag == "h1"
            else [headline for child in self.children for headline in child.headlines()]
        )

    def article(self) -> list[_Block]:
        """Return the article block, preceded by its headline if the headline is outside the block."""
        containers = [child for child in self.children if child.is_container()]
        if self.term.role == ARTICLE or not containers:
            return [self]
        best = max(containers, key=lambda child: child.weight)
        total_weight, container_weight = (
            sum(child.weight for child in blocks)
            for blocks in (self.children, containers)
        )
        child_tags = {
            child.term.tag for child in self.children if not child.is_all_constant()
        }
        has_own_prose = (
            {"h1", "p"} <= child_tags
            or total_weight - container_weight > _OWN_PROSE_RATIO * total_weight
        )
        if (
            has_own_prose
            and not best.has_declared
            or any(child.continues(best) for child in containers)
        ):
            return [self]
        preceding = (
            [] if best.has_headline else self.children[: self.children.index(best)]
        )
        titles = [
            title
            for child in preceding
            for title in child.headlines()
            if not title.is_all_constant()
        ]
        return titles[-1:] + best.article()

    def continues(self, best: _Block) -> bool:
        """Return whether this is another section of the same article as `best`, the highest-weight section."""
        if self is best or not self.weight or best.has_declared:
            return False
        is_similar = best.term.label not in _LAYOUT_LABELS and are_similar(
            self.term, best.term
        )
        return (
            self.model is best.model
            or is_similar
            or self.term.tag == best.term.tag == "section"
        )

    def is_all_constant(self) -> bool:
        return (
            self.is_constant
            or bool(self.children)
            and all(child.is_all_constant() for child in self.children)
        )

    def texts(self, in_prose: bool = False) -> Iterator[_Block]:
        """Yield text blocks in document order, skipping link-dense slots outside paragraphs and headings."""
        if self.term.tag == TEXT_TAG and (
            in_prose or self.model.link_chars <= _LINK_LIST_RATIO * self.model.chars
        ):
            yield self
        for child in self.children:
            yield from child.texts(
                self.term.tag == "p" or self.term.tag in HEADING_TAGS
            )


def extract_article_blocks(page: Node, wrapper: Node | None) -> list[str]:
    """Return the text blocks of the page's article in document order."""
    root = _Block(page, wrapper or page)
    article_texts = []
    root.drop_furniture(root.gross_weight)
    for block in root.article():
        texts = list(block.texts())
        min_template_count = max(_TEMPLATE_PAGES, block.model.count)
        variable_texts = [
            text
            for text in texts
            if not (text.is_constant and text.model.count >= min_template_count)
        ]
        is_duplicate_article = 2 * sum(
            text.model.chars for text in variable_texts
        ) < sum(text.model.chars for text in texts)
        article_texts += [
            text.term.text
            for text in (texts if is_duplicate_article else variable_texts)
        ]
    return article_texts

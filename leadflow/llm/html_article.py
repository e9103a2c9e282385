"""Select the text slots of a page that contain its article.

The site wrapper provides cross-page statistics: a slot whose text rarely changes between articles
is template text, a slot that is mostly links is a menu, and the article is the region with the most
varying text. Markup hints such as ``<nav>`` or ``class="comments"`` are also used, and serve as the
fallback when a host has only one page.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator
from functools import cached_property

from leadflow.llm.html_tokens import HEADINGS, Role, Text
from leadflow.llm.wrappers import GROUP, SLOT, Term, match_page, page_wrapper

_CONTAINER_ROLES = (Role.BOX, Role.ARTICLE, Role.MAIN)
_NON_CONTENT_ROLES = (Role.FURNITURE, Role.HEADER, Role.HIDDEN)
_ARTICLE_MARKER_ROLES = {Role.HEADLINE, Role.ARTICLE, Role.MAIN}
# Labels of boilerplate elements that some sites wrap their articles in.
_FORM_OR_WIDGET_PATTERN = re.compile(
    r"form\b|(?:div|section)\.(?!.*comment).*(?:widget|sidebar)", re.IGNORECASE
)
_TABLE_PARTS = ("table", "thead", "tbody", "tfoot", "tr")
# Score multipliers for a container that includes the headline or an article/main landmark.
_HEADLINE_BONUS = 3
_LANDMARK_BONUS = 20
# Prefer a container over its parent if its score exceeds the parent's own text weight by this factor.
_DOMINANCE_RATIO = 5
# Minimum number of distinct articles, all containing a prose block, for it to count as template text.
_MIN_ARTICLES_FOR_CONSTANT = 5
# A sibling of the article body that averages less varying text than this is treated as a byline or date.
_PARAGRAPH_CHARS = 100


def extract_article_text(html: str, wrapper: Term | None = None) -> str:
    """Return the article's text blocks in document order, one per line."""
    page = page_wrapper(html)
    return "\n".join(text for _, text in sorted(_Page(page, wrapper).article()))


class _Page:
    """A page's terms, scored with site wrapper statistics where matched and page statistics otherwise."""

    def __init__(self, root: Term, wrapper: Term | None):
        terms = root.walk()
        self._root = root
        self._site = {term: term for term in terms} | dict(
            match_page(wrapper, root) if wrapper else ()
        )
        chars = root.totals(lambda slot: slot.chars - slot.link_chars)
        self._varying_slots = root.totals(self._varies)
        self._weight: dict[Term, float] = {}
        self._holds: dict[Term, set[Role]] = {}
        for term in reversed(terms):
            self._assess(term, holds_most=2 * chars[term] > chars[root])

    def article(self) -> list[tuple[int, str]]:
        """Return the article's blocks as ``(position, text)`` pairs."""
        path = self._path()
        region = path[-1]
        blocks = self._blocks(region)
        if not blocks or Role.HEADLINE in self._holds[region]:
            return blocks
        start = min(blocks)[0]
        title = self._headline_outside(path, start) or self._lesser_title(path, start)
        if title and len(path) > 1 and region.role is Role.BOX:
            for part in self._other_parts(
                region, path[-2], range(title[-1][0] + 1, start)
            ):
                blocks += self._blocks(part)
        return list({*title, *blocks})

    def _path(self) -> list[Term]:
        """Return the path of containers from the root to the article container."""
        path = [self._root]
        while path[-1].role is not Role.ARTICLE and (
            inner := self._inner_container(path[-1])
        ):
            path.append(inner)
        # Unclosed containers nest with one paragraph each. Each step down drops little text, but the losses add up.
        marker_depths = [
            depth
            for depth, term in enumerate(path)
            if _ARTICLE_MARKER_ROLES & {term.role, *self._holds[term]}
        ]
        skipped_weights = {
            depth: self._own_weight(path[depth])
            for depth in range(max(marker_depths, default=0), len(path) - 1)
        }
        if sum(skipped_weights.values()) > self._weight[path[-1]]:
            del path[min(filter(skipped_weights.get, skipped_weights)) + 1 :]
        return path

    def _own_weight(self, container: Term) -> float:
        return sum(
            self._weight[child]
            for child in _flatten_children(container)
            if child.role is Role.PROSE
        )

    def _other_parts(
        self, body: Term, parent: Term, lead_range: range
    ) -> Iterator[Term]:
        """Yield siblings structured like the body: a lead between title and body, and later parts of the same kind."""
        labels = {term.label for term in body.walk()}
        for sibling in _flatten_children(parent):
            if (
                sibling is body
                or sibling.role is not Role.BOX
                or self._weight[sibling] < _PARAGRAPH_CHARS
            ):
                continue
            start = min(_text_positions(sibling))
            is_continuation = (
                start >= lead_range.stop
                and sibling.kind == body.kind
                and "." in sibling.label
            )
            if (is_continuation or start in lead_range) and all(
                term.label in labels for term in sibling.walk()[1:]
            ):
                yield sibling

    def _blocks(self, region: Term) -> list[tuple[int, str]]:
        """Return the region's blocks, excluding menu items and lines repeated in every article on the site.

        Table cells and headlines are kept even if they are links. Constant cells are also kept, as
        are constant headings unless no content follows them.
        """
        cells, titles, headings = (
            _find_slots(region, tags) for tags in ({"td", "th"}, {"h1"}, HEADINGS)
        )
        blocks, varying = [], []
        for slot in self._slots(region, self._threads(region)):
            for pos, block in slot.texts:
                if (
                    slot in cells
                    or slot in titles
                    or not self._is_menu_item(block, slot)
                ):
                    blocks.append((pos, block.text))
                    if slot in cells or not self._is_constant(block, slot):
                        varying.append((pos, block.text))
        if 2 * sum(len(text) for _, text in varying) <= sum(
            len(text) for _, text in blocks
        ):
            return blocks
        end = max(varying)[0]
        content_positions = {pos for pos, _ in varying} | {
            pos for slot in headings for pos, _ in slot.texts if pos < end
        }
        return [block for block in blocks if block[0] in content_positions]

    def _assess(self, term: Term, holds_most: bool) -> None:
        """Record the term's weight (average varying text, excluding links and headlines) and the roles it contains."""
        site_term = self._site[term]
        nested_roles = {role for child in term.body for role in self._holds[child]}
        if term.role in (Role.FURNITURE, Role.HEADER):
            # Some sites wrap the whole page in a form, or in a container named after its sidebar.
            has_body = any(self._weight[child] for child in term.body)
            if (
                Role.MAIN in nested_roles
                or term.role is Role.FURNITURE
                and Role.HEADLINE in nested_roles
                and holds_most
                and has_body
            ):
                term.role = Role.BOX
            elif has_body and self._frames_articles(term):
                term.role = Role.BOX
        if term.role in _NON_CONTENT_ROLES:
            self._weight[term], self._holds[term] = 0, set()
        elif term.role is Role.HEADLINE:
            self._weight[term], self._holds[term] = 0, (
                set() if self._is_template(term) else {Role.HEADLINE}
            )
        elif term.label == SLOT:
            self._weight[term], self._holds[term] = (
                _varying_chars(site_term) / site_term.pages,
                set(),
            )
        else:
            is_list = term.role in _CONTAINER_ROLES and site_term.repeated
            weight = sum(self._weight[child] for child in term.body)
            self._weight[term] = (
                weight * (site_term.pages / site_term.times) ** 0.5
                if is_list
                else weight
            )
            self._holds[term] = nested_roles if is_list else nested_roles | {term.role}

    def _frames_articles(self, term: Term) -> bool:
        """Return whether a form or widget contains nearly all varying text, site-wide or on the pages that have it."""
        site_term, root = self._site[term], self._root
        if (
            site_term.pages < 2
            or not _is_form_or_widget(term)
            or self._is_template(term)
        ):
            return False
        site_varying, page_varying, avg_chars, differing_slots = self._frame_evidence
        if site_varying[site_term] > _DOMINANCE_RATIO * (
            site_varying[self._site[root]] - site_varying[site_term]
        ):
            return True
        # Text outside this element on other pages, with no match on this page, may be those pages' articles.
        unmatched_chars = max(
            site_term.beside / site_term.pages - (avg_chars[root] - avg_chars[term]), 0
        )
        return differing_slots[term] > 0 and page_varying[term] > _DOMINANCE_RATIO * (
            page_varying[root] - page_varying[term] + unmatched_chars
        )

    @cached_property
    def _frame_evidence(self) -> tuple[dict[Term, float], ...]:
        """Varying text per site term, then average varying text, average text and differing slots per page term."""
        site_terms, root = self._site, self._root
        return (
            _totals_including_widgets(site_terms[root], _varying_chars),
            _totals_including_widgets(
                root,
                lambda slot: _varying_chars(site_terms[slot]) / site_terms[slot].pages,
            ),
            root.totals(
                lambda slot: (site_terms[slot].chars - site_terms[slot].link_chars)
                / site_terms[slot].pages
            ),
            root.totals(lambda slot: site_terms[slot].n_contents > 1),
        )

    def _inner_container(self, term: Term) -> Term | None:
        """Return the child that contains the entire article, or None if there is none."""
        children = _flatten_children(term)
        best = max(
            (child for child in children if child.role in _CONTAINER_ROLES),
            key=self._score,
            default=None,
        )
        if best is None:
            return None
        own_weight = self._own_weight(term)
        has_landmark = bool(self._holds[best] & {Role.ARTICLE, Role.MAIN})
        if own_weight and not has_landmark and Role.HEADLINE not in self._holds[best]:
            if best.repeated or any(child.role is Role.HEADLINE for child in children):
                return None
        sections = [
            child
            for child in children
            if child.kind == best.kind and child.tag == "section"
        ]
        if len(sections) > 1 and not has_landmark:
            return None
        return best if self._score(best) > _DOMINANCE_RATIO * own_weight else None

    def _score(self, container: Term) -> float:
        roles = self._holds[container]
        score = (
            (self._weight[container] + 1) * _HEADLINE_BONUS
            if Role.HEADLINE in roles
            else self._weight[container]
        )
        if roles & {Role.ARTICLE, Role.MAIN}:
            return score * _LANDMARK_BONUS ** (2 if Role.HEADLINE in roles else 1)
        return score

    def _slots(self, term: Term, excluded: set[Term]) -> Iterator[Term]:
        """Yield the term's descendant slots, skipping subtrees that markup or statistics identify as non-content."""
        parents = [term]
        for parent in parents:
            for child in parent.body:
                is_inset = child.role is Role.BOX and parent.tag not in _TABLE_PARTS
                if child.label == SLOT:
                    yield child
                elif child.role in _NON_CONTENT_ROLES or child in excluded:
                    continue
                elif not (
                    (is_inset or child.role is Role.PROSE and "." in child.label)
                    and self._is_template(child)
                ):
                    parents.append(child)

    def _threads(self, region: Term) -> set[Term]:
        """Find unlabelled comment threads: nested articles or repeated containers after the last paragraph."""
        children = _flatten_children(region)
        prose = [
            child
            for child in children
            if child.role is Role.PROSE and self._weight[child]
        ]
        if not prose:
            return set()
        end = max(pos for child in prose for pos in _text_positions(child))
        trailing = [
            child
            for child in children
            if child.role in _CONTAINER_ROLES and min(_text_positions(child)) > end
        ]
        own_weight = self._own_weight(region)
        return {child for child in trailing if self._is_thread(child, own_weight)}

    def _is_thread(self, container: Term, article_weight: float) -> bool:
        """Return whether a container has records without also holding most of the article, as an unclosed one can."""
        non_record_weights: dict[Term, float] = {}
        for term in reversed(container.walk()):
            if self._is_record(term):
                non_record_weights[term] = 0
            elif any(child in non_record_weights for child in term.body):
                parts = _flatten_children(term) if term.role in _CONTAINER_ROLES else []
                non_record_weights[term] = sum(
                    non_record_weights.get(part, self._weight[part]) for part in parts
                )
        return (
            container in non_record_weights
            and non_record_weights[container] <= article_weight
        )

    def _is_record(self, term: Term) -> bool:
        return (
            term.role is Role.ARTICLE or term.tag == "div" and self._site[term].repeated
        )

    def _headline_outside(self, path: list[Term], start: int) -> list[tuple[int, str]]:
        """Return the nearest headline before the article, ignoring any that is likely the site name."""
        landmark_depth = next(
            (
                i
                for i, term in enumerate(path)
                if term.role in (Role.ARTICLE, Role.MAIN)
            ),
            len(path),
        )
        excluded = set(path)
        for depth in reversed(range(len(path))):
            headlines = self._headlines(
                path[depth], excluded, in_article=depth >= landmark_depth
            )
            if preceding := [blocks for blocks in headlines if blocks[0][0] < start]:
                return max(preceding)
        return []

    def _lesser_title(self, path: list[Term], start: int) -> list[tuple[int, str]]:
        """Return a fallback title: the heading in the article's header, or a varying heading just before the body."""
        is_article = path[-1].role is Role.ARTICLE
        if is_article:
            nearby_terms = [
                term
                for child in _flatten_children(path[-1])
                if child.role is Role.HEADER
                for term in child.walk()
            ]
        else:
            nearby_terms = [
                child for parent in path[-2:-1] for child in _flatten_children(parent)
            ]
        headings = [
            term
            for term in nearby_terms
            if term.tag in ("h2", "h3") and term.role is Role.PROSE
        ]
        slots = [
            slot
            for term in headings
            if not self._is_template(term)
            for slot in term.walk()
        ]
        candidates = [
            slot for slot in slots if is_article or self._site[slot].n_contents > 1
        ]
        preceding = sorted(
            (pos, block.text)
            for slot in candidates
            for pos, block in slot.texts
            if pos < start
        )
        return preceding[:1] if is_article else preceding[-1:]

    def _headlines(
        self, term: Term, excluded: set[Term], in_article: bool
    ) -> Iterator[list[tuple[int, str]]]:
        parents = [(term, False)]
        for parent, in_header in parents:
            for child in parent.body:
                if child.role is Role.HEADLINE:
                    varies = any(
                        self._site[slot].n_contents > 1 for slot in child.walk()
                    )
                    if (
                        in_article
                        or not self._is_template(child)
                        and (varies or not in_header)
                    ):
                        yield sorted(
                            (pos, block.text)
                            for slot in child.walk()
                            for pos, block in slot.texts
                        )
                elif (
                    child.role not in (Role.FURNITURE, Role.HIDDEN)
                    and child not in excluded
                ):
                    parents.append((child, in_header or child.role is Role.HEADER))

    def _is_template(self, term: Term) -> bool:
        return not self._varying_slots[term]

    def _varies(self, slot: Term) -> bool:
        """Return whether the slot's distinct text count exceeds roughly a third of its article count."""
        site_slot = self._site[slot]
        return 3 * site_slot.n_contents > site_slot.n_articles + 1

    def _is_menu_item(self, block: Text, slot: Term) -> bool:
        site_slot = self._site[slot]
        return (
            2 * block.link_chars > len(block.text)
            and 2 * site_slot.link_chars > site_slot.chars
        )

    def _is_constant(self, block: Text, slot: Term) -> bool:
        site_slot = self._site[slot]
        return (
            site_slot.n_articles >= _MIN_ARTICLES_FOR_CONSTANT
            and site_slot.always_held(block.text)
        )


def _varying_chars(slot: Term) -> float:
    """Return the slot's non-link character count across all pages, discounted for repeated text."""
    return (slot.chars - slot.link_chars) * min(
        slot.n_contents / slot.n_articles, 1
    ) ** 2


def _is_form_or_widget(term: Term) -> bool:
    return term.role is Role.FURNITURE and bool(
        _FORM_OR_WIDGET_PATTERN.match(term.label)
    )


def _totals_including_widgets(
    root: Term, metric: Callable[[Term], float]
) -> dict[Term, float]:
    """Compute ``Term.totals`` over slots whose nearest non-content ancestor, if any, is a form or widget."""
    excluded = set()
    for term in root.walk():
        if not _is_form_or_widget(term) and (
            term.role in _NON_CONTENT_ROLES or term in excluded
        ):
            excluded.update(term.body)
    return root.totals(lambda slot: 0 if slot in excluded else metric(slot))


def _flatten_children(term: Term) -> list[Term]:
    """Return the term's children, replacing each group with its members."""
    return [
        member
        for child in term.body
        for member in (child.body if child.label == GROUP else [child])
    ]


def _find_slots(region: Term, tags: Container[str]) -> set[Term]:
    """Return the slots in the region that are direct children of elements with the given tags."""
    return {
        child
        for term in region.walk()[1:]
        if term.tag in tags
        for child in _flatten_children(term)
        if child.label == SLOT
    }


def _text_positions(term: Term) -> list[int]:
    return [pos for slot in term.walk() for pos, _ in slot.texts]

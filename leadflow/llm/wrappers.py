"""Site wrappers: union-free regular expressions inferred from a host's pages.

The method follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial
wrapper. Each subsequent page is aligned with it, and every mismatch generalises it: differing texts
become a slot, an extra element similar to its predecessor becomes a repetition, and any other becomes
optional. Two wrappers are merged in the same way, so many tasks can process one host in parallel.

Unclosed elements can nest arbitrarily deep, so nothing here recurses through the full depth of a page.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, fields
from functools import reduce
from itertools import accumulate, islice, pairwise
from operator import attrgetter

import numpy as np
from xxhash import xxh32_intdigest

from leadflow.llm.html_tokens import CloseTag, OpenTag, Role, Text, tokens

SLOT = "#text"
GROUP = "()"

_RUNNING_TEXT_ROLES = (Role.PROSE, Role.HEADLINE)
_SKETCH_SIZE = 32
# Number of alignment table rows held in memory at once. Other rows are recomputed on demand.
_ROW_BATCH_SIZE = 128
# Minimum number of similar anonymous siblings that form a list. Fewer may be layout columns or sections.
_ANONYMOUS_LIST_THRESHOLD = 6


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node: an element with children in ``body``, a ``GROUP`` that repeats as a unit, or a text ``SLOT``.

    The term occurred ``times`` times on ``pages`` pages. A slot also tracks its ``chars`` and ``link_chars``,
    the hashes of texts present on every page (``constants``), and sketches of its distinct ``contents``
    and of the distinct ``articles`` it appeared in, which ``finalize_wrapper`` converts to counts.
    For boilerplate (``Role.FURNITURE``), ``beside`` counts the non-link characters elsewhere on its pages.
    In a single-page wrapper, slots store their ``texts``, each with its token position.
    """

    label: str
    role: Role
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    times: int = 1
    chars: int = 0
    link_chars: int = 0
    beside: int = 0
    n_contents: int = 1
    n_articles: int = 1
    constants: list[int] = field(default_factory=list)
    contents: list[int] = field(default_factory=list)
    articles: list[int] = field(default_factory=list)
    body: list[Term] = field(default_factory=list)
    texts: list[tuple[int, Text]] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, Role]:
        """The key that two terms must share to be aligned."""
        return self.label, self.role

    @property
    def tag(self) -> str:
        """The label without class or id."""
        return self.label.partition(".")[0]

    def walk(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms.extend(term.body)
        return terms

    def totals(self, value_fn: Callable[[Term], float]) -> dict[Term, float]:
        """Map this term and each descendant to the sum of ``value_fn`` over the slots in its subtree."""
        sums = {}
        for term in reversed(self.walk()):
            sums[term] = (
                value_fn(term) if term.label == SLOT else sum(map(sums.get, term.body))
            )
        return sums

    def always_held(self, text: str) -> bool:
        """Return whether the text's hash is in the slot's ``constants``."""
        index = bisect_left(self.constants, target_hash := text_hash(text))
        return target_hash in self.constants[index : index + 1]

    def __str__(self) -> str:
        parts: list[str] = []
        stack: list[Term | str] = [self]
        while stack:
            if isinstance(term := stack.pop(), str):
                parts.append(term)
                continue
            quantifier = (
                ("*" if term.optional else "+")
                if term.repeated
                else "?" * term.optional
            )
            if term.label == SLOT:
                parts += [
                    SLOT if max(term.n_contents, len(term.contents)) > 1 else "#fixed",
                    quantifier,
                ]
            else:
                opening, closing = (
                    "()" if term.label == GROUP else (f"<{term.label}>", "</>")
                )
                inner = [part for child in reversed(term.body) for part in (" ", child)]
                stack += [closing + quantifier, *inner[1:], opening]
        return "".join(parts)


_get_term_fields = attrgetter(
    *[item.name for item in fields(Term) if item.name not in ("body", "texts")]
)
type _Steps = Iterator[_Steps]


def page_wrapper(html: str) -> Term:
    """Build the wrapper for a single page, storing the page's texts in its slots."""
    stack = [Term("html", Role.BOX)]
    for position, token in enumerate(tokens(html)):
        match token:
            case Text(text, link_chars):
                stack[-1].body.append(
                    Term(
                        SLOT,
                        Role.PROSE,
                        chars=len(text),
                        link_chars=link_chars,
                        texts=[(position, token)],
                    )
                )
            case OpenTag(label, role):
                stack.append(Term(label, role))
            case CloseTag():
                element = stack.pop()
                if element.body:
                    element.body = _collapse_repetitions(element.body)
                    stack[-1].body.append(element)
    root = stack[0]
    root.body = _collapse_repetitions(root.body)
    terms = root.walk()
    article_hash = _article_hash(terms)
    non_link_chars = root.totals(lambda slot: slot.chars - slot.link_chars)
    for term in terms:
        term.pages = 1
        if term.role is Role.FURNITURE:
            term.beside = non_link_chars[root] - non_link_chars[term]
        if texts := [block.text for _, block in term.texts]:
            term.constants = sorted(set(map(text_hash, texts)))
            term.contents, term.articles = [text_hash("\n".join(texts))], [article_hash]
    return root


def generalise(wrapper: Term | None, other: Term) -> Term:
    """Merge two wrappers into one that covers the pages of both, dropping texts. Mutates its arguments.

    Every term is kept, since any may recur on a later page. A wrapper therefore grows with the distinct
    structure of its pages, while additional pages with a known layout only increase its counts.
    """
    for term in other.walk():
        term.texts = []
    if wrapper is None:
        return other
    _run_trampoline(_merge(wrapper, other))
    return wrapper


def finalize_wrapper(wrapper: Term) -> Term:
    """Replace a fully merged wrapper's sketches with their estimated distinct counts."""
    for term in wrapper.walk():
        term.n_contents, term.n_articles = _estimate_distinct_count(
            term.contents
        ), _estimate_distinct_count(term.articles)
        term.contents, term.articles = [], []
        if term.pages == 1:
            term.constants = []
    return wrapper


def match_page(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield a (page term, site term) pair for each page term that matches the site's wrapper."""
    stack = [(page, wrapper)]
    while stack:
        page_term, site_term = stack.pop()
        yield page_term, site_term
        repeated_by_kind = None
        for site_child, page_child in (
            _align_terms(site_term, page_term) if page_term.body else ()
        ):
            if page_child and not site_child:
                if repeated_by_kind is None:
                    repeated_by_kind = {
                        child.kind: child
                        for child in reversed(site_term.body)
                        if child.repeated
                    }
                site_child = repeated_by_kind.get(page_child.kind)
            if site_child and page_child:
                stack.append((page_child, site_child))


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON as a flat, breadth-first list of terms, each with its child count."""
    return json.dumps(
        [[*_get_term_fields(term), len(term.body)] for term in wrapper.walk()],
        separators=(",", ":"),
    )


def loads(text: str) -> Term:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""
    rows = json.loads(text)
    terms = [
        Term(label, Role(role), *field_values) for label, role, *field_values, _ in rows
    ]
    children = islice(terms, 1, None)
    for term, row in zip(terms, rows):
        term.body = list(islice(children, row[-1]))
    return terms[0]


def _article_hash(terms: list[Term]) -> int:
    """Fingerprint an article by its main headings and longest text block, so duplicates count once."""
    headings: dict[Term, None] = {}
    for term in terms:
        if term.tag in ("h1", "h2", "h3") and term not in headings:
            headings |= dict.fromkeys(term.walk())
    longest = max(
        (block.text for term in terms for _, block in term.texts), key=len, default=""
    )
    return text_hash(
        "\n".join(
            [longest, *[block.text for term in headings for _, block in term.texts]]
        )
    )


def _run_trampoline(steps: _Steps) -> None:
    """Run nested generators on an explicit stack to avoid Python's recursion limit."""
    stack = [steps]
    while stack:
        if nested_steps := next(stack[-1], None):
            stack.append(nested_steps)
        else:
            stack.pop()


def _merge(target: Term, source: Term) -> _Steps:
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.pages += source.pages
    target.times += source.times
    target.beside += source.beside
    if target.label == SLOT:
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.texts += source.texts
        if source.contents:
            target.constants = sorted({*target.constants} & {*source.constants})
            target.contents = sorted({*target.contents, *source.contents})[
                :_SKETCH_SIZE
            ]
            target.articles = sorted({*target.articles, *source.articles})[
                :_SKETCH_SIZE
            ]
        return
    body = []
    for target_child, source_child in _align_terms(target, source):
        if target_child and source_child:
            yield _merge(target_child, source_child)
            body.append(target_child)
        elif body and _is_similar(body[-1], target_child or source_child):
            yield _merge_occurrence(body[-1], target_child or source_child)
        else:
            body.append(target_child or source_child)
            body[-1].optional = True
    target.body = body


def _merge_occurrence(term: Term, occurrence: Term) -> _Steps:
    """Merge ``occurrence`` into ``term`` as a repetition on the same pages."""
    pages = max(term.pages, occurrence.pages)
    yield from _merge(term, occurrence)
    term.repeated, term.pages = True, pages
    if pages > 1:
        for descendant in term.walk():
            descendant.pages = min(descendant.pages, pages)


def _collapse_repetitions(siblings: list[Term]) -> list[Term]:
    """Collapse repetitions among an element's children.

    Running text mixes paragraphs, headings and embedded elements in any order, so everything from
    its first to its last term becomes ``(a? b? c?)+``. An anonymous container splits the group,
    because it can only be identified by position.
    """
    collapsed, start = [], 0
    for end in [
        *[i for i, term in enumerate(siblings) if _is_anonymous(term)],
        len(siblings),
    ]:
        text_indices = [
            i for i in range(start, end) if siblings[i].role in _RUNNING_TEXT_ROLES
        ]
        if text_indices:
            text_start = text_indices[0]
            text_end = text_indices[-1] + 1
            collapsed += [
                *siblings[start:text_start],
                _make_group(siblings[text_start:text_end]),
            ]
            start = text_end
        collapsed += siblings[start : end + 1]
        start = end + 1
    return collapsed if len(collapsed) < 2 else _detect_lists(collapsed)


def _make_group(members: list[Term]) -> Term:
    by_kind: dict[tuple, Term] = {}
    for member in members:
        if by_kind.setdefault(member.kind, member) is not member:
            _run_trampoline(_merge_occurrence(by_kind[member.kind], member))
    for member in by_kind.values():
        member.optional = len(by_kind) > 1
    return Term(
        GROUP, Role.PROSE, repeated=len(members) > 1, body=list(by_kind.values())
    )


def _detect_lists(siblings: list[Term]) -> list[Term]:
    runs: list[list[Term]] = []
    for term in siblings:
        if runs and _is_similar(runs[-1][-1], term):
            runs[-1].append(term)
        else:
            runs.append([term])
    for run in runs:
        if len(run) >= _ANONYMOUS_LIST_THRESHOLD or not _is_anonymous(run[0]):
            for occurrence in run[1:]:
                _run_trampoline(_merge_occurrence(run[0], occurrence))
            del run[1:]
    return [term for run in runs for term in run]


def _is_anonymous(term: Term) -> bool:
    return term.role is Role.BOX and "." not in term.label


def _is_similar(term: Term, other: Term) -> bool:
    return (
        term.kind == other.kind
        and _jaccard_similarity(_structure_signature(term), _structure_signature(other))
        >= 0.5
    )


def _structure_signature(term: Term, depth: int = 4) -> set[str]:
    """Return descendant labels down to a limited depth, distinguishing link-heavy slots from text slots."""
    if term.label == SLOT:
        return {"#link" if 2 * term.link_chars > term.chars else SLOT}
    labels = (
        {
            label
            for child in term.body
            for label in _structure_signature(child, depth - 1)
        }
        if depth
        else set()
    )
    return labels | {child.label for child in term.body} - {GROUP, SLOT}


def _jaccard_similarity(labels: set[str], other: set[str]) -> float:
    return len(labels & other) / max(len(labels | other), 1)


def _align_terms(
    left_parent: Term, right_parent: Term
) -> list[tuple[Term | None, Term | None]]:
    """Align the children of two terms, pairing unmatched children with None."""
    left, right = left_parent.body, right_parent.body
    if len(left) == len(right) and all(
        term.kind == other.kind for term, other in zip(left, right)
    ):
        if len(left) < 2 or len({term.kind for term in left}) == len(left):
            return list(zip(left, right))
    if left_parent.label == GROUP:
        unmatched = {term.kind: term for term in right}
        return [(term, unmatched.pop(term.kind, None)) for term in left] + [
            (None, term) for term in unmatched.values()
        ]
    pairs, i, j = [], 0, 0
    for next_i, next_j in _find_best_alignment(left, right):
        pairs += [(term, None) for term in left[i:next_i]] + [
            (None, term) for term in right[j:next_j]
        ]
        pairs.append((left[next_i], right[next_j]))
        i, j = next_i + 1, next_j + 1
    return (
        pairs
        + [(term, None) for term in left[i:]]
        + [(None, term) for term in right[j:]]
    )


def _find_best_alignment(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[int, int]]:
    """Yield order-preserving, same-kind index pairs that maximize total similarity. Ties go to the earliest."""
    # Identical signatures get the maximum score, so a common prefix needs no score table.
    start = 0
    for a, b in zip(left, right):
        if (
            a.kind != b.kind
            or _jaccard_similarity(_structure_signature(a), _structure_signature(b)) < 1
        ):
            break
        yield start, start
        start += 1
    kinds = {term.kind for term in right[start:]}
    candidates = [i for i in range(start, len(left)) if left[i].kind in kinds]
    if candidates:
        for i, j in _ScoreTable(right[start:]).best_pairs(
            [left[i] for i in candidates]
        ):
            yield candidates[i], start + j


class _ScoreTable:
    """Dynamic programming table where cell ``(i, j)`` is the best score for ``left[i:]`` against ``right[j:]``."""

    def __init__(self, right: list[Term]):
        self._width = len(right)
        columns_by_kind = defaultdict(list)
        for j, term in enumerate(right):
            columns_by_kind[term.kind].append(j)
        # Per kind: its column indices, its distinct signatures, and each column's signature ID.
        self._kinds = {}
        for kind, columns in columns_by_kind.items():
            signatures: dict[frozenset[str], int] = {}
            signature_ids = [
                signatures.setdefault(
                    frozenset(_structure_signature(right[j])), len(signatures)
                )
                for j in columns
            ]
            self._kinds[kind] = (
                np.array(columns),
                list(signatures),
                np.array(signature_ids),
            )

    def best_pairs(self, left: list[Term]) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of the optimal alignment. Every kind in ``left`` must occur in ``right``."""
        j = 0
        for i, (row, next_row) in enumerate(
            self._rows(left, np.zeros(self._width + 1))
        ):
            match_scores = self._paired(left[i], next_row)
            while row[j] > max(match_scores[j], next_row[j]):
                j += 1
            if match_scores[j] == row[j] > 0:
                yield i, j
                j += 1

    def _rows(
        self, terms: list[Term], next_row: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row, next row) pairs top-down. Rows are computed bottom-up, so long tables are halved to save memory."""
        if len(terms) <= _ROW_BATCH_SIZE:
            yield from pairwise(
                list(accumulate(reversed(terms), self._row_above, initial=next_row))[
                    ::-1
                ]
            )
        else:
            mid = len(terms) // 2
            yield from self._rows(
                terms[:mid], reduce(self._row_above, reversed(terms[mid:]), next_row)
            )
            yield from self._rows(terms[mid:], next_row)

    def _row_above(self, next_row: np.ndarray, term: Term) -> np.ndarray:
        return np.maximum.accumulate(
            np.maximum(self._paired(term, next_row), next_row)[::-1]
        )[::-1]

    def _paired(self, term: Term, next_row: np.ndarray) -> np.ndarray:
        """Return the best total score for pairing the term with each column, or 0 where their kinds differ."""
        (columns, signatures, signature_ids), term_signature = self._kinds[
            term.kind
        ], _structure_signature(term)
        pair_scores = np.array(
            [
                0.1 + _jaccard_similarity(term_signature, signature) ** 2
                for signature in signatures
            ]
        )
        totals = np.zeros(len(next_row))
        totals[columns] = pair_scores[signature_ids] + next_row[1:][columns]
        return totals


def text_hash(text: str) -> int:
    """Return the 32-bit hash used to identify a text in a slot."""
    return xxh32_intdigest(text.encode())


def _estimate_distinct_count(min_hashes: list[int]) -> int:
    """Estimate the distinct count from a k-minimum-values (KMV) sketch of 32-bit hashes."""
    if len(min_hashes) < _SKETCH_SIZE:
        return len(min_hashes)
    return max(_SKETCH_SIZE, (_SKETCH_SIZE - 1 << 32) // min_hashes[-1])

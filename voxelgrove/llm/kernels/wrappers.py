"""Wrapper induction: infer a union-free regular expression from pages generated by the same template.

Each page starts as a wrapper that accepts only itself. Aligning two wrappers produces one that accepts the pages
of both: mismatched texts become a slot, and a tag present in only one becomes a repeated group if it repeats
its neighbours, or optional otherwise. See Crescenzi, Mecca and Merialdo, "RoadRunner", 2001.
A repeated group stores each label once and accepts them in any combination, as in `(a? b?)+`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from xxhash import xxh64_hexdigest

from voxelgrove.llm.kernels.markup import PAGE_TAG, TEXT_TAG, Node

REPEAT = "+"
MAX_TERMS = 4000

_MAX_PERIOD = 4
_MAX_SIBLINGS = 32
_MAX_LITERAL = 48


def members(term: Node) -> list[Node]:
    return term.children if term.tag == REPEAT else [term]


def to_literal(text: str | None) -> str | None:
    """Return the form of `text` stored in wrappers. Long texts are truncated and suffixed with a hash."""
    if text is None or len(text) <= _MAX_LITERAL:
        return text
    return text[: _MAX_LITERAL - 16] + xxh64_hexdigest(text.encode(errors="replace"))


def _leading_literal(term: Node) -> str | None:
    while term.children:
        term = term.children[0]
    return to_literal(term.text)


def _child_labels(term: Node) -> set[str]:
    return {member.label for child in term.children for member in members(child)}


def _jaccard_similarity(left: set[str], right: set[str]) -> float:
    return 1.0 if left == right else len(left & right) / len(left | right)


def are_similar(left: Node, right: Node) -> bool:
    """Return whether two terms have the same label and their child labels have a Jaccard similarity above 0.5."""
    return (
        left.label == right.label
        and _jaccard_similarity(_child_labels(left), _child_labels(right)) > 0.5
    )


def align(
    terms: Sequence[Node], items: Sequence[Node]
) -> list[tuple[int, Node] | None]:
    """Align `items` to `terms` in order, returning each item's matching (position, term), or None if unmatched."""
    terms_by_label: dict[str, list[tuple[int, Node]]] = {}
    for position, term in enumerate(terms):
        for member in members(term):
            terms_by_label.setdefault(member.label, []).append((position, member))

    alignment, min_position = [], 0
    for item in items:
        candidates = terms_by_label.get(item.label)
        if candidates and (len(candidates) > 1 or candidates[0][0] < min_position):
            return _best_alignment(terms, items, terms_by_label)
        alignment.append(candidates and candidates[0])
        if candidates:
            min_position = candidates[0][0] + (terms[candidates[0][0]].tag != REPEAT)
    return alignment


def _best_alignment(
    terms: Sequence[Node],
    items: Sequence[Node],
    terms_by_label: dict[str, list[tuple[int, Node]]],
) -> list[tuple[int, Node] | None]:
    """Find the maximum-weight common subsequence. Matches with similar children or equal text get more weight."""
    features = {
        id(term): (_child_labels(term), _leading_literal(term))
        for candidates in terms_by_label.values()
        for _, term in candidates
    }
    # best[p] holds the weight and linked list of matches of the best alignment that leaves terms[p:] available.
    best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(terms) + 1)
    for item_index, item in enumerate(items):
        labels = _child_labels(item)
        text = _leading_literal(item)
        for position, term in reversed(terms_by_label.get(item.label, [])):
            term_labels, term_text = features[id(term)]
            similarity = _jaccard_similarity(labels, term_labels) + (
                text is not None and text == term_text
            )
            weight, backpointer = best[position]
            for next_position in range(
                position + (terms[position].tag != REPEAT), len(best)
            ):
                if best[next_position][0] >= weight + 1 + similarity:
                    break
                best[next_position] = (
                    weight + 1 + similarity,
                    (item_index, (position, term), backpointer),
                )

    alignment = [None] * len(items)
    backpointer = best[-1][1]
    while backpointer:
        item_index, alignment[item_index], backpointer = backpointer
    return alignment


def generalize(wrapper: Node, other: Node) -> None:
    """Extend `wrapper` in place to accept what `other` accepts. Labels must match, and `other` is consumed."""
    wrapper.count += other.count
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    if wrapper.text is not None and to_literal(wrapper.text) != to_literal(other.text):
        wrapper.text = None
    if wrapper.children or other.children:
        wrapper.children = _merge_term_sequences(wrapper.children, other.children)


def _merge_term_sequences(terms: list[Node], other_terms: list[Node]) -> list[Node]:
    alignment = iter(
        align(terms, [member for other in other_terms for member in members(other)])
    )
    merged = []
    mismatches = []
    repeat_spans = []
    n_consumed = 0
    last_match_index = 0
    for other in other_terms:
        merged_indices = []
        for item, match in zip(members(other), alignment):
            if match is None:
                merged_indices.append(len(merged))
                merged.append(item)
                mismatches.append(item)
                continue
            position, term = match
            if position >= n_consumed:
                mismatches += terms[n_consumed:position]
                merged += terms[n_consumed : position + 1]
                n_consumed = position + 1
                last_match_index = len(merged) - 1
            elif last_match_index < len(merged) - 1:
                repeat_spans.append((last_match_index, len(merged)))
            merged_indices.append(last_match_index)
            generalize(term, item)
            terms[position].optional |= other.optional
        # Pruning can leave a repeated group without members.
        if other.tag == REPEAT and merged_indices:
            repeat_spans.append((min(merged_indices), max(merged_indices) + 1))

    mismatches += terms[n_consumed:]
    for term in mismatches:
        term.optional = True
    merged = _merge_spans_into_groups(merged + terms[n_consumed:], repeat_spans)
    # A page that has nothing in common with the others, such as an error page, is not evidence of repetition.
    return (
        _collapse_tandem_repeats(merged)
        if mismatches and (n_consumed or len(merged) > _MAX_SIBLINGS)
        else merged
    )


def _merge_spans_into_groups(
    terms: list[Node], spans: Iterable[tuple[int, int]]
) -> list[Node]:
    """Replace each span of terms with a repeated group. Overlapping spans are merged into one group."""
    merged, n_consumed = [], 0
    for start, stop in sorted(spans):
        if start >= n_consumed:
            merged += [*terms[n_consumed:start], Node(REPEAT, REPEAT, optional=True)]
        for term in terms[max(start, n_consumed) : stop]:
            _merge_into_group(merged[-1], term)
        n_consumed = max(n_consumed, stop)
    return merged + terms[n_consumed:]


def _merge_into_group(group: Node, term: Node) -> None:
    group.optional &= term.optional
    for item in members(term):
        if existing := next(
            (member for member in group.children if member.label == item.label), None
        ):
            generalize(existing, item)
        else:
            group.children.append(item)


def _is_repetition(first: Node, second: Node) -> bool:
    """Return whether two terms can be repetitions of one pattern. Text that is constant across pages is excluded."""
    if any(
        term.tag != REPEAT and term.count > 1 and _leading_literal(term) is not None
        for term in (first, second)
    ):
        return False
    return any(
        are_similar(left, right) for left in members(first) for right in members(second)
    )


def _find_tandem_repeat_start(terms: list[Node]) -> int | None:
    """Return the start index of a trailing tandem repeat that explains a mismatch, or None if there is none."""
    for period in range(1, min(_MAX_PERIOD + 1, len(terms))):
        previous = terms[-2 * period : -period]
        last = terms[-period:]
        is_full_repeat = len(previous) == period and all(
            map(_is_repetition, previous, last)
        )
        suffix = previous + last if is_full_repeat else terms[-period - 1 :]
        has_quantifier = [term.optional or term.tag == REPEAT for term in suffix]
        if any(has_quantifier) and (
            is_full_repeat
            or all(has_quantifier[1:-1])
            and _is_repetition(suffix[0], suffix[-1])
        ):
            return len(terms) - len(suffix)
    return None


def _collapse_tandem_repeats(terms: list[Node]) -> list[Node]:
    collapsed = []
    for term in terms:
        collapsed.append(term)
        while (start := _find_tandem_repeat_start(collapsed)) is not None:
            collapsed = _merge_spans_into_groups(collapsed, [(start, len(collapsed))])
    return (
        collapsed
        if len(collapsed) <= _MAX_SIBLINGS
        else _merge_spans_into_groups(collapsed, [(0, len(collapsed))])
    )


def _collapse_long_sequences(term: Node) -> int:
    """Collapse long sequences into repeated groups to keep alignment cheap. Returns an upper bound on tree size."""
    size = 1 + sum(map(_collapse_long_sequences, term.children))
    if len(term.children) > _MAX_SIBLINGS and term.tag != REPEAT:
        for child in term.children:
            child.optional = True
        term.children = _collapse_tandem_repeats(term.children)
    return size


def _prune(wrapper: Node) -> None:
    """Keep the first `MAX_TERMS` terms in breadth-first order. Unmatched page nodes act as their own terms."""
    queue = [wrapper]
    for term in queue:
        del term.children[max(MAX_TERMS - len(queue), 0) :]
        queue += term.children


def infer_wrapper(samples: Iterable[Node]) -> Node:
    """Infer a wrapper from one or more pages or wrappers. Samples are consumed one at a time and mutated."""
    wrapper, n_added = None, 0
    for sample in samples:
        n_added += _collapse_long_sequences(sample)
        if wrapper is None:
            wrapper = sample
        else:
            generalize(wrapper, sample)
        if n_added > MAX_TERMS:
            _prune(wrapper)
            n_added = 0
    _prune(wrapper)
    return wrapper


def to_json(wrapper: Node) -> str:
    def serialize_term(term: Node) -> list:
        sizes = [term.chars, term.link_chars, term.count]
        children = [*map(serialize_term, term.children)]
        return [
            term.tag,
            term.label,
            term.role,
            to_literal(term.text),
            *sizes,
            term.optional,
            children,
        ]

    return json.dumps(serialize_term(wrapper), separators=(",", ":"))


def from_json(serialized: str) -> Node:
    def deserialize_term(fields: list) -> Node:
        return Node(*fields[:-1], [*map(deserialize_term, fields[-1])])

    return deserialize_term(json.loads(serialized))


def describe(term: Node) -> str:
    """Render a wrapper as a regular expression over tags, literal texts and `#text` slots."""

    def render_body(term: Node) -> str:
        if term.tag == TEXT_TAG:
            return to_literal(term.text) or TEXT_TAG
        if term.tag == REPEAT:
            return "".join(
                (
                    render_body(child)
                    if len(term.children) == 1
                    else f"({render_body(child)})?"
                )
                for child in term.children
            )
        content = "".join(map(describe, term.children))
        return (
            content if term.tag == PAGE_TAG else f"<{term.tag}>{content}</{term.tag}>"
        )

    if term.tag == REPEAT:
        return f"({render_body(term)}){'*' if term.optional else '+'}"
    return f"({render_body(term)})?" if term.optional else render_body(term)

"""Wrapper induction per host: merge page trees, aligned by simple tree matching (Yang, 1991).

Every node of a wrapper is a *slot*. Adjacent siblings with the same label, such as the paragraphs
of an article, map to one slot, so pages of any length align. Each slot tracks the frequency of its
texts. Recurring texts are the host's template, and the rest is content.

To scale to hosts of any size, only the wrapper's *shape* (its structure without texts) is merged.
It assigns a key to each slot and text (`page_slot_stats`), so counts can be aggregated elsewhere.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import xxhash

from cyclefloor.llm.html_tree import HEADING_TAGS, TEXT_NODE_TAG, Node

# A text is recurring once it appears in the same slot in this many distinct articles.
MIN_DISTINCT_ARTICLES = 3
# A recurring text is constant if it appears on this share of the slot's pages.
CONSTANT_SHARE = 0.8
# A whole slot is template if this share of its texts recur, e.g. rotating adverts.
ROTATING_SHARE = 0.95
# Minimum share of a page's non-template prose for an element to be selected as the article, with
# and without a hint from the page's tags or headline, respectively.
DECLARED_SHARE, DOMINANT_SHARE = 0.25, 0.8
# Layout elements, as opposed to elements within an article's body.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# These elements are list records (e.g. comments or teasers) if they contain blocks and repeat
# either on the current page or on this share of the pages that have their slot.
RECORD_TAGS = frozenset({"article", "div", "li", "section"})
REPEATING_SHARE = 0.25

# A slot with a unique label among its siblings has the same key whether or not it is in the shape.
# Above twice this many such siblings, a shape keeps the most frequent; the rest are still counted.
MAX_CHILDREN = 48


@dataclass(eq=False)
class Slot:
    """A wrapper node: one aligned position across a host's pages.

    ``texts`` maps a text hash to its page count, followed by the first few distinct page
    fingerprints. ``prose`` is the total number of non-link characters, and ``n_repeating`` counts
    the pages on which the slot occurs more than once. ``nodes`` is set only in a single-page
    wrapper.
    """

    label: str
    n_pages: int
    n_repeating: int
    n_texts: int
    prose: int
    texts: dict[int, list[int]]
    children: list["Slot"]
    nodes: Sequence[Node] = ()


def build_page_wrapper(page: Node) -> Slot:
    """Build a single-page wrapper. Duplicate articles share a fingerprint, ignoring boilerplate."""
    return _build_slot([page], _content_fingerprint(page))


def build_page_shape(page: Node) -> Slot:
    """Build a single-page wrapper without its texts."""

    def to_shape(slot: Slot) -> Slot:
        return Slot(
            slot.label, 1, 0, 0, 0, {}, [to_shape(child) for child in slot.children]
        )

    return to_shape(_build_slot([page], 0))


def merge_shapes(target: Slot, source: Slot) -> None:
    """Merge shapes in place, pruning rare slots to limit growth from page-specific labels."""
    merge_wrappers(target, source)
    stack = [target]
    while stack:
        slot = stack.pop()
        if len(slot.children) > 2 * MAX_CHILDREN:
            label_counts = Counter(child.label for child in slot.children)
            unique = [
                child for child in slot.children if label_counts[child.label] == 1
            ]
            if len(unique) > 2 * MAX_CHILDREN:
                rare = set(
                    sorted(unique, key=lambda child: -child.n_pages)[MAX_CHILDREN:]
                )
                slot.children = [child for child in slot.children if child not in rare]
        stack += slot.children


def merge_wrappers(target: Slot, source: Slot) -> None:
    """Merge ``source`` into ``target``, summing matched slots and inserting unmatched ones."""
    target.n_pages += source.n_pages
    target.n_repeating += source.n_repeating
    target.n_texts += source.n_texts
    target.prose += source.prose
    for text_hash, stats in source.texts.items():
        if (existing := target.texts.setdefault(text_hash, stats)) is not stats:
            existing[:] = [
                existing[0] + stats[0],
                *sorted({*existing[1:], *stats[1:]})[:MIN_DISTINCT_ARTICLES],
            ]
    if not source.children:
        return

    merged, target_pos, source_pos = [], 0, 0
    for i, j in match_trees(target, source)[1]:
        merge_wrappers(target.children[i], source.children[j])
        merged += [
            *target.children[target_pos:i],
            *source.children[source_pos:j],
            target.children[i],
        ]
        target_pos, source_pos = i + 1, j + 1
    target.children = (
        merged + target.children[target_pos:] + source.children[source_pos:]
    )


def match_trees(left: Slot, right: Slot) -> tuple[int, list[tuple[int, int]]]:
    """Return the size and child index pairs of the maximum top-down, order-preserving matching."""
    if not left.children or not right.children:
        return 1, []
    scores = [[0] * (len(right.children) + 1)]
    for a in left.children:
        prev_row, row = scores[-1], [0]
        for j, b in enumerate(right.children):
            match_score = (
                prev_row[j] + match_trees(a, b)[0] if a.label == b.label else 0
            )
            row.append(max(row[j], prev_row[j + 1], match_score))
        scores.append(row)

    pairs = []
    i = len(left.children)
    j = len(right.children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            pairs.append((i := i - 1, j := j - 1))
    return scores[-1][-1] + 1, pairs[::-1]


def prune_to_template(wrapper: Slot) -> None:
    """Drop non-template texts in place. The result supports extraction but not further merging."""
    wrapper.texts = {
        t: stats
        for t, stats in wrapper.texts.items()
        if len(stats) > MIN_DISTINCT_ARTICLES
    }
    if (
        sum(stats[0] for stats in wrapper.texts.values())
        < ROTATING_SHARE * wrapper.n_texts
    ):
        min_pages = CONSTANT_SHARE * wrapper.n_pages
        wrapper.texts = {
            t: stats for t, stats in wrapper.texts.items() if stats[0] >= min_pages
        }
    wrapper.texts = dict.fromkeys(wrapper.texts, [])
    for child in wrapper.children:
        prune_to_template(child)


def main_text(page: Node, wrapper: Slot | None) -> str:
    """Extract the non-template text of the page's article, in document order.

    ``wrapper`` must have been pruned by `prune_to_template`. The article is where the host's pages
    have most of their non-template prose; link-only slots are treated as menus. Text variation
    cannot separate an article from its comments and gives no signal for a single-page host, so
    elements marked up as boilerplate are excluded too. An ``article`` element whose texts all recur
    is treated as a duplicated article, and its text is kept.
    """
    return _extract_non_template_text(
        page, list(_align_slots(_build_slot([page], 0), wrapper))
    )


def page_slot_stats(
    page: Node, shape: Slot | None
) -> tuple[int, list[tuple[int, int, int, list[int]]]]:
    """Return the page fingerprint and each slot's key, repeat flag, prose length and text keys."""
    return _content_fingerprint(page), [
        (
            key,
            slot.n_repeating,
            slot.prose,
            [key ^ text_hash for text_hash in slot.texts],
        )
        for slot, key in _iter_slot_keys(_build_slot([page], 0), shape)
    ]


def main_text_from_counts(
    page: Node, shape: Slot | None, counts: Mapping[int, Sequence[int]]
) -> str:
    """Extract text like `main_text`, using a shape and ``counts`` keyed as in `page_slot_stats`.

    Slot keys map to ``(n_pages, n_repeating, prose)``. Text keys exist only for template texts.
    """
    slot_pairs = []
    for page_slot, key in _iter_slot_keys(_build_slot([page], 0), shape):
        host_slot = None
        if key in counts:
            n_pages, n_repeating, prose = counts[key]
            template = {
                text_hash: []
                for text_hash in page_slot.texts
                if key ^ text_hash in counts
            }
            host_slot = Slot(
                page_slot.label, n_pages, n_repeating, 0, prose, template, []
            )
        slot_pairs.append((page_slot, host_slot))
    return _extract_non_template_text(page, slot_pairs)


def dump_wrapper(wrapper: Slot) -> str:
    """Serialise a wrapper to JSON."""

    def as_list(slot: Slot) -> list:
        counts = [slot.n_pages, slot.n_repeating, slot.n_texts, slot.prose]
        return [slot.label, counts, list(slot.texts.items()), slot.children]

    return json.dumps(wrapper, default=as_list, separators=(",", ":"))


def load_wrapper(wrapper_json: str) -> Slot:
    """Deserialise a wrapper from the output of `dump_wrapper`."""

    def as_slot(label: str, counts: list, texts: list, children: list) -> Slot:
        return Slot(
            label, *counts, dict(texts), [as_slot(*child) for child in children]
        )

    return as_slot(*json.loads(wrapper_json))


def _hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash, which fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _content_fingerprint(page: Node) -> int:
    return _hash(" ".join(leaf.text for leaf in _non_boilerplate_leaves(page)))


def _build_slot(nodes: list[Node], fingerprint: int) -> Slot:
    """Build the slot for a run of siblings with the same label."""
    if nodes[0].text:
        texts = {_hash(node.text): [1, fingerprint] for node in nodes}
        return Slot(
            TEXT_NODE_TAG,
            1,
            0,
            len(texts),
            sum(node.prose for node in nodes),
            texts,
            [],
            nodes,
        )
    runs = groupby(
        (child for node in nodes for child in node.children), attrgetter("label")
    )
    if len(nodes) == 1:
        child_groups = [list(run) for _, run in runs]
    else:
        by_label = {}
        for label, run in runs:
            by_label.setdefault(label, []).extend(run)
        child_groups = by_label.values()
    children = [_build_slot(group, fingerprint) for group in child_groups]
    return Slot(nodes[0].label, 1, int(len(nodes) > 1), 0, 0, {}, children, nodes)


def _align_slots(
    page_slot: Slot, host_slot: Slot | None
) -> Iterator[tuple[Slot, Slot | None]]:
    """Yield each page slot with its matching host slot, or None if it is unmatched."""
    yield page_slot, host_slot
    matches = (
        {j: host_slot.children[i] for i, j in match_trees(host_slot, page_slot)[1]}
        if host_slot
        else {}
    )
    for j, child in enumerate(page_slot.children):
        yield from _align_slots(child, matches.get(j))


def _iter_slot_keys(
    page_slot: Slot, shape: Slot | None, key: int = 0
) -> Iterator[tuple[Slot, int]]:
    """Yield each page slot with its key: a hash of its parent's key, its label and its rank.

    The rank is its position among same-label siblings in the shape. Unmatched slots rank last.
    """
    yield page_slot, key
    label_counts, ranks = {}, []
    for child in shape.children if shape else ():
        label_counts[child.label] = label_counts.get(child.label, 0) + 1
        ranks.append(label_counts[child.label])
    matches = {j: i for i, j in match_trees(shape, page_slot)[1]} if shape else {}
    for j, child in enumerate(page_slot.children):
        if j in matches:
            match = shape.children[matches[j]]
            rank = ranks[matches[j]]
        else:
            label_counts[child.label] = label_counts.get(child.label, 0) + 1
            match, rank = None, label_counts[child.label]
        yield from _iter_slot_keys(child, match, _hash(f"{rank} {child.label}", key))


def _extract_non_template_text(
    page: Node, slot_pairs: list[tuple[Slot, Slot | None]]
) -> str:
    leaves = _non_boilerplate_leaves(page)
    avg_prose = {
        leaf: prose
        for pair in slot_pairs
        for leaf, prose in _estimate_leaf_prose(*pair)
    }
    records = {node for pair in slot_pairs for node in _get_list_records(*pair)}
    content = {leaf: avg_prose[leaf] for leaf in leaves if avg_prose[leaf]}
    if not content:
        article_nodes = {
            inner
            for node in page.walk()
            if node.tag == "article"
            for inner in node.walk()
        }
        content = {leaf: leaf.prose for leaf in leaves if leaf in article_nodes}
    article = _find_article_node(page, content, records)
    return " ".join(node.text for node in article.walk() if node in content)


def _get_list_records(slot: Slot, host_slot: Slot | None) -> Sequence[Node]:
    """Return a page slot's elements if they are list records, otherwise an empty sequence."""
    repeats = slot.n_repeating or (
        host_slot and host_slot.n_repeating >= REPEATING_SHARE * host_slot.n_pages
    )
    is_list = repeats and slot.nodes[0].tag in RECORD_TAGS
    return (
        slot.nodes
        if is_list and any(child.label != TEXT_NODE_TAG for child in slot.children)
        else ()
    )


def _estimate_leaf_prose(
    page_slot: Slot, host_slot: Slot | None
) -> Iterator[tuple[Node, float]]:
    """Yield each leaf with its share of the slot's mean prose per page, or 0 for template text."""
    slot, template = (host_slot, host_slot.texts) if host_slot else (page_slot, {})
    for leaf in page_slot.nodes if page_slot.label == TEXT_NODE_TAG else ():
        share = (leaf.prose + 1) / (page_slot.prose + len(page_slot.nodes))
        is_template = template and _hash(leaf.text) in template
        yield leaf, (
            0
            if is_template
            else share * max(slot.prose, page_slot.prose) / slot.n_pages
        )


def _non_boilerplate_leaves(node: Node, in_article: bool = False) -> list[Node]:
    """Return the leaves outside boilerplate, exempting the article's ancestors and its headline."""
    leaves = []
    for child in node.children:
        if child.text:
            leaves.append(child)
        elif not child.is_furniture or _contains_article(child):
            leaves += _non_boilerplate_leaves(
                child, in_article or child.tag in ("article", "main")
            )
        elif in_article and "header" in child.label:
            headings = (inner for inner in child.walk() if inner.tag in HEADING_TAGS)
            leaves += [
                leaf
                for heading in headings
                for leaf in _non_boilerplate_leaves(heading)
            ]
    return leaves


def _contains_article(node: Node) -> bool:
    if node.tag in ("nav", "footer", "aside") or "header" in node.label:
        return False
    tags = {inner.tag for inner in node.walk()}
    return "main" in tags or {"h1", "p"} <= tags


def _find_article_node(
    page: Node, content: dict[Node, float], records: set[Node]
) -> Node:
    """Find the article element, preferring one indicated by the markup if it has enough prose."""
    prose, parents = {}, {}
    nodes = page.walk()
    for node in reversed(nodes):
        prose[node] = content.get(node, 0)
        for child in node.children:
            prose[node] += prose[child]
            parents[child] = node

    min_prose = max(DECLARED_SHARE * prose[page], 1)
    headline = next((node for node in nodes if node.tag == "h1" and prose[node]), None)
    ancestors = [headline] if headline else []
    while ancestors and ancestors[-1] is not page:
        ancestors.append(parents[ancestors[-1]])
    candidates = [
        node
        for node in ancestors
        if node.tag == "article" and prose[node] > prose[headline]
    ]
    candidates += [
        node for node in ancestors if prose[node] - prose[headline] >= min_prose
    ]
    candidates += [
        node for node in nodes if node.tag == "article" and prose[node] >= min_prose
    ]
    return (
        candidates[0] if candidates else _find_dominant_container(page, prose, records)
    )


def _find_dominant_container(
    page: Node, prose: dict[Node, float], records: set[Node]
) -> Node:
    """Find the innermost container with a dominant share of prose, without skipping a headline.

    List records nested in a sibling are excluded from the comparison, regardless of their length.
    """
    non_record_prose, nodes_with_heading = {}, set()
    for node in reversed(page.walk()):
        parts = [child for child in node.children if child not in records]
        non_record_prose[node] = (
            prose[node] if node.text else sum(non_record_prose[part] for part in parts)
        )
        if (
            node.tag in ("h1", "h2") and prose[node]
        ) or not nodes_with_heading.isdisjoint(parts):
            nodes_with_heading.add(node)

    current = page
    while containers := [
        child for child in current.children if child.tag in CONTAINER_TAGS
    ]:
        weights = {
            c: prose[c] if c in records else non_record_prose[c]
            for c in current.children
        }
        total, min_prose = sum(weights.values()), max(
            DECLARED_SHARE * prose[current], 1
        )
        candidates = (
            child
            for child in containers
            if prose[child]
            >= max(DOMINANT_SHARE * (prose[child] + total - weights[child]), min_prose)
        )
        best = max(candidates, key=prose.get, default=None)
        if not best or not nodes_with_heading.isdisjoint(
            current.children[: current.children.index(best)]
        ):
            break
        if any(
            prose[child] and _is_text_continuation(best, child)
            for child in current.children
        ):
            break
        current = best
    return current


def _is_text_continuation(node: Node, sibling: Node) -> bool:
    """Return whether ``node`` is a plain paragraph and ``sibling`` is part of the same text."""
    is_block = sibling.label == node.label or sibling.tag not in CONTAINER_TAGS - {
        "table"
    }
    return (
        sibling is not node and is_block and all(child.text for child in node.children)
    )

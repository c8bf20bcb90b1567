"""DOM node features for main content extraction: text density, attribute keywords, depth, siblings and ancestors."""

import numpy as np

from lintel.llm.arrays import change_mask
from lintel.llm.extraction.dom import CUE_KEYWORDS, TAG_FAMILIES, Nodes

BOILERPLATE_FAMILIES = ("nav", "header", "footer", "aside", "form")
# Minimum length for a text block to count as a sentence rather than a label.
LONG_BLOCK = 80


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def path_counts(nodes: Nodes, flags: np.ndarray) -> np.ndarray:
    """Count the flagged nodes on the path from the root to each node, inclusive."""
    return np.cumsum(
        flags - np.bincount(nodes.end[flags], minlength=len(flags) + 1)[:-1]
    )


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a feature matrix of shape (features, nodes). Each page's values are independent of other pages."""
    is_family = {name: nodes.family == index for index, name in enumerate(TAG_FAMILIES)}
    has_cue = {
        name: nodes.cues >> bit & 1 == 1 for bit, name in enumerate(CUE_KEYWORDS)
    }
    non_link_chars = subtree_sums(nodes, nodes.characters - nodes.linked)
    root = np.flatnonzero(nodes.depth == 0)[nodes.page]
    page_fraction = non_link_chars / np.maximum(non_link_chars[root], 1)
    headline_counts = subtree_sums(
        nodes, is_family["headline"] & (nodes.characters > nodes.linked)
    )
    text_mass = _relative_text_mass(nodes)
    density = _density_features(nodes, non_link_chars, page_fraction)
    features = [
        nodes.characters > 0,
        nodes.depth,
        *is_family.values(),
        *has_cue.values(),
        *density,
    ]
    features += _markup_features(
        nodes,
        is_family,
        has_cue,
        (headline_counts > 0) & (page_fraction > 0.3),
        text_mass,
    )
    features += _sibling_features(nodes, non_link_chars, density[0])
    features += _position_features(
        nodes, root, non_link_chars, headline_counts, text_mass
    )
    for ancestor in (nodes.parent, nodes.parent[nodes.parent]):
        features += [
            nodes.family[ancestor],
            *(feature[ancestor] for feature in density[:5]),
        ]
    return np.array(features, np.float32)


def _density_features(
    nodes: Nodes, non_link_chars: np.ndarray, page_fraction: np.ndarray
) -> list[np.ndarray]:
    char_counts = np.maximum(subtree_sums(nodes, nodes.characters), 1)
    block_counts = subtree_sums(nodes, nodes.characters > 0)
    tag_counts = (
        nodes.end
        - np.arange(len(char_counts))
        - block_counts
        + subtree_sums(nodes, nodes.inline_tags)
    )
    return [
        subtree_sums(nodes, nodes.linked) / char_counts,
        page_fraction,
        block_counts,
        non_link_chars / np.maximum(block_counts, 1),
        subtree_sums(nodes, nodes.furniture) / char_counts,
        non_link_chars,
        char_counts / (tag_counts + 1),
        subtree_sums(nodes, nodes.stops) / char_counts,
        subtree_sums(nodes, nodes.characters >= LONG_BLOCK)
        / np.maximum(block_counts, 1),
    ]


def _markup_features(
    nodes: Nodes,
    is_family: dict,
    has_cue: dict,
    is_article: np.ndarray,
    text_mass: np.ndarray,
) -> list[np.ndarray]:
    """Compute boilerplate signals from each node, its ancestors and its descendants.

    An element that wraps the article is not treated as boilerplate, regardless of its tag or attributes.
    """
    is_element = nodes.characters == 0
    boilerplate_masks = [is_family[name] & is_element for name in BOILERPLATE_FAMILIES]
    boilerplate_masks += [mask for name, mask in has_cue.items() if name != "content"]
    content_masks = [
        is_family["article"] & is_element,
        is_family["main"] & is_element,
        has_cue["content"],
    ]
    wraps_article = is_article | (subtree_sums(nodes, content_masks[1]) > 0)
    is_boilerplate = np.any(boilerplate_masks, axis=0) & ~wraps_article
    boilerplate_depth = path_counts(nodes, is_boilerplate)
    non_core_depth = path_counts(
        nodes, is_boilerplate & (subtree_sums(nodes, text_mass == 1) == 0)
    )
    content_chars = subtree_sums(
        nodes, (nodes.characters - nodes.linked) * (boilerplate_depth == 0)
    )
    inherited = [
        path_counts(nodes, mask & ~wraps_article) for mask in boilerplate_masks
    ]
    inherited += [path_counts(nodes, mask) for mask in content_masks]
    in_subtree = [
        subtree_sums(nodes, mask & (boilerplate_depth == 0)) for mask in content_masks
    ]
    on_page = [counts[nodes.depth == 0][nodes.page] for counts in in_subtree]
    return [
        is_boilerplate,
        is_boilerplate[nodes.parent],
        boilerplate_depth,
        non_core_depth,
        content_chars,
        *inherited,
        *in_subtree,
        *on_page,
    ]


def _sibling_features(
    nodes: Nodes, non_link_chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    num_nodes = len(non_link_chars)
    sibling_count = np.bincount(nodes.parent, minlength=num_nodes)[nodes.parent]
    group_keys = nodes.parent.astype(np.int64) * len(TAG_FAMILIES) + nodes.family
    order = np.argsort(nodes.parent, kind="stable")
    is_first = change_mask(nodes.parent[order])
    position = np.empty(num_nodes, int)
    prev_idx = np.empty(num_nodes, int)
    next_idx = np.empty(num_nodes, int)
    position[order] = (
        np.arange(num_nodes) - np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    )
    prev_idx[order] = np.where(is_first, num_nodes, np.roll(order, 1))
    next_idx[order] = np.where(np.roll(is_first, -1), num_nodes, np.roll(order, -1))
    adjacent = [
        np.append(values, -1)[idx]
        for values in (non_link_chars, link_density, nodes.family)
        for idx in (prev_idx, next_idx)
    ]
    parent_fraction = non_link_chars / np.maximum(non_link_chars[nodes.parent], 1)
    return [
        sibling_count,
        position,
        sibling_count - position,
        np.bincount(group_keys)[group_keys] / sibling_count,
        parent_fraction,
        *adjacent,
    ]


def _relative_text_mass(nodes: Nodes) -> np.ndarray:
    """Return the length of non-link text directly in each element or its child paragraphs, scaled by the page maximum.

    The element with the most such text is called the page's *core*.
    """
    in_paragraph = nodes.family == list(TAG_FAMILIES).index("paragraph")
    container = np.where(in_paragraph, nodes.parent[nodes.parent], nodes.parent)
    text_mass = np.bincount(container, nodes.characters - nodes.linked, len(container))
    return (
        text_mass
        / np.maximum(
            np.maximum.reduceat(text_mass, np.flatnonzero(nodes.depth == 0)), 1
        )[nodes.page]
    )


def _position_features(
    nodes: Nodes,
    root: np.ndarray,
    non_link_chars: np.ndarray,
    headline_counts: np.ndarray,
    text_mass: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's position relative to the headline and the core element."""
    node_chars = nodes.characters - nodes.linked
    offsets = np.cumsum(node_chars) - node_chars
    features = [
        text_mass,
        (offsets - offsets[root]) / np.maximum(non_link_chars[root], 1),
        path_counts(nodes, text_mass == 1),
    ]
    for has_landmark in (headline_counts > 0, subtree_sums(nodes, text_mass == 1) > 0):
        cumulative = np.cumsum(has_landmark)
        shared_depth = path_counts(nodes, has_landmark)
        total = subtree_sums(nodes, has_landmark)[root]
        features += [
            has_landmark,
            nodes.depth - shared_depth,
            total - shared_depth,
            total - (cumulative - cumulative[root]),
            total,
        ]
    return features

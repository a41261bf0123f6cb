"""DOM node features for the content extraction model. The words in text nodes are not used."""

import re
import zlib
from functools import cache

import numpy as np

from tripyard.llm.batches import mix64
from tripyard.llm.dom import TEXT_NODE, parse
from tripyard.llm.tree_model import NUM_FEATURES, Trees, group_nodes_by_depth

# Tags and class, id and role keywords that sites commonly use to identify page sections.
_CLUTTER_TAGS = frozenset("aside dialog footer form menu nav search".split())
_CLUTTER_WORDS = re.compile(
    r"\b(?:ads?|alert|bio|cta|foot|gdpr|legal|nav|side|tags)\b|advert|banner|breadcrumb|"
    r"comment(?!ary)|complementary|consent|contentinfo|cookie|copyright|dialog|disclaimer|"
    r"discussion|footer|login|masthead|menu|modal|navbar|navigation|newsletter|notice|"
    r"pagination|popup|promo|recommend|related|replies|reply|respon(?:d|ses)|search|share|"
    r"sharing|sidebar|signup|social|sponsor|subscri|toolbar|topbar|trending|widget"
)
_HEADER_WORDS = re.compile(r"header|\bhead\b")
_CONTENT_WORDS = re.compile(r"article|body|content|entry|main|post|story|\btext\b")

_PLAIN, _CLUTTER, _HEADER, _CONTENT, _WRAPPER = range(5)


class PageBatch:
    """Flattened DOM nodes for a batch of pages. Page ``i`` starts at index ``bounds[i]``."""

    def __init__(self, htmls: list[bytes]) -> None:
        pages = [parse(html.decode("utf-8-sig", "replace")) for html in htmls]
        self.nodes = [node for page in pages for node in page]
        self.bounds = np.cumsum([0, *map(len, pages)])
        self._roots = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        parents = np.array([node.parent for node in self.nodes])
        self._parents = np.where(parents < 0, -1, parents + self._roots)
        self._levels = group_nodes_by_depth(self._parents)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self._levels):
            np.add.at(sums, self._parents[nodes], sums[nodes])
        return sums

    def trees(self) -> Trees:
        """Build the page trees with hashed features for each node."""
        describe = cache(_describe)
        tag, names, hint = np.array(
            [describe(node.tag, node.names) for node in self.nodes]
        ).T
        char_counts = np.array([(len(node.text), node.linked) for node in self.nodes])
        is_text = _has_tag(tag, TEXT_NODE)
        parents = np.maximum(self._parents, self._roots)
        text_len = self.subtree_sums(char_counts[:, 0])
        link_len = self.subtree_sums(char_counts[:, 1])
        link_density_bin = np.digitize(
            link_len / np.maximum(text_len, 1), [0.01, 0.3, 0.6, 0.9]
        )
        length_bin = np.digitize(text_len, [1, 30, 100, 400])

        # A node with the title and much of the text is a page wrapper, even a form or "has-sidebar".
        has_title = self.subtree_sums(_has_tag(tag, "h1", "main")) > 0
        is_wrapper = (
            has_title & (hint != _CONTENT) & (text_len > 0.4 * text_len[self._roots])
        )
        hint = np.where(is_wrapper, _WRAPPER, hint)
        in_clutter = self._inherited(hint == _CLUTTER)
        text_score = (char_counts[:, 0] - char_counts[:, 1]) * np.where(
            in_clutter, 0.001, 1
        )
        subtree_score = self.subtree_sums(text_score)
        share_bin = np.digitize(
            subtree_score / np.maximum(subtree_score[self._roots], 1e-9),
            [0.02, 0.2, 0.5, 0.9],
        )
        # Attribute text to the nearest container element, skipping paragraphs and lists.
        is_container = _has_tag(tag, "div", "form", "td") & (
            self.subtree_sums(is_text) > 1
        )
        container = self._nearest(is_container | _has_tag(tag, "article", "main"))
        article = self._best(
            _has_tag(tag, "article") * ~in_clutter * subtree_score * (1 + 9 * has_title)
        )
        in_article = self._inherited(article)
        in_header = self._inherited(hint == _HEADER)
        is_body_h1 = _has_tag(tag, "h1") & (in_article | ~(in_clutter | in_header))
        headline = self._best(is_body_h1 * (text_len - link_len) * (1 + 9 * in_article))
        best_container = self._best(np.bincount(container, text_score, len(tag)))
        # Include siblings with the same class, since ads can split an article across containers.
        sibling_key = mix64(names.astype(np.uint64)) + parents.astype(np.uint64)
        title_container = np.bincount(container, headline, len(tag)) > 0
        for region in (title_container, best_container):
            region |= (names != 0) & np.isin(sibling_key, sibling_key[region])
        regions = [
            self._relation(article),
            self._relation(((hint == _CONTENT) | _has_tag(tag, "main")) & ~in_clutter),
            self._relation(title_container),
            self._relation(best_container),
        ]
        feature_crosses = [
            (names,),
            (tag,),
            (tag, regions[0]),
            (tag, link_density_bin),
            (tag, tag[parents]),
            (is_text, length_bin),
            (is_text, link_density_bin, tag[parents]),
            (is_text, share_bin),
            (is_text, in_clutter),
            (hint, has_title),
            (hint, share_bin),
            (hint, regions[0]),
            (in_header, regions[0], regions[1]),
            (in_header, regions[3]),
            (is_text, *regions),
            (is_text, regions[2], regions[3]),
            *((is_text, region) for region in regions),
        ]
        features = np.column_stack(
            [_hash_features(seed, *parts) for seed, parts in enumerate(feature_crosses)]
        )
        return Trees(self._parents, is_text.astype(np.int64), features, self._levels)

    def _inherited(self, mask: np.ndarray) -> np.ndarray:
        return mask[self._nearest(mask)]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, or its root if none."""
        nearest = np.arange(len(mask))
        for nodes in self._levels:
            nearest[nodes] = np.where(mask[nodes], nodes, nearest[self._parents[nodes]])
        return nearest

    def _best(self, scores: np.ndarray) -> np.ndarray:
        page_max = np.repeat(
            np.maximum.reduceat(scores, self.bounds[:-1]), np.diff(self.bounds)
        )
        return (scores == page_max) & (scores > 0)

    def _relation(self, mask: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the nodes selected by ``mask``.

        3 is a selected node or its descendant, 2 an ancestor, 1 any other node on the same page,
        and 0 a node on a page with no selected nodes.
        """
        has_match = self.subtree_sums(mask) > 0
        return np.select(
            [self._inherited(mask), has_match, has_match[self._roots]], [3, 2, 1]
        )


def _describe(tag: str, names: str) -> tuple[int, int, int]:
    words = re.sub("[^a-z]+", " ", names)
    if tag in _CLUTTER_TAGS or _CLUTTER_WORDS.search(words):
        hint = _CLUTTER
    elif tag == "header" or _HEADER_WORDS.search(words):
        hint = _HEADER
    else:
        hint = _CONTENT if _CONTENT_WORDS.search(words) else _PLAIN
    return zlib.crc32(tag.encode()), zlib.crc32(names.strip("\"' ").encode()), hint


def _has_tag(tag_hashes: np.ndarray, *tags: str) -> np.ndarray:
    return np.any([tag_hashes == zlib.crc32(tag.encode()) for tag in tags], axis=0)


def _hash_features(seed: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.full(len(parts[0]), seed + 1, np.uint64)
    for part in parts:
        hashes = mix64(hashes) + part.astype(np.uint64)
    return (mix64(hashes) % NUM_FEATURES).view(np.int64)

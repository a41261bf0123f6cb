"""Token counting for a unigram tokenizer (Kudo, 2018) without materializing the tokens.

The best segmentation of a pre-token extends the best segmentation of one of its prefixes. Each task
therefore caches its distinct pre-tokens in a trie and computes one Viterbi score per node, however
many pre-tokens share that prefix. A pre-token's terminal node stores its token count.
"""

import math
from array import array
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripyard.llm.batches import map_texts

WORD_START = "▁"
TRIE_NODES = 500_000
TRIE_DEPTH = 256

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log probabilities by piece. An out-of-vocabulary character counts as one token per UTF-8
    byte if ``byte_fallback`` is set, and as a single unknown token otherwise."""

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram models provide their own probabilities. BPE models only rank their pieces, so
        probabilities are assigned by Zipf's law and the resulting counts only approximate BPE.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        all_ids = range(model.get_piece_size())
        ids = [
            idx for idx in all_ids if not any(check(idx) for check in special_checks)
        ]
        scores = [model.get_score(idx) for idx in ids]
        if all(score.is_integer() for score in scores):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
        return cls(
            dict(zip(model.id_to_piece(ids), scores)), any(map(model.is_byte, all_ids))
        )


class ForwardTrie:
    """Trie of pre-tokens that caches the score and token count of each prefix's best segmentation.

    The trie is cleared once it exceeds ``max_nodes`` nodes. Prefixes longer than ``max_depth`` are
    scored but not cached, so text without whitespace cannot exhaust memory. Neither limit affects
    the results.
    """

    def __init__(
        self,
        vocabulary: UnigramVocabulary,
        max_nodes: int = TRIE_NODES,
        max_depth: int = TRIE_DEPTH,
    ) -> None:
        scores = vocabulary.scores
        # Index every suffix of each piece so the backward search from a node can stop early.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = dict.fromkeys(suffixes, -math.inf) | scores
        self._longest_piece = max([1, *map(len, scores)])
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._max_nodes = max_nodes
        self._max_depth = max_depth
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def count(self, pre_token: str) -> int:
        """Insert a pre-token and return its token count."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token[: self._max_depth]:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = len(self._scores)
                score, num_tokens = self._forward(pre_token, len(path), path)
                self._scores.append(score)
                self._counts.append(num_tokens)
            path.append(node)
        if len(pre_token) > self._max_depth:
            node = self._walk_on(pre_token, path)
        return self._counts[node]

    def _clear(self) -> None:
        """Reset to the root, followed by the ring buffer of nodes that :meth:`_walk_on` uses."""
        self._children: dict[int, int] = {}
        num_nodes = 1 + self._longest_piece
        self._scores, self._counts = (
            array("d", [0.0]) * num_nodes,
            array("q", [0]) * num_nodes,
        )

    def _walk_on(self, pre_token: str, path: list[int]) -> int:
        """Score the rest of a pre-token using a sliding window the size of the longest piece."""
        window = deque(path, self._longest_piece)
        for end in range(len(path), len(pre_token) + 1):
            node = 1 + end % self._longest_piece
            self._scores[node], self._counts[node] = self._forward(
                pre_token, end, window
            )
            window.append(node)
        return window[-1]

    def _forward(
        self, pre_token: str, end: int, path: Sequence[int]
    ) -> tuple[float, int]:
        """Return the best score and token count of ``pre_token[:end]``, given its prefix nodes.

        Ties are broken in favour of the longer final piece.
        """
        scores, start = self._scores, end
        best_score = scores[path[-1]] + self._unknown
        parent = path[-1]
        num_tokens = None
        for node in reversed(path):
            start -= 1
            piece_score = self._endings.get(pre_token[start:end])
            if piece_score is None:
                break
            score = scores[node] + piece_score
            if score >= best_score:
                best_score, parent, num_tokens = score, node, 1
        if num_tokens is None:
            num_tokens = len(pre_token[end - 1].encode()) if self._byte_fallback else 1
        return best_score, self._counts[parent] + num_tokens


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, trie_nodes: int = TRIE_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_words`` and ``n_tokens`` per row, without a shuffle.

    A pre-token is a word delimited by ASCII whitespace and prefixed with the word-start marker.
    Null, empty and blank texts have no tokens. Rows with null or duplicate ids are counted as
    usual, and other columns are ignored. Each task's trie uses about 120 bytes per node, for up to
    ``trie_nodes`` nodes. Texts and words are never truncated, and empty input returns no rows.
    """
    trie = ForwardTrie(vocabulary, trie_nodes)

    def count_batch(texts: list[bytes]) -> list[tuple[int, int, int]]:
        word_lists = [text.split() for text in texts]
        token_counts = {
            word: trie.count(WORD_START + word.decode(errors="replace"))
            for word in set().union(*word_lists)
        }
        totals = (sum(map(token_counts.get, words)) for words in word_lists)
        return list(zip(map(len, texts), map(len, word_lists), totals))

    counts = map_texts(
        "text", count_batch, "n_bytes bigint, n_words bigint, n_tokens bigint"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")

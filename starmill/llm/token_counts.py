"""Count tokens under a unigram model, using a trie to share Viterbi state between pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore caches its distinct
pre-tokens in a trie whose nodes hold the forward score of their prefix. A new pre-token computes only the
nodes it adds, and a cached one reads the count from its terminal node. The trie is local to the task because
exchanging pre-tokens between tasks would shuffle more bytes than the corpus contains.
"""

from collections import deque
from collections.abc import Iterator
from math import fsum, log

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starmill.llm.corpus import with_doc_keys
from starmill.llm.tasks import RowFunction, flat_map
from starmill.llm.vocabulary import PRETOKEN_PATTERN, broadcast_pieces

#: (log probability, negated token count) of a prefix's best segmentation, so max() prefers fewer tokens on a tie.
ForwardState = tuple[float, int]

_SHARED_BYTES = 64


def zipf_scores(ranks: dict[bytes, int], offset: int = 256) -> dict[bytes, float]:
    """Estimate natural log probabilities for a rank-only vocabulary using the Zipf-Mandelbrot law."""
    total = fsum(1 / (rank + offset) for rank in ranks.values())
    return {piece: -log((rank + offset) * total) for piece, rank in ranks.items()}


class ForwardTrie(dict):
    """Cache that maps a pre-token to the ``ForwardState`` of its terminal node, inserting it on a miss.

    Memory is bounded without affecting results: the trie is reset when full, and its depth is capped.
    """

    def __init__(self, scores: dict[bytes, float], max_nodes: int):
        super().__init__()
        self.max_nodes = max_nodes
        self.longest = max(map(len, scores))
        self.endings = {
            piece[start:]: None for piece in scores for start in range(len(piece))
        } | scores
        self.children: dict[int, int] = {}
        self.forward: list[ForwardState] = [(0.0, 0)]

    def _extended(
        self, data: bytes, end: int, ancestors: deque[ForwardState]
    ) -> ForwardState:
        """Return the best state for ``data[:end]``, scanning backwards until no piece ends with the current suffix."""
        candidates, start = [], end
        for score, neg_count in reversed(ancestors):
            start -= 1
            if (suffix := data[start:end]) not in self.endings:
                break
            if (piece_score := self.endings[suffix]) is not None:
                candidates.append((score + piece_score, neg_count - 1))
        return max(candidates)

    def __missing__(self, pretoken: str) -> ForwardState:
        if len(self) > self.max_nodes:
            self.clear()
        if len(self.forward) > self.max_nodes:
            self.children, self.forward = {}, self.forward[:1]
        data = pretoken.encode()
        children = self.children
        forward = self.forward
        node, path = 0, deque(forward[:1], self.longest)
        for end, byte in enumerate(data[:_SHARED_BYTES], 1):
            node = children.setdefault(node << 8 | byte, len(forward))
            if node == len(forward):
                forward.append(self._extended(data, end, path))
            path.append(forward[node])
        for end in range(_SHARED_BYTES + 1, len(data) + 1):
            path.append(self._extended(data, end, path))
        if len(data) <= _SHARED_BYTES:
            self[pretoken] = path[-1]
        return path[-1]


def count_tokens(
    docs: DataFrame,
    scores: dict[bytes, float],
    pattern: str = PRETOKEN_PATTERN,
    max_nodes: int = 500_000,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_pretokens, n_tokens, log_probability) for each text's most likely segmentation.

    ``scores`` gives the natural log probability of each piece; no piece crosses a ``pattern`` match boundary.
    Ties go to the segmentation with the fewest tokens. Null and empty texts return zeros. Rows are processed
    independently without a shuffle, so null ids and duplicate rows are preserved. Other columns are ignored.
    """
    broadcast_scores = broadcast_pieces(docs.sparkSession, scores)

    def make_counter() -> RowFunction:
        trie = ForwardTrie(broadcast_scores.value, max_nodes)
        pretokenize = regex.compile(pattern).findall

        def count_text_tokens(text: pa.StringScalar) -> Iterator[tuple]:
            terminal_states = list(
                map(trie.__getitem__, pretokenize(text.as_py(), concurrent=False))
            )
            log_probabilities, neg_counts = zip((0.0, 0), *terminal_states, strict=True)
            yield text.as_buffer().size, len(terminal_states), -sum(neg_counts), sum(
                log_probabilities
            )

        return count_text_tokens

    output_ddl = "n_bytes long, n_pretokens long, n_tokens long, log_probability double"
    return flat_map(
        with_doc_keys(docs).select("doc_id", "text"), ["text"], output_ddl, make_counter
    )

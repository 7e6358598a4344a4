"""Count tokens under a unigram model using Viterbi decoding over a trie.

The best segmentation of a prefix does not depend on what follows it. Each batch's distinct pre-tokens are therefore
inserted into a trie, each node's forward score is computed once for all pre-tokens with that prefix, and token
counts are stored at the terminal nodes. A document's count is then a sum of lookups, with no shuffle required.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from fleetledger.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    concat_ranges,
    runs,
)
from fleetledger.llm.tasks import with_batch_results
from fleetledger.llm.vocabularies import read_tokenizer_file

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# A trie edge is packed into one integer: the parent node id, followed by the code point in this many low bits.
CHARACTER_BITS = 21
# Longer pre-tokens could add thousands of single-node levels, so they are scored separately with the same recurrence.
MAX_TRIE_DEPTH = 256


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log probabilities by piece. With `byte_fallback`, an unknown character counts as one token per byte."""

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary of a SentencePiece model. The model's text normalisation is not applied.

        Unigram scores are used unchanged. BPE models store integer merge ranks instead, which are converted
        to log probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=read_tokenizer_file(path))
        piece_ids = range(model.vocab_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the number of tokens in the most likely segmentation of the full `text`.

    A pre-token is a newline, a word with its leading spaces, or a line's trailing spaces. As in SentencePiece,
    a space is prepended to the text. Null and empty texts have no tokens. Ties are broken by the fewest tokens.
    All rows are preserved regardless of id, including duplicates. Existing columns with the output names are
    overwritten, and all other columns are unchanged.
    """
    counter = docs.sparkSession.sparkContext.broadcast(_TrieCounter(vocabulary))
    text = replace(
        make_valid_utf8(col("text").cast("string")), lit(SPACE_MARKER), lit(" ")
    )
    prefixed_text = (
        when(octet_length("text") > 0, concat(lit(" "), text))
        .otherwise("")
        .cast("binary")
    )
    return with_batch_results(
        docs,
        "n_pre_tokens bigint, n_tokens bigint",
        lambda texts: counter.value.count(texts),
        prefixed_text,
    )


class _TrieCounter:
    """Token counter backed by a vocabulary trie with sorted edges. Nodes that are not complete pieces score -inf."""

    def __init__(self, vocabulary: UnigramVocabulary):
        prefixes = sorted(
            {
                piece[:end]
                for piece in vocabulary.scores
                for end in range(len(piece) + 1)
            }
            | {""}
        )
        node_ids = {
            prefix: node_id for node_id, prefix in enumerate(sorted(prefixes, key=len))
        }
        # Nodes are numbered in breadth-first order, so edge n leads to node n.
        self._edges = np.array(
            [
                node_ids[p[:-1]] << CHARACTER_BITS | ord(p[-1]) if p else -1
                for p in node_ids
            ]
        )
        self._prefix_scores = {
            prefix: vocabulary.scores.get(prefix, -math.inf) for prefix in node_ids
        }
        self._scores = np.array(list(self._prefix_scores.values()))
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        for piece in map(str.encode, vocabulary.scores):
            self._inseparable[list(piece[:-1]), list(piece[1:])] = True

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Count the pre-tokens and tokens in each text. Pre-tokens are split further at byte pairs no piece contains."""
        data, offsets = flatten_binary_column(texts)
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_start = np.zeros(len(data), bool)
        is_start[1:] = (
            is_newline[1:] | is_newline[:-1] | (is_space[1:] & ~is_space[:-1])
        )
        is_start[offsets[offsets < len(data)]] = True
        pre_token_counts = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
        is_start[1:] |= ~self._inseparable[data[:-1], data[1:]]
        starts, lengths = runs(is_start)
        encoded = to_binary_column(data, lengths).dictionary_encode()
        counts, _ = self.terminal_counts(encoded.dictionary.view(pa.string()))
        cumulative_counts = np.append(0, np.cumsum(counts[encoded.indices.to_numpy()]))
        return [
            pre_token_counts,
            np.diff(cumulative_counts[np.searchsorted(starts, offsets)]),
        ]

    def terminal_counts(self, pre_tokens: pa.Array) -> tuple[np.ndarray, int]:
        """Return the token count of each pre-token and the number of trie nodes scored.

        The trie is built one level at a time. Each node tracks its best `score` and `count` and its partial piece
        matches. A match is stored as a vocabulary trie node plus the score and count at the start of the match.
        """
        text = flatten_binary_column(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        ends = np.cumsum(lengths)
        token_counts = np.zeros(len(lengths), np.int64)
        num_nodes = 1
        for i in np.flatnonzero(lengths > MAX_TRIE_DEPTH):
            token_counts[i] = self._count_alone(text[ends[i] - lengths[i] : ends[i]])
        active = np.flatnonzero((lengths > 0) & (lengths <= MAX_TRIE_DEPTH))
        cursors = (ends - lengths)[active]
        nodes = np.zeros(len(active), np.int64)
        score, count = np.zeros(1), np.zeros(1, np.int64)
        match_nodes = nodes[:0]
        states = nodes[:0]
        start_scores = score[:0]
        start_counts = count[:0]
        while len(active):
            edges, nodes = np.unique(
                nodes << CHARACTER_BITS | code_points[cursors], return_inverse=True
            )
            parents, labels = np.divmod(edges, 1 << CHARACTER_BITS)
            num_nodes += len(edges)

            # Each child extends its parent's partial matches and starts a new match at the vocabulary trie's root.
            matches_per_node = np.bincount(match_nodes, minlength=len(score))
            inherited = concat_ranges(
                (np.cumsum(matches_per_node) - matches_per_node)[parents],
                matches_per_node[parents],
            )
            match_nodes = np.append(
                np.repeat(np.arange(len(edges)), matches_per_node[parents]),
                np.arange(len(edges)),
            )
            lookup_edges = (
                np.append(states[inherited], np.zeros_like(edges)) << CHARACTER_BITS
                | labels[match_nodes]
            )
            states = np.searchsorted(self._edges, lookup_edges, side="right") - 1
            matched = np.flatnonzero(self._edges[states] == lookup_edges)
            matched = matched[np.argsort(match_nodes[matched], kind="stable")]
            match_nodes = match_nodes[matched]
            states = states[matched]
            start_scores = np.append(start_scores[inherited], score[parents])[matched]
            start_counts = np.append(start_counts[inherited], count[parents])[matched]

            fallback = score[parents] + self._unknown_score, count[
                parents
            ] + self._fallback_tokens(labels)
            score, count = _select_best_scores(
                *fallback,
                match_nodes,
                start_scores + self._scores[states],
                start_counts + 1,
            )
            cursors += 1
            done = cursors == ends[active]
            token_counts[active[done]] = count[nodes[done]]
            active = active[~done]
            cursors = cursors[~done]
            nodes = nodes[~done]
        return token_counts, num_nodes

    def _count_alone(self, pre_token: str) -> int:
        score, count, matches = 0.0, 0, []
        for character in pre_token:
            extended = (
                (piece + character, start_score, start_count)
                for piece, start_score, start_count in [*matches, ("", score, count)]
            )
            matches = [match for match in extended if match[0] in self._prefix_scores]
            fallback_count = len(character.encode()) if self._byte_fallback else 1
            candidates = [
                (-(start_score + self._prefix_scores[piece]), start_count + 1)
                for piece, start_score, start_count in matches
            ]
            cost, count = min(
                [(-(score + self._unknown_score), count + fallback_count), *candidates]
            )
            score = -cost
        return count

    def _fallback_tokens(self, code_points: np.ndarray) -> np.ndarray | int:
        return (
            np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")
            if self._byte_fallback
            else 1
        )


def _select_best_scores(
    scores: np.ndarray,
    counts: np.ndarray,
    nodes: np.ndarray,
    candidate_scores: np.ndarray,
    candidate_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best score and count among its current values and candidates. The lowest count breaks ties."""
    best_scores = scores.copy()
    np.maximum.at(best_scores, nodes, candidate_scores)
    best_counts = np.where(scores == best_scores, counts, np.iinfo(np.int64).max)
    is_best = candidate_scores == best_scores[nodes]
    np.minimum.at(best_counts, nodes[is_best], candidate_counts[is_best])
    return best_scores, best_counts

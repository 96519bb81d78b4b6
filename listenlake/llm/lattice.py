"""A unigram model over a fixed subword vocabulary, marginalized over all segmentations of a word."""

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# End-of-document sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = b""


class Vocabulary:
    """The vocabulary of a pretrained SentencePiece model, loaded from its serialized bytes."""

    def __init__(self, model: bytes):
        self.tokenizer = tokenizer = SentencePieceProcessor(model_proto=model)
        self.end = tokenizer.get_piece_size()
        self.size = self.end + 1
        reserved_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
        )
        all_ids = list(range(self.end))
        self.pieces = {
            piece: piece_id
            for piece_id, piece, *flags in zip(
                all_ids,
                tokenizer.id_to_piece(all_ids),
                *[check(all_ids) for check in reserved_checks],
            )
            if not any(flags)
        }
        # A model without byte fallback pieces returns its unknown piece id.
        self.bytes = tokenizer.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])

    def prior(self) -> np.ndarray:
        """Return piece probabilities derived from the vocabulary's scores, with the end token last.

        Unigram scores are log-probabilities. BPE scores are integer merge ranks, which are converted
        to probabilities using Zipf's law. Byte pieces and the end token get the same probability as
        the rarest piece.
        """
        piece_ids = list(self.pieces.values())
        scores = np.array(self.tokenizer.get_score(piece_ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log(2 + np.argsort(np.argsort(-scores, kind="stable")))
        weights = np.full(self.size, math.exp(scores.min()))
        weights[piece_ids] = np.exp(scores)
        return weights / weights.sum()

    def piece_counts(self, tokens: Sequence[bytes], counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each piece in the encoded ``tokens``, weighted by ``counts``."""
        encoded = self.tokenizer.encode(
            [token.decode() for token in tokens], num_threads=1
        )
        segmentations = [
            [self.end] if token == END_TOKEN else ids
            for token, ids in zip(tokens, encoded)
        ]
        piece_ids = np.fromiter(chain.from_iterable(segmentations), np.int64)
        weights = np.repeat(counts, [len(ids) for ids in segmentations])
        return np.bincount(piece_ids, weights, self.size).astype(np.int64)


class Lattice:
    """Compute marginal token probabilities from piece probabilities."""

    def __init__(self, vocabulary: Vocabulary, probabilities: np.ndarray):
        log_probs = np.log(probabilities).tolist()
        self._end = log_probs[vocabulary.end]
        self._bytes = [log_probs[piece_id] for piece_id in vocabulary.bytes]
        # Include proper prefixes of pieces so the search can stop at the first missing key.
        self._arcs = {
            p[:n]: -math.inf for p in vocabulary.pieces for n in range(2, len(p))
        }
        self._arcs |= {
            piece: log_probs[piece_id] for piece, piece_id in vocabulary.pieces.items()
        }

    def log10_probability(self, token: bytes) -> float:
        """Run the forward algorithm in log space, with byte fallback for characters without a piece."""
        if token == END_TOKEN:
            return self._end / math.log(10)
        word = WORD_START + token.decode()
        arcs = self._arcs
        forward = [0.0] + [-math.inf] * len(word)
        for start, character in enumerate(word):
            arc_score = arcs.get(character)
            if arc_score is None:
                arc_score = sum(self._bytes[byte] for byte in character.encode())
            prefix_score, end = forward[start], start + 1
            while arc_score is not None:
                new, old = prefix_score + arc_score, forward[end]
                high, low = (new, old) if new > old else (old, new)
                forward[end] = (
                    high
                    if low == -math.inf
                    else high + math.log1p(math.exp(low - high))
                )
                end += 1
                arc_score = arcs.get(word[start:end]) if end <= len(word) else None
        return forward[-1] / math.log(10)

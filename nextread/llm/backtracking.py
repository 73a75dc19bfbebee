"""Single-pass, left-to-right SentencePiece BPE encoding without a merge queue.

A sequence of pieces matches the BPE output if and only if re-encoding each adjacent pair yields that same pair.
Only one sequence has this property. The search tries the longest piece at each position, then shorter ones, and
backtracks when none is valid. A position it backtracks from cannot be a token boundary and is never retried,
which keeps the running time linear in the text length.
"""

import re

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

_NO_PIECE = -1
_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """Encodes segments of normalized text that use a plain space in place of the model's whitespace marker."""

    def __init__(self, model: SentencePieceProcessor):
        self._texts = [
            piece.replace(SPACE_MARK, " ")
            for piece in model.id_to_piece(list(range(len(model))))
        ]
        self._lengths = [len(text) for text in self._texts]
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        reserved = {*self._byte_ids, model.unk_id()}
        vocab = {
            text: piece
            for piece, text in enumerate(self._texts)
            if not (piece in reserved or model.is_control(piece))
        }
        self._scores = {text: model.get_score(piece) for text, piece in vocab.items()}
        self._shorter = [_longest_proper_prefix(text, vocab) for text in self._texts]
        self._unknown = re.compile(
            f"([^{re.escape(''.join(text for text in vocab if len(text) == 1))}]+)"
        )
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, piece in vocab.items():
            self._automaton.add_word(text, (len(text) - 1, piece))
        self._automaton.make_automaton()

    def cut_table(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that are safe to split between.

        A split is safe if the second byte starts a UTF-8 character and no piece contains the pair.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in self._scores), np.uint8
        )
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, using byte fallback for out-of-vocabulary characters."""
        segments = self._unknown.split(text)
        ids = self._search(segments[0])
        for index in range(1, len(segments), 2):
            ids += [self._byte_ids[byte] for byte in segments[index].encode()]
            ids += self._search(segments[index + 1])
        return ids

    def _search(self, text: str) -> list[int]:
        n_chars = len(text)
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatible
        # Matches are ordered by end offset, so the longest match at each start position is written last.
        longest_match = [_NO_PIECE] * (n_chars + 1)
        for last_index, (offset, piece) in self._automaton.iter(text):
            longest_match[last_index - offset] = piece
        failed_bitset = bytearray(n_chars // 8 + 1)
        ids, position, piece = [], 0, longest_match[0]
        while position < n_chars:
            if piece == _NO_PIECE:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                popped_piece = ids.pop()
                position = position - lengths[popped_piece]
                piece = prefix_ids[popped_piece]
                continue
            end = position + lengths[piece]
            prev_piece = ids[-1] if ids else _NO_PIECE
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                prev_piece << 32 | piece
            )
            if is_valid or (is_valid is None and self._check_pair(prev_piece, piece)):
                ids.append(piece)
                position, piece = end, longest_match[end]
            else:
                piece = prefix_ids[piece]
        return ids

    def _check_pair(self, prev_piece: int, piece: int) -> bool:
        """Check and cache whether an adjacent pair, or the first piece alone, is unchanged by re-encoding."""
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        texts = [
            self._texts[piece_id]
            for piece_id in (prev_piece, piece)
            if piece_id != _NO_PIECE
        ]
        is_valid = self._compatible[prev_piece << 32 | piece] = (
            self._merge("".join(texts)) == texts
        )
        return is_valid

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE: merge the highest-scoring adjacent pair (leftmost on ties) until no merges remain."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best = scores.index(max(scores))
            if scores[best] == -np.inf:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols


def _longest_proper_prefix(text: str, vocab: dict[str, int]) -> int:
    while text := text[:-1]:
        if text in vocab:
            return vocab[text]
    return _NO_PIECE

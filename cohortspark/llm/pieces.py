"""An array-backed SentencePiece vocabulary for use on executors."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cohortspark.llm.batches import decode_texts, offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Scores are fixed-point integers in units of 1 / SCORE_SCALE, so that sums and ties are exact.
SCORE_SCALE = 1 << 16

# SentencePiece's penalty for an out-of-vocabulary character, relative to the lowest piece score.
UNKNOWN_PENALTY = 10

# Sentinel values that a lattice edge can hold instead of a piece id.
NO_PIECE, UNKNOWN = -1, -2
IMPOSSIBLE_SCORE = -(1 << 60)

CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model and their log-probabilities.

    Texts are not normalised and all spaces are preserved. Out-of-vocabulary characters use byte
    fallback, so decoding is lossless.
    """

    # Indexed by piece id. The last two scores are for the negative ids UNKNOWN and NO_PIECE.
    scores: np.ndarray
    # The bytes that each id decodes to.
    surfaces: pa.Array
    byte_ids: np.ndarray
    # The dummy prefix that the model prepends to non-empty text: a space or the empty string.
    prefix: str
    # Piece trie transitions, keyed by (state, character). Transition i leads to state i + 1.
    steps: pd.Index
    # The id of the piece that ends at each state, followed by NO_PIECE for the dead state -1.
    completed: np.ndarray
    # For each byte pair, whether the two can be adjacent within a piece or a UTF-8 character.
    joined: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, by default from the directory in ``TOKENIZER_DIR``.

        Executors do not need the file. A unigram model provides its own log-probabilities. A BPE
        model has only a merge order, so its pieces are assigned Zipf probabilities proportional
        to 1 / id; the best path may then differ from the BPE segmentation.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        surfaces = [pieces.get(piece_id, "").encode() for piece_id in range(len(model))]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        return cls(
            _piece_scores(model, list(pieces)),
            pa.array(surfaces, pa.large_binary()),
            np.array(byte_ids, np.int32),
            " " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else "",
            *_build_piece_trie(pieces),
            _joined_bytes(surfaces),
        )

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each trie state by one character, returning -1 where there is no transition."""
        indices = self.steps.get_indexer(
            states.astype(np.int64) << CODE_POINT_BITS | characters
        )
        return indices + (indices >= 0)

    def pretokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries that no piece can span, so each part segments independently.

        Returns all pre-tokens in order, and each text's start offset followed by the total count.
        """
        encoded = [
            (self.prefix + text).encode() if text else b""
            for text in decode_texts(texts)
        ]
        text_starts = offsets([len(text_bytes) for text_bytes in encoded])
        content = b"".join(encoded)
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        pretokens = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return pretokens.dictionary_encode(), np.searchsorted(boundaries, text_starts)


def _piece_scores(model: SentencePieceProcessor, piece_ids: list[int]) -> np.ndarray:
    if _is_unigram(model):
        log_probabilities = np.array(
            [model.get_score(piece_id) for piece_id in piece_ids]
        )
    else:
        weights = 1 / np.maximum(piece_ids, 1)
        log_probabilities = np.log(weights / weights.sum())
    scores = np.full(len(model) + 2, IMPOSSIBLE_SCORE)
    scores[piece_ids] = np.round(log_probabilities * SCORE_SCALE)
    scores[UNKNOWN] = scores[piece_ids].min() - UNKNOWN_PENALTY * SCORE_SCALE
    return scores


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support.

    The processor does not expose its model type.
    """
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _build_piece_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    transitions: dict[int, int] = {}
    final_states = []
    for piece in pieces.values():
        state = 0
        for character in piece:
            state = transitions.setdefault(
                state << CODE_POINT_BITS | ord(character), len(transitions) + 1
            )
        final_states.append(state)
    piece_by_state = np.full(len(transitions) + 2, NO_PIECE, np.int32)
    piece_by_state[final_states] = list(pieces)
    return pd.Index(list(transitions), np.int64), piece_by_state


def _joined_bytes(surfaces: list[bytes]) -> np.ndarray:
    can_join = np.zeros((256, 256), bool)
    can_join[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces for pair in zip(surface, surface[1:])}:
        can_join[pair] = True
    return can_join.ravel()

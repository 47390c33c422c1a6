"""A serializable SentencePiece model that is loaded once and shipped to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from scorelake.errors import MissingInputError

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model held as bytes, so executors do not need access to the model file."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model from ``path``, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL_FILE)
        )
        if not file.is_file():
            raise MissingInputError(
                f"no model at {file}; give its path or set TOKENIZER_DIR"
            )
        return cls(file.read_bytes())

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def text_pieces(self) -> list[str]:
        """Return all pieces except byte, control and unknown ones, with whitespace markers as spaces."""
        processor = self.processor()
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        return [
            processor.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ")
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]

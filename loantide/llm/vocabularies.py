"""Tokenizer file helpers. Files are read where a job is submitted, so executors don't need them."""

import os

from sentencepiece import SentencePieceProcessor

# SentencePiece encodes a space as this character.
WORD_BOUNDARY_MARKER = "▁"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each piece to its score, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }

"""Load the vocabularies of pretrained tokenizers. No vocabulary is trained here."""

import os
from pathlib import Path

import sentencepiece

from rowmint.errors import RowmintError

# Prefix marking a word-initial piece. Words never contain spaces, so the marker is unambiguous.
WORD_START = " "

SUBWORD_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RowmintError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(tokenizer_dir, filename))


def load_piece_scores(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's pieces and scores, excluding control, unknown, byte and unused pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", WORD_START
        ): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }


def load_word_pieces(vocab_file: str) -> list[str]:
    """Load pieces from a SentencePiece `.model` or a WordPiece vocabulary (one per line, `##` marks continuations)."""
    if vocab_file.endswith(".model"):
        return list(load_piece_scores(vocab_file))
    lines = Path(vocab_file).read_text(encoding="utf-8").split("\n")
    return [
        line[2:] if line.startswith("##") else WORD_START + line
        for line in lines
        if line
    ]

"""The vocabulary of a pretrained SentencePiece model. The model file is read on the driver, not on executors."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary whose ``ids`` and ``scores`` cover regular text pieces, with space markers replaced by spaces."""

    size: int
    ids: dict[str, int]
    scores: dict[int, float]
    byte_ids: list[int]
    unknown_id: int
    unknown_text: str

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "PieceVocabulary":
        byte_ids = model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError("The model must have a piece for every byte.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        return cls(
            size=len(model),
            ids={
                model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
                for piece_id in text_ids
            },
            scores={piece_id: model.get_score(piece_id) for piece_id in text_ids},
            byte_ids=byte_ids,
            unknown_id=model.unk_id(),
            unknown_text=model.decode([model.unk_id()]),
        )


def load_tokenizer(path: str | None = None) -> SentencePieceProcessor:
    """Load the model at ``path``, which defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return SentencePieceProcessor(
        model_file=path
        or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )

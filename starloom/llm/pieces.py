"""The vocabulary of a merge-type SentencePiece model, and its pre-tokens.

A pre-token is a run of Latin letters or of other characters, with the spaces
before it, or a line end. No piece of such a model crosses these borders, so a
text's tokens are its pre-tokens' tokens in a row, and each distinct pre-token
has to be encoded only once by a worker.
"""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece

SPACE = "▁"
#: Longer pre-tokens, such as lines of Chinese, hardly come again, so workers don't remember them.
LONGEST_CACHED = 32
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_PRE_TOKENS = re.compile(f"[ {SPACE}]*(?:[{_LATIN}]+|[^{_LATIN} {SPACE}\n]+)|[ {SPACE}]+|\n")


def pre_tokens(text: str | None) -> list[str]:
    """Pre-tokens of a text behind the space that encoding puts first; none for an empty text."""
    return _PRE_TOKENS.findall(" " + text) if text else []


@lru_cache(maxsize=4)
def load_model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    """The model, read once by each worker; fails if its pieces cross pre-tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
    crossing = [piece for piece in pieces if len(_PRE_TOKENS.findall(piece)) != 1]
    if crossing:
        raise ValueError(f"{model_file} has pieces that cross pre-tokens, such as {crossing[:5]}")
    return model

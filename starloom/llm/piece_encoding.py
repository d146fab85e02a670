"""Exact merge-type SentencePiece encoding by backtracking, and its decoding.

Encoding reads a pre-token from left to right and takes the longest piece that
an Aho-Corasick automaton finds at each position. A piece may follow the one
before it if merging the two pieces' characters again gives back just these
two. If no piece fits, the position is marked in a bit field as one that leads
nowhere, and the search goes one piece back to try a shorter one. No position
fails twice, so the work stays in proportion to the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.pieces import LONGEST_CACHED, SPACE, load_model, pre_tokens

_CACHED_PRE_TOKENS = 200_000
_CACHED_PAIRS = 300_000
#: Texts whose ids a worker holds at once.
_ROWS = 500


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of one model."""

    def __init__(self, model_file: str):
        model = load_model(model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        kinds = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        self.ids = {p: i for i, p in enumerate(self.pieces) if not any(kind(i) for kind in kinds)}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        missing = {c for p in self.ids for c in p} - self.ids.keys()
        if missing:
            raise ValueError(f"characters of longer pieces are no pieces themselves: {sorted(missing)[:5]}")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=_CACHED_PAIRS)(self._fits)
        self.shorter = lru_cache(maxsize=len(self.pieces))(self._shorter)
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, best score first, leftmost of equals."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            _, i = min(joined)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def _shorter(self, piece: str) -> str:
        """The longest piece that this one begins with, itself left out."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")

    def _longest(self, text: str) -> list[str]:
        """The longest piece at each position; empty where no piece has the character."""
        found = [""] * (len(text) + 1)
        for last, (before, piece) in self.automaton.iter(text):
            found[last - before] = piece  # of one start, the longest piece ends last
        return found

    def encode_pre_token(self, text: str) -> list[int]:
        """Token ids of one pre-token, whose spaces are written as the model's space mark."""
        longest = self._longest(text)
        taken: list[str] = []
        ids: list[int] = []
        failed = bytearray(len(text) // 8 + 1)
        at, piece = 0, longest[0]
        while at < len(text):
            if not piece:  # no piece has this character: it becomes bytes, and nothing merges across it
                ids += [self.ids[p] for p in taken]
                ids += [self.bytes[b] for b in text[at].encode("utf-8", "replace")]
                taken, at = [], at + 1
                piece = longest[at]
                continue
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self.fits(taken[-1] if taken else "", piece):
                    taken.append(piece)
                    at, piece = end, longest[end]
                    break
                piece = self.shorter(piece)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
        return ids + [self.ids[p] for p in taken]

    def _cached(self, pre_token: str) -> tuple[int, ...]:
        """Ids of a pre-token; the worker remembers those used lately."""
        if len(pre_token) > LONGEST_CACHED:
            return tuple(self.encode_pre_token(pre_token.replace(" ", SPACE)))
        found = self.recent.get(pre_token)
        if found is None:
            if len(self.recent) >= _CACHED_PRE_TOKENS:
                self.recent, self.older = {}, self.recent
            found = self.older.get(pre_token)
            if found is None:
                found = tuple(self.encode_pre_token(pre_token.replace(" ", SPACE)))
            self.recent[pre_token] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text, without begin or end ids; none for null or empty."""
        return np.fromiter(chain.from_iterable(map(self._cached, pre_tokens(text))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; the space that encoding puts first is taken off."""
        parts = [self.pieces[i] for i in ids]
        text = "".join(parts)
        if "<0x" in text:
            raw = bytearray()
            for i, piece in zip(ids, parts):
                raw += bytes([self.byte_of[i]]) if i in self.byte_of else piece.encode()
            text = raw.decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each model and worker."""
    return PieceEncoder(model_file)


def encode_texts(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """(doc_id, ids) for every row: the text's token ids, an empty array for a null or empty text.

    With ``decode`` each row also has ``text``, decoded from these ids by the
    same worker. Repeated rows come back repeated, other columns are not read,
    and an empty table gives an empty result. Needs no shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(model_file)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.iloc[start : start + _ROWS]
                ids = [own.encode(text) for text in part["text"]]
                texts = {"text": [own.decode(row.tolist()) for row in ids]} if decode else {}
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids} | texts)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>" + ", text string" * decode
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(run, schema)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text) for every row of ``encode_texts``; null ids give an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = encoder(model_file).decode
        for batch in batches:
            yield batch.assign(text=[decode(ids.tolist()) if ids is not None else "" for ids in batch["ids"]])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(run, f"doc_id {kind}, ids array<int>, text string")

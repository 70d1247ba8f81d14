"""Reading a SentencePiece vocabulary and cutting text where no piece can cross.

A SentencePiece model splits a text into pieces of its vocabulary. If no piece holds the characters
``a`` and ``b`` side by side, a text can be cut between them and both parts segmented on their own:
the pieces are the same. :func:`splitter` derives such cuts from the vocabulary itself, so it holds
for any model, whether merges or piece scores decide the segmentation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # how SentencePiece writes a space


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and log-probabilities; bytes stand in for characters that no piece covers."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    longest: int


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _log_probabilities(model: bytes, sp: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """By piece id. A model built from merges only has their ranks, which follow falling frequency; by Zipf's
    law, the piece of rank ``r`` then has a share of texts in proportion to ``1 / r``."""
    scores = np.array([sp.get_score(i) for i in range(sp.get_piece_size())])
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
        return scores
    ranks = 1.0 + np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
    return -np.log(ranks) - np.log(np.sum(1 / ranks))


@lru_cache(maxsize=4)
def vocabulary(model: bytes) -> Vocabulary:
    sp = load(model)
    scores = _log_probabilities(model, sp).tolist()
    pieces, byte_ids = {}, []
    for i in range(sp.get_piece_size()):
        if sp.is_byte(i):
            byte_ids.append(i)
        elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
            pieces[sp.id_to_piece(i)] = (i, scores[i])
    lowest = min((s for _, s in pieces.values()), default=0.0)
    return Vocabulary(pieces, tuple(byte_ids), sp.unk_id(), lowest - 10.0, max(map(len, pieces), default=1))


@lru_cache(maxsize=4)
def splitter(model: bytes) -> re.Pattern:
    """Pattern whose matches are the pre-tokens of a text with its spaces written as ``SPACE``.

    * ``alone``: control characters that only ever stand in pieces of their own;
    * ``opening``: marks that never follow a letter or a digit inside a piece;
    * spaces only ever begin a piece.

    Every pre-token is one of these single characters, or spaces and opening punctuation with the
    run of other characters after them.
    """
    texts = vocabulary(model).pieces
    joined = {p[i : i + 2] for p in texts for i in range(len(p) - 1)}
    if any(b == SPACE != a for a, b in joined):
        raise ValueError("pieces that span several words can't be segmented word by word")
    inside = {c for pair in joined for c in pair}
    alone = {chr(c) for c in range(32)} - inside
    opening = {c for c in inside if not (c.isalpha() or c.isdecimal() or c == SPACE)}
    while crossed := {b for a, b in joined if b in opening and a not in opening and a != SPACE}:
        opening -= crossed
    one, mark = (re.escape("".join(sorted(x))) for x in (alone, opening))
    if "\n" not in alone or not mark:
        raise ValueError("the vocabulary joins line breaks or every mark with other characters")
    rest = f"[^{one}{mark}{SPACE}]*"
    return re.compile(f"[{one}]|{SPACE}+[{mark}]*{rest}|[{mark}]+{rest}|[^{one}{mark}{SPACE}]+")


def marked(text: str) -> str:
    """A text as the model sees it: spaces written out, and one put before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def pretoken_ids(sp: sentencepiece.SentencePieceProcessor, pretokens: list[str]) -> list[list[int]]:
    """The library's ids of each pre-token, as they stand within a text.

    The library puts a space before every text: pre-tokens that begin with one lend it theirs, the others
    stand behind a line break, which is a piece of its own.
    """
    own = [t.startswith(SPACE) for t in pretokens]
    ids = sp.encode([t[1:] if o else "\n" + t for t, o in zip(pretokens, own)], num_threads=1)
    anchor = len(sp.encode("\n"))
    # An empty text has no pieces at all, not even for its space.
    return [(i or [sp.piece_to_id(SPACE)]) if o else i[anchor:] for i, o in zip(ids, own)]


def check_plain(model: bytes) -> None:
    """Refuse models that rewrite the text before cutting it: their pre-tokens aren't substrings of it."""
    sp = load(model)
    probe = "a  ﬁ ①\n b "
    if sp.decode(sp.encode(probe)) != probe:
        raise ValueError("only models that keep the text as it is are supported")

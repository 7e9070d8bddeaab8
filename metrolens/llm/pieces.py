"""SentencePiece encoding and decoding of whole texts with a table of last tokens.

Merging pieces by score leaves every prefix of a text with exactly one last
token.  An automaton finds the pieces that end at each place.  Of these, the
last token is the one that stays apart from the last token before it: undoing
their merges from the latest to the earliest shows whether a merge across the
border would have come first.  The tokens are then read off backwards.  So a
text takes one pass, however its merges interlock.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose tokens a task remembers; beyond that it starts anew.
REMEMBERED = 1 << 19

codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))


class _Words(dict):
    """Words met before, each with its token ids as packed 32-bit numbers."""

    def __init__(self, pieces: Pieces) -> None:
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = array("i", self.pieces.encode_word(word)).tobytes()
        return found


class Pieces:
    """A BPE model's pieces in the order in which they merge, single characters first.

    Reads models that leave texts as they are but for spaces, and spell unknown
    characters in bytes; others raise an error.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        normal, trainer = spec.normalizer_spec, spec.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or normal.precompiled_charsmap
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or not normal.escape_whitespaces
                or trainer.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte fallback and plain texts are supported")
        kinds = proto.ModelProto.SentencePiece
        if any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in spec.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.end, self.bytes = trainer.eos_id, {}
        self.surfaces = [b""] * len(spec.pieces)
        self.surfaces[trainer.unk_id] = trainer.unk_surface.encode()
        words = []
        for number, piece in enumerate(spec.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = number
                self.surfaces[number] = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == kinds.NORMAL:
                self.surfaces[number] = piece.piece.replace(SPACE, " ").encode()
                words.append((len(piece.piece) > 1, -piece.score, number, piece.piece))
        words.sort()
        self.texts = [text for *_, text in words]
        self.ids = [number for _, _, number, _ in words]
        self.spaced = {number for *_, number, text in words if text.startswith(SPACE)}
        self.order = {text: place for place, text in enumerate(self.texts)}
        self.parts: list[tuple[int, int] | None] = [None] * len(words)
        for place in sorted(range(len(words)), key=lambda place: len(self.texts[place])):
            self.parts[place] = self._last_merge(place)
        tied = [text for one, other in zip(words[:-1], words[1:], strict=True) if one[:2] == other[:2] and one[0]
                for text in (one[-1], other[-1])]
        # Runs of one character merge alike whether equals go by size or from the left; others may not.
        if len(set("".join(tied))) > 1:
            raise ValueError("models with equal scores are not supported")
        # Words can be encoded apart if a space only ever begins a piece, and apart from the marks beside them.
        apart = not any(SPACE in text.lstrip(SPACE) for text in self.texts)
        letters = re.escape("".join(sorted(self._letters())))
        self.words = re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+"
                                if apart and letters else "(?s:.+)")

    def _letters(self) -> set[str]:
        """Letters and digits, and all characters that pieces join with them."""
        beside: dict[str, set[str]] = {}
        for text in self.texts:
            for pair in pairwise(text.lstrip(SPACE)):
                beside.setdefault(pair[0], set()).add(pair[1])
                beside.setdefault(pair[1], set()).add(pair[0])
        found: set[str] = set()
        ahead = {text for text in self.texts if len(text) == 1 and (text.isalpha() or text.isdecimal())}
        while ahead:
            found |= ahead
            ahead = set().union(*(beside.get(letter, ()) for letter in ahead)) - found
        return found

    def _last_merge(self, place: int) -> tuple[int, int] | None:
        """The two pieces that merge last into a piece; None for a single character."""
        text = self.texts[place]
        if len(text) == 1:
            return None
        for cut in range(1, len(text)):
            left, right = self.order.get(text[:cut]), self.order.get(text[cut:])
            if left is not None and right is not None and max(left, right) < place and self.apart(left, right, place):
                return left, right
        raise ValueError(f"no merges lead to the piece {text!r}")

    def apart(self, left: int, right: int, limit: int) -> bool:
        """Whether two neighbouring pieces form without a merge across their border, by merges before ``limit``.

        Of equal merges the one further left comes first.
        """
        while True:
            across = self.order.get(self.texts[left] + self.texts[right])
            if across is not None and across < limit:
                return False
            if left > right:
                if self.parts[left] is None:
                    return True
                limit, left = left, self.parts[left][1]
            else:
                if self.parts[right] is None:
                    return True
                limit, right = right + 1, self.parts[right][0]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text; built by each worker for itself."""
        found = ahocorasick.Automaton()
        for place, text in enumerate(self.texts):
            found.add_word(text, (place, len(text)))
        found.make_automaton()
        return found

    @cached_property
    def borders(self) -> dict[tuple[int, int], bool]:
        """Answers of ``apart`` for pairs met before; they are few, and bounded by the pairs of pieces."""
        return {}

    @cached_property
    def known(self) -> _Words:
        return _Words(self)

    @cached_property
    def surface(self) -> pa.Array:
        """The bytes of each piece; control tokens have none."""
        return pa.array(self.surfaces, pa.binary())

    @cached_property
    def silent(self) -> np.ndarray:
        return np.array([not surface for surface in self.surfaces])

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of a text whose spaces are marked."""
        if word in self.order:
            return (self.ids[self.order[word]],)
        last: list[int | None] = [None] * (len(word) + 1)  # of each prefix; None after an unknown character
        borders = self.borders
        for at, (place, length) in self.automaton.iter(word):
            if last[at + 1] is not None:
                continue
            before = last[at + 1 - length]
            if before is not None:
                fits = borders.get((before, place))
                if fits is None:
                    fits = borders[before, place] = self.apart(before, place, len(self.texts))
                if not fits:
                    continue
            last[at + 1] = place
        tokens, at = [], len(word)
        while at:
            place = last[at]
            if place is None:
                tokens += [self.bytes[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                tokens.append(self.ids[place])
                at -= len(self.texts[place])
        return tuple(reversed(tokens))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, the end id last."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32), np.int32(self.end))

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token ids, without the space that encoding puts first."""
        silent = self.silent[tokens]
        # Bytes on either side of a control token don't make up a character.
        cuts = np.concatenate([[0], np.flatnonzero(silent), [len(tokens)]]).astype(np.int32)
        runs = pc.binary_join(pa.ListArray.from_arrays(cuts, self.surface.take(pa.array(tokens))), b"")
        text = "".join(run.decode("utf-8", "each byte") for run in runs.to_pylist())
        heard = tokens[~silent][:1]
        return text[bool(len(heard)) and int(heard[0]) in self.spaced:]


def encode(texts: DataFrame, model: bytes) -> DataFrame:
    """Token ids of whole texts, exactly as the SentencePiece library gives them, with an end id.

    Reads doc_id and text, and ``model`` as the content of a model file.  Returns
    (doc_id, tokens), one row for each input row; null and empty texts have
    the end id alone.
    """
    shared = texts.sparkSession.sparkContext.broadcast(Pieces(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                tokens = pieces.encode(text or "")
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, 1), pa.ListArray.from_arrays([0, len(tokens)], pa.array(tokens))],
                    ["doc_id", "tokens"])

    texts = texts.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, tokens array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds text, decoded as the SentencePiece library does, to rows of (doc_id, tokens); null tokens give null.

    Bytes that are no UTF-8 become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            texts = [pieces.decode(row.values.to_numpy()) if row.is_valid else None for row in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    encoded = encoded.select("doc_id", F.col("tokens").cast("array<int>").alias("tokens"))
    return encoded.mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, tokens array<int>, text string")

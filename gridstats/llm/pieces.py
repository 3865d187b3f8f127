"""SentencePiece ids of texts, each with the bytes of the text it stands for.

A SentencePiece model rewrites a text before it splits it: rules of a compiled
character map replace the longest prefix they know, and spaces become visible
signs.  Here every byte of the rewritten text keeps the span of the original
that it came from.  The pieces, one after another, are the rewritten text, so
each of them leads back to the bytes of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gridstats.llm.textbytes import row_groups, text_bytes

SPACE, SIGN = 0x20, "▁".encode()  # a space, and the sign that stands for it in pieces
SEGMENT = 1 << 20  # bytes encoded at once
REPLACEMENT = "�".encode()

# Numbers of the model file's fields (protocol buffer) that are read or set here.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_KIND, USER_DEFINED = 1, 3, 4
SPACE_LAST = 24  # of the trainer's settings
CHARACTER_MAP, SPACE_AROUND, SINGLE_SPACES, VISIBLE_SPACES = 2, 3, 4, 5  # of the normalizer's


def load_pieces(path: str) -> bytes:
    """The model file, to be handed to tasks."""
    with open(path, "rb") as file:
        return file.read()


def _number(raw: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (raw[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if raw[at - 1] < 128:
            return value, at


def fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a message's fields."""
    at = 0
    while at < len(raw):
        key, at = _number(raw, at)
        kind = key & 7
        if kind == 0:
            value, at = _number(raw, at)
        else:
            size, at = _number(raw, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = raw[at : at + size], at + size
        yield key >> 3, value


def character_rules(compiled: bytes) -> dict[bytes, bytes]:
    """What a compiled character map replaces, and by what.

    The map is a trie in a double array, with its size in front and the
    replacements, each ended by a zero, behind.  A unit of the array holds a
    byte to compare, the distance to its children and whether a key ends here;
    the first child is then the place of the replacement.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    # The distance is in the upper 22 bits, in steps of 256 where bit 9 is set.
    reach = (units >> 10) << ((units & 512) >> 6)
    every = np.arange(1, 256)
    rules, waiting = {}, [(b"", int(reach[0]))]
    while waiting:
        key, node = waiting.pop()
        children = node ^ every
        children = children[children < len(units)]
        for child in children[(units[children] & 0x800000FF) == (children ^ node)].tolist():
            longer, below = key + bytes([child ^ node]), child ^ int(reach[child])
            if units[child] >> 8 & 1:
                first = int(units[below]) & 0x7FFFFFFF
                rules[longer] = texts[first : texts.index(b"\0", first)]
            waiting.append((longer, below))
    return rules


class PieceEncoder:
    """Ids of a text and their spans in it, and the text that ids stand for."""

    def __init__(self, model: bytes):
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Settings that come later in the file win: the same pieces for texts that are rewritten already.
        plain = bytes([CHARACTER_MAP << 3 | 2, 0, SPACE_AROUND << 3, 0, SINGLE_SPACES << 3, 0, VISIBLE_SPACES << 3, 0])
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(plain)]) + plain)
        parts = list(fields(model))
        settings = {n: v for number, value in parts if number == NORMALIZER for n, v in fields(value)}
        trained = {n: v for number, value in parts if number == TRAINER for n, v in fields(value)}
        self.around, self.single, self.visible = (bool(settings.get(n, 1)) for n in (SPACE_AROUND, SINGLE_SPACES, VISIBLE_SPACES))
        self.last = bool(trained.get(SPACE_LAST, 0))
        pieces = [dict(fields(value)) for number, value in parts if number == PIECES]
        texts = [p[PIECE_TEXT] for p in pieces]
        # Symbols that the model names stay as they are, whatever the map says.
        self.symbols = {t: t for t, p in zip(texts, pieces) if p.get(PIECE_KIND) == USER_DEFINED}
        self.rules = character_rules(settings.get(CHARACTER_MAP, b""))
        keys = [*self.symbols, *self.rules]
        self.starts = np.isin(np.arange(256), [k[0] for k in keys])
        self.longest = max(map(len, keys), default=0)
        self.lengths = np.array([1 if self.whole.is_byte(i) else len(t) for i, t in enumerate(texts)])
        # A text can be cut before a sign if no piece goes on after one.
        self.cuts = self.visible and not self.last and not any(SIGN in t.lstrip(SIGN) for t in texts if len(t) > len(SIGN))

    def _replaced(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text with the longest prefix that a rule knows replaced at every place: its bytes, and the span each is from."""
        data = np.frombuffer(raw, np.uint8)
        try:
            raw.decode()
            broken = set()
        except UnicodeDecodeError:
            chars = raw.decode(errors="surrogateescape")
            ends = np.cumsum([1 if "\udc80" <= c <= "\udcff" else len(c.encode()) for c in chars])
            broken = {int(e) - 1 for e, c in zip(ends, chars) if "\udc80" <= c <= "\udcff"}
        if not broken and not self.longest:
            places = np.arange(len(data) + 1, dtype=np.int32)
            return data, places[:-1], places[1:]
        changes, at = [], 0
        for place in sorted({*np.flatnonzero(self.starts[data]).tolist(), *broken}):
            if place < at:
                continue
            if place in broken:
                changes.append((place, place + 1, REPLACEMENT))
                at = place + 1
                continue
            for known in (self.symbols, self.rules):
                size = next((n for n in range(min(self.longest, len(raw) - place), 0, -1) if raw[place : place + n] in known), 0)
                if size:
                    at = place + size
                    changes.append((place, at, known[raw[place:at]]))
                    break
        counts = np.ones(len(data), np.int64)
        begins, ends = np.arange(len(data)), np.arange(1, len(data) + 1)
        for a, b, new in changes:
            counts[a:b] = 0
            counts[a] = len(new)
            ends[a] = b
        out = np.repeat(data, counts)
        if changes:
            first = np.cumsum(counts) - counts
            for a, _, new in changes:
                out[first[a] : first[a] + len(new)] = np.frombuffer(new, np.uint8)
        return out, np.repeat(begins, counts), np.repeat(ends, counts)

    def rewritten(self, raw: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The text as the pieces spell it, and the first and last place (exclusive) in ``raw`` that each of its bytes is from."""
        data, begins, ends = self._replaced(raw)
        if self.single:
            space = data == SPACE
            keep = ~(space & np.concatenate([[True], space[:-1]])[: len(data)])
            data, begins, ends = data[keep], begins[keep], ends[keep]
            text = data.tobytes()
            end = len(text)
            while text.endswith((b" ", SIGN) if self.visible else b" ", 0, end):
                end -= 1 if text[end - 1] == SPACE else len(SIGN)
            data, begins, ends = data[:end], begins[:end], ends[:end]
        if not len(data):
            return b"", begins, ends
        if self.around:
            edge, space = np.array([ends[-1] if self.last else begins[0]], begins.dtype), np.array([SPACE], np.uint8)
            data, begins, ends = (np.concatenate(p if self.last else p[::-1]) for p in ((data, space), (begins, edge), (ends, edge)))
        if self.visible:
            wider = np.where(data == SPACE, len(SIGN), 1)
            return data.tobytes().replace(b" ", SIGN), np.repeat(begins, wider), np.repeat(ends, wider)
        return data.tobytes(), begins, ends

    def _segments(self, text: bytes) -> Iterator[bytes]:
        """``text`` in parts of about SEGMENT bytes, cut where no piece can reach across."""
        at = 0
        while self.cuts and len(text) - at > SEGMENT:
            cut = text.find(SIGN, at + SEGMENT)
            while cut > 0 and text[cut - len(SIGN) : cut] == SIGN:  # within a run of signs
                cut = text.find(SIGN, cut + 1)
            if cut < 0:
                break
            yield text[at:cut]
            at = cut
        yield text[at:]

    def encode(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text in UTF-8, and where the bytes that each stands for begin and end."""
        text, begins, ends = self.rewritten(raw)
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids, lengths = [], []
        for part in self._segments(text):
            own = np.array(self.plain.encode(part.decode()), np.int32)
            size = self.lengths[own]
            if (own == self.plain.unk_id()).any():
                size = np.array([len(p.encode()) if i == self.plain.unk_id() else n for p, i, n in zip(self.plain.encode(part.decode(), out_type=str), own, size)])
            ids.append(own)
            lengths.append(size)
        after = np.cumsum(np.concatenate(lengths))
        return np.concatenate(ids), begins[after - np.concatenate(lengths)], ends[after - 1]

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids.tolist())


def encoded_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """Pieces of every whole text: doc_id, ids, begins, ends and decoded.

    ``ids`` are those that the model gives, without marks for begin and end;
    ``begins`` and ``ends`` (exclusive) are the bytes of the text that each
    piece stands for.  A space put in front of the text has no bytes of its
    own.  ``decoded`` is the text that the ids stand for.  A null text counts
    as empty, which has no pieces.  Rows are independent of one another, so
    repeated ids and texts give rows of their own; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in row_groups(offsets, SEGMENT):
                found = [encoder.encode(data[a:b].tobytes()) for a, b in zip(offsets[lo:hi], offsets[lo + 1 : hi + 1])]
                places = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(places, pa.array(np.concatenate(c), kind)) for c, kind in zip(zip(*found), (pa.int32(),) * 3)]
                decoded = pa.array([encoder.decode(ids) for ids, _, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *lists, decoded], ["doc_id", "ids", "begins", "ends", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string")

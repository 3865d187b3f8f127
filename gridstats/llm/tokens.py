"""Token counts of edited texts, and the tokenizer they share with packing.

A byte-level BPE vocabulary splits a text into pre-tokens (words, numbers,
signs, spaces) and encodes each on its own.  A small edit therefore changes
the tokens of a few pre-tokens only.  :class:`TokenTree` keeps, for one text,
a tree over its pre-tokens whose nodes hold the bytes and tokens below them:
an edit finds its place by descending the tree, splits and encodes the text
between the nearest boundaries that still hold, and updates the sums above.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

# How byte-level BPE vocabularies of this kind split text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG = 10_000  # white-space characters in a row that are encoded on their own


class Vocabulary(NamedTuple):
    ranks: dict[bytes, int]  # token bytes and ids
    special: dict[str, int]  # strings that are one token wherever they stand


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE ``tokenizer.json`` whose ids follow its merge order.

    The file writes each byte as a printable character: itself where it is
    one, else the next free character from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError(f"{path}: not a plain byte-level tokenizer")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    ids = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids do not follow the merge order")
    return Vocabulary(ranks, special)


class Encoder:
    """Ids of texts of any length."""

    def __init__(self, vocabulary: Vocabulary):
        ranks, special = vocabulary
        self._texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        # The pattern looks ahead from every character of a run, which very long runs do not survive.
        self._runs = regex.compile(rf"[^\S\x1c-\x1f]{{{LONG},}}")

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of ``text``; strings of special tokens are such tokens, or else ordinary text."""
        some = (lambda part: self._texts.encode(part, allowed_special="all")) if special else self._texts.encode_ordinary
        ids, at = [], 0
        for run in self._runs.finditer(text):
            # The last space before a word belongs to what follows; all others are one pre-token.
            end = run.end() - (run.end() < len(text))
            ids += some(text[at : run.start()]) + self._spaces.encode_ordinary(text[run.start() : end])
            at = end
        return ids + some(text[at:]) if ids else some(text[at:])


class TokenTree:
    """Token count of one text, kept up to date under edits.

    Leaves hold runs of about ``leaf`` pre-tokens; every inner node holds the
    characters and tokens of its two children.
    """

    def __init__(self, text: str, encoder: Encoder, leaf: int = 64):
        self.encoder, self.leaf, self.encoded = encoder, leaf, 0
        self.split = regex.compile(PATTERN)
        self._build(self._leaves(text))

    def _leaves(self, text: str) -> list[str]:
        """``text`` cut at pre-token boundaries that do not follow white space, which is split by what comes after it."""
        cuts, passed = [0] if text else [], 0
        for match in self.split.finditer(text):
            if passed >= self.leaf and not text[match.start() - 1].isspace():
                cuts.append(match.start())
                passed = 0
            passed += 1
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoder.encode(text, special=False))

    def _build(self, parts: list[str], tokens: list[int] | None = None) -> None:
        self.parts = parts
        self.size = 1 << max(0, len(parts) - 1).bit_length()
        tokens = tokens or [self._count(p) for p in parts]
        pad = [0] * (self.size - len(parts))
        self.chars = [0] * self.size + [len(p) for p in parts] + pad
        self.tokens = [0] * self.size + tokens + pad
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def count(self) -> int:
        return self.tokens[1] if self.parts else 0

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end of the text), and the characters before it."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if at >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - self.size, before

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; places beyond the end mean the end."""
        end = min(self.chars[1], max(0, start) + max(0, length)) if self.parts else 0
        start = min(max(0, start), end)
        if not self.parts:
            self._build(self._leaves(new))
            return
        first, before = self._find(start)
        last, at = self._find(end)
        inside = "".join(self.parts[first : last + 1])
        changed = inside[: start - before] + new + inside[end - before :]
        # A split depends on what follows white space and on the pre-token it continues: take in neighbours
        # until the text on both sides would be cut at the outer boundaries anyway.
        while first > 0 and not self._cut_holds(self.parts[first - 1], changed):
            first -= 1
            changed = self.parts[first] + changed
        while last + 1 < len(self.parts) and not self._cut_holds(changed, self.parts[last + 1]):
            last += 1
            changed += self.parts[last]
        parts = self._leaves(changed)
        if len(parts) == last + 1 - first:
            for i, part in enumerate(parts, self.size + first):
                self.parts[i - self.size], self.chars[i], self.tokens[i] = part, len(part), self._count(part)
            above = {i // 2 for i in range(self.size + first, self.size + last + 1)} - {0}
            while above:
                for node in above:
                    self._sum(node)
                above = {node // 2 for node in above} - {0}
        else:  # leaves came or went: shift the rest, whose counts stay
            old = self.tokens[self.size : self.size + len(self.parts)]
            tokens = old[:first] + [self._count(p) for p in parts] + old[last + 1 :]
            self._build(self.parts[:first] + parts + self.parts[last + 1 :], tokens)

    def _cut_holds(self, left: str, right: str) -> bool:
        """Whether the pattern cuts between two texts wherever they stand: no pre-token or look-ahead spans the place."""
        if not left:
            return False
        a, b = left[-1], right[:1]
        if not b or a.isspace() or a == "'":
            return False
        if b == " " and len(right) > 1 and not right[1].isspace():
            return True
        return b.isspace() and not a.isspace()


def edited_token_counts(documents: DataFrame, vocabulary: Vocabulary, edits: str = "edits") -> DataFrame:
    """Tokens of every document before and after its edits.

    ``documents`` has doc_id, text and a column of edits, an array of
    (start int, length int, new string) in characters, applied in order; a
    null array or entry changes nothing, a null ``new`` is empty, and a null
    text counts as empty.  Returns doc_id, n_edits, tokens_before,
    tokens_after, chars_after and chars_encoded (what the edits made the
    encoder read again).  Rows are independent of one another, so repeated
    ids and texts give rows of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows = []
            for text, changes in zip(batch.column(1), batch.column(2)):
                tree = TokenTree(text.as_py() or "", encoder)
                before, tree.encoded = tree.count, 0
                made = [c for c in changes.as_py() or [] if c is not None]
                for c in made:
                    tree.edit(c["start"] or 0, c["length"] or 0, c["new"] or "")
                rows.append((len(made), before, tree.count, tree.chars[1], tree.encoded))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_edits", "tokens_before", "tokens_after", "chars_after", "chars_encoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_edits bigint, tokens_before bigint, tokens_after bigint, chars_after bigint, chars_encoded bigint"
    return documents.select("doc_id", "text", edits).mapInArrow(count, schema)

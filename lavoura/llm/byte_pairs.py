"""Texts to token ids and back, with the byte-level BPE vocabulary of a tokenizer file.

The vocabulary is read once on the driver and sent to every task; its size doesn't depend on the texts. Tasks encode
whole texts on their own, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits that came after Unicode 16, by which texts are split, as first and last code points. They count as symbols.
NEWER_CHARACTERS = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 10ec5-10ec7 10ed9-10eee
11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda
18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de
1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
#: Kinds of characters.
SPACE, LETTER, DIGIT, SYMBOL, BORDER, SPECIAL = range(6)
#: Characters that are split in one numpy pass, pieces that are merged together, and pieces that a task remembers.
CHARACTERS_AT_ONCE, MERGED_PIECES, REMEMBERED_PIECES = 1 << 20, 100_000, 300_000
_CUT = re.compile(r"(?<=\S) (?=\S)")


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds, every = np.full(0x110000, SYMBOL, np.uint8), np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    for span in NEWER_CHARACTERS.split():
        first, _, last = span.partition("-")
        kinds[int(first, 16) : int(last or first, 16) + 1] = SYMBOL
    return kinds


def _byte_letters() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in a vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


@dataclass
class BytePairs:
    """A vocabulary: merges in order of rank as (left id, right id, merged id), the ids of single bytes, and the bytes of each id."""

    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    token_bytes: dict[int, bytes]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """The vocabulary of a JSON tokenizer file on the driver's disk. Other kinds than plain byte-level BPE raise ValueError."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        odd = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges") if model.get(k)]
        added = spec.get("added_tokens") or []
        odd += [k for k in ("single_word", "lstrip", "rstrip", "normalized") if any(t[k] for t in added)]
        odd += [t["content"] for t in added if re.search(r"\s", t["content"]) or not t["content"]]
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or spec.get("normalizer") or odd:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary {odd}")
        letters, ids = _byte_letters(), model["vocab"]
        byte_of = {c: b for b, c in enumerate(letters)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        special = {t["content"]: t["id"] for t in added}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
        return cls([(ids[a], ids[b], ids[a + b]) for a, b in pairs], [ids[c] for c in letters], spelled | {i: t.encode() for t, i in special.items()}, special)


def split_pieces(texts: list[str], special: regex.Pattern | None = None) -> tuple[list[str], np.ndarray]:
    """The pieces of texts that are encoded on their own, in order, and how many each text has.

    Pieces are runs of letters, digits or symbols, each with a plain space before it if there is one, the English endings 's 't 'm 'd
    're 've 'll, other white space, and matches of special.
    """
    joined = "\n".join([*texts, ""])
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = character_kinds()[code]
    borders = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind[borders] = BORDER
    spans = [m.span() for m in special.finditer(joined)] if special else []
    for a, b in spans:
        kind[a:b] = SPECIAL
    start = np.concatenate([[True], kind[1:] != kind[:-1]])
    start[[a for a, _ in spans]] = True
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] > SPACE) & (kind[1:] < BORDER))
    start[last_space] = True
    start[last_space[code[last_space] == ord(" ")] + 1] = False
    mark = np.flatnonzero((code == ord("'")) & start)
    mark = mark[kind[mark] == SYMBOL]
    one, two = code[mark + 1], code[np.minimum(mark + 2, len(code) - 1)]
    length = np.isin(one, [*map(ord, "stmd")]) + 2 * np.isin(one * 256 + np.minimum(two, 255), [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
    length[kind[mark + 1] != LETTER] = 0
    mark, length = mark[length > 0], length[length > 0]
    start[mark + 1] = False
    start[mark + 1 + length] = True
    at = np.flatnonzero(start)
    ends = np.append(at[1:], len(code))
    own = kind[at] != BORDER
    counts = np.diff(np.searchsorted(at[own], borders), prepend=0)
    return [joined[a:b] for a, b in zip(at[own].tolist(), ends[own].tolist())], counts


class Encoder:
    """Encodes batches of texts; remembers the pieces that it has encoded."""

    def __init__(self, vocabulary: BytePairs):
        self.merges = np.array(vocabulary.merges, np.int64).reshape(-1, 3)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.keys, self.rank = np.unique(keys, return_index=True)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.tokens = vocabulary.special
        longest_first = sorted(self.tokens, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.forget()

    def forget(self) -> None:
        """Start with the special tokens as the only known pieces. codes numbers the pieces in the order in which they came."""
        self.codes = defaultdict(count().__next__)
        for token in self.tokens:
            self.codes[token]
        self.ids, self.ends = np.array([*self.tokens.values()], np.int32), np.arange(len(self.tokens) + 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1 if the pair doesn't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], -1) if len(self.keys) else np.full(len(key), -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and where the ids of each piece end.

        All pieces lie in one row of symbols. places maps each pair that can merge, by its rank, to all its positions.
        The lowest rank there is goes first, at all its positions; the pairs that it makes are entered in turn.
        """
        symbol = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        n, ends = len(symbol), np.cumsum([len(p) for p in pieces], dtype=np.int64)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1], before[np.append(0, ends[:-1])] = -1, -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
            ranks = self._ranks(left, right)
            order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
            ranks, at = ranks[order], at[order]
            firsts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for r, a, b in zip(ranks[firsts].tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(at)]):
                if r in places:
                    places[r].append(at[a:b])
                else:
                    places[r] = [at[a:b]]
                    heapq.heappush(active, r)

        inner = np.flatnonzero(after >= 0).astype(np.int32)
        enter(symbol[inner], symbol[inner + 1], inner)
        while active:
            now = heapq.heappop(active)
            left, right, merged = self.merges[now].tolist()
            found = places.pop(now)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[(symbol[at] == left) & (after[at] >= 0)]
            at = at[symbol[after[at]] == right]  # other merges may have taken one of the two
            if left == right and len(at) > 1:  # of a row of equal symbols, every second pair merges
                index = np.arange(len(at))
                head = np.append(True, at[1:] != after[at[:-1]])
                at = at[(index - np.maximum.accumulate(np.where(head, index, 0))) % 2 == 0]
            if not len(at):
                continue
            taken = after[at]
            beyond, ahead = after[taken], before[at]
            symbol[at], symbol[taken], after[at] = merged, -1, beyond
            more, less = beyond >= 0, ahead >= 0
            before[beyond[more]] = at[more]
            new = np.concatenate([at[more], ahead[less]])
            new = new[symbol[new] >= 0]
            if len(new):
                enter(symbol[new], symbol[after[new]], new)
        kept = symbol >= 0
        return symbol[kept], np.append(0, np.cumsum(kept))[ends]

    def learn(self) -> None:
        """Merge the pieces that are numbered but not encoded yet."""
        if new := [piece.encode() for piece in islice(self.codes, len(self.ends) - 1, None)]:
            ids, ends = self.merge(new)
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, len(self.ids) + ends])

    def number(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts, end to end, and how many pieces each text has. All pieces are encoded afterwards."""
        if len(self.codes) > REMEMBERED_PIECES:
            self.forget()
        codes, n_pieces = [np.empty(0, np.int32)], []
        held, owners, size = [], [], 0

        def look_up() -> None:
            pieces, counts = split_pieces(held, self.special)
            codes.append(np.fromiter(map(self.codes.__getitem__, pieces), np.int32, len(pieces)))
            for i, own in zip(owners, counts.tolist()):
                n_pieces[i] += own
            if len(self.codes) - len(self.ends) >= MERGED_PIECES:
                self.learn()

        for i, text in enumerate(texts):
            n_pieces.append(0)
            at, text = 0, text or ""
            while at < len(text):
                cut = _CUT.search(text, at + CHARACTERS_AT_ONCE) if len(text) - at > CHARACTERS_AT_ONCE else None
                held.append(text[at : cut.start()] if cut else text[at:] if at else text)
                owners.append(i)
                at += len(held[-1])
                size += len(held[-1])
                if size >= CHARACTERS_AT_ONCE:
                    look_up()
                    held, owners, size = [], [], 0
        if held:
            look_up()
        self.learn()
        return np.concatenate(codes), np.array(n_pieces, np.int64)

    def assemble(self, codes: np.ndarray, n_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts end to end, and where the ids of each text begin and the last end, from what number() gave."""
        lengths = np.diff(self.ends)[codes]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[codes] - ends[:-1], lengths)]
        return ids, ends[np.append(0, np.cumsum(n_pieces))]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where the ids of each text begin and the last end."""
        return self.assemble(*self.number(texts))


def encode_texts(docs: DataFrame, vocabulary: BytePairs, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """docs with ids_col, the token ids of each whole text as an array of int.

    Special tokens of the vocabulary are recognised inside texts; none are added around them. A null text has no ids, like
    an empty one. An existing column ids_col is replaced; all other columns and all rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(sent.value)
        for texts in batches:
            codes, n_pieces = encoder.number(x.as_py() for x in texts)
            at = np.append(0, np.cumsum(n_pieces))
            for start in range(0, len(texts), 500):
                own = n_pieces[start : start + 500]
                ids, ends = encoder.assemble(codes[at[start] : at[start + len(own)]], own)
                yield pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>")(F.col(text_col)))


def decoded_text(ids: Column, vocabulary: Broadcast) -> Column:
    """The text that an array of ids stands for, special tokens included; vocabulary is a BytePairs that all tasks have.

    Bytes that are no UTF-8 become U+FFFD. Null ids and ids outside the vocabulary stand for nothing; a null array gives an
    empty text.
    """

    def decode(lists: pa.Array) -> pa.Array:
        spelled = vocabulary.value.token_bytes
        own = (x.values.to_pylist() if x.is_valid else [] for x in lists)
        return pa.array([b"".join([spelled.get(i, b"") for i in ids]).decode("utf-8", "replace") for ids in own], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def ids_sha256(ids: Column) -> Column:
    """The SHA-256 digest, in lower-case hexadecimal digits, of ids as little-endian 32-bit integers; null ids are left out."""

    def pack(lists: pa.Array) -> pa.Array:
        return pa.array([np.asarray(x.values.drop_null(), "<i4").tobytes() if x.is_valid else b"" for x in lists], pa.binary())

    return F.sha2(F.arrow_udf(pack, "binary")(ids), 256)

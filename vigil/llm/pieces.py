"""SentencePiece BPE encoding through a table of last tokens.

The encoding of every prefix of a text ends in exactly one token.  An
automaton finds all vocabulary pieces that end at a position; the right one
is the piece that is compatible with the last token of the prefix before it,
that is, no merge across their border would have come first.  Filling this
table takes one pass, without a merge queue, and the ids are then read off
backwards from the end of the text.

Pieces never continue over the start of a word, nor from letters to punctuation, so
a text is cut there, and the common parts are remembered.  New words are taken in order, since words that
begin alike share the table of their common prefixes.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.rows import slices

SPACE = "▁"
NEVER = 1 << 40

#: Words whose ids a worker remembers; past that, those of the last block of texts.
REMEMBERED = 100_000

#: Longest word that is remembered.
LONGEST = 64

#: Pairs of tokens whose agreement a worker remembers, and steps of the automaton.
PAIRS = 400_000
STEPS = 400_000

#: Bytes of text encoded together.
BLOCK = 1 << 20


class _Merges:
    """The ranks of all merges, and for each token the parts along its left and right edge,
    each with the rank of the merge that takes it up."""

    def __init__(self, rank: dict[str, float]) -> None:
        self.rank, self.pairs = rank, 0
        self.left: dict[int, list[tuple[str, float]]] = {}
        self.right: dict[int, list[tuple[str, float]]] = {}


class _Agreement(dict):
    """Whether a token stays as it is behind another one: no merge across their border
    comes before the merges that use up its two parts.  Of equal merges the leftmost
    comes first."""

    __slots__ = ("merges", "token")

    def __init__(self, merges: _Merges, token: int) -> None:
        self.merges, self.token = merges, token

    def __missing__(self, before: int) -> bool:
        own, rank = self.merges, self.merges.rank
        stays = not any(
            (r := rank.get(a + b, NEVER)) < until_a and r <= until_b and r < NEVER
            for a, until_a in own.right[before] for b, until_b in own.left[self.token]
        )
        if own.pairs < PAIRS:
            own.pairs += 1
            self[before] = stays
        return stays


class _State(dict):
    """A state of the automaton: the longest end of the text read so far that begins a piece.

    It maps the next letter to the next state and knows the pieces that end here, the
    longest first, as (letters, id, agreement with the token before).
    """

    __slots__ = ("known", "text", "ends")

    def __init__(self, known: "_States", text: str) -> None:
        self.known, self.text = known, text
        ends = (text[i:] for i in range(len(text)))
        self.ends = [(len(p), *known.pieces[p]) for p in ends if p in known.pieces]

    def __missing__(self, letter: str) -> "_State":
        text = self.text + letter
        while text and text not in self.known.begins:
            text = text[1:]
        state = self.known[text]
        if self.known.steps < STEPS:
            self.known.steps += 1
            self[letter] = state
        return state


class _States(dict):
    """All states met so far, by their text."""

    def __init__(self, pieces: dict[str, tuple[int, _Agreement]]) -> None:
        self.pieces, self.steps = pieces, 0
        self.begins = {p[:i] for p in pieces for i in range(1, len(p) + 1)}

    def __missing__(self, text: str) -> _State:
        self[text] = state = _State(self, text)
        return state


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece can reach across: before spaces, and between the largest
    set of letters that meet in pieces and all other letters."""
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return re.compile(r"(?s).+")
    group: dict[str, set[str]] = {}
    for piece in pieces:
        met = set().union(*(group.get(c, {c}) for c in piece.lstrip(SPACE)))
        if any(group.get(c) is None or len(group[c]) < len(met) for c in met):
            group.update(dict.fromkeys(met, met))
    inside = "".join(map(re.escape, sorted(max(group.values(), key=len, default=()))))
    return re.compile(f"{SPACE}*(?:[{inside}]+|[^{SPACE}{inside}]+)|{SPACE}+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes blocks of texts; remembers the words it met."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in range(size)]
        self.piece = [lib.id_to_piece(i) for i in range(size)]
        self.size = list(map(len, self.piece))
        self.merges = _Merges({p: -lib.get_score(i) for i, p in enumerate(self.piece) if not special[i]})
        self.byte = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = lib.unk_id()
        self.falls_back = any(map(lib.is_byte, range(size)))
        known = self.merges.rank
        self.words = _word_pattern(list(known))
        letters = sorted({p for p in known if len(p) == 1})
        self.strange = re.compile("([^" + "".join(map(re.escape, letters)) + "])")
        self.start = _States({p: (i, _Agreement(self.merges, i)) for i, p in enumerate(self.piece) if not special[i] and self._grow(i)})[""]
        self.end = lib.eos_id()
        self.ids: dict[str, tuple[int, ...]] = {}

    def _grow(self, token: int) -> bool:
        """Merge a piece from its letters and note the parts along its edges.  False if its
        letters merge into something else, so that it never occurs."""
        parts, known = list(self.piece[token]), self.merges
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((known.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return False
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        known.left[token] = [*left, (parts[0], NEVER)]
        known.right[token] = [*right, (parts[0], NEVER)]
        return True

    def _learn(self, words: list[str]) -> None:
        """Encode sorted words of known letters.  Each goes on from the prefixes that it
        shares with the one before, whose last tokens are in the table already."""
        last: list[int] = []
        states = [self.start]
        sizes, before = self.size, ""
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared:], states[shared + 1 :]
            state, end, before = states[-1], shared, word
            for letter in word[shared:]:
                end += 1
                state = state[letter]
                states.append(state)
                for size, token, agrees in state.ends:
                    if size == end or agrees[last[end - size - 1]]:
                        last.append(token)
                        break
            ids = []
            while end:
                token = last[end - 1]
                ids.append(token)
                end -= sizes[token]
            self.ids[word] = tuple(ids[::-1])

    def _with_strange(self, word: str) -> tuple[int, ...]:
        """Ids of a word with letters that no piece has: bytes, or one unknown token a run."""
        parts = self.strange.split(word)
        self._learn(sorted({p for p in parts[::2] if p and p not in self.ids}))
        ids: list[int] = []
        for i, part in enumerate(parts):
            if i % 2 == 0:
                ids += self.ids[part] if part else ()
            elif self.falls_back:
                ids += [self.byte[b] for b in part.encode("utf-8", "replace")]
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        return tuple(ids)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, each with the end id."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        met = set().union(*split)
        new = sorted(met.difference(self.ids))
        odd = [w for w in new if self.strange.search(w)]
        if odd:
            new = sorted(set(new).difference(odd))
        self._learn(new)
        for word in odd:
            self.ids[word] = self._with_strange(word)
        ids = [[*chain.from_iterable(map(self.ids.__getitem__, words)), self.end] for words in split]
        if len(self.ids) > REMEMBERED:
            self.ids = {w: self.ids[w] for w in met if len(w) <= LONGEST} if len(met) <= REMEMBERED else {}
        return ids


@contextmanager
def _encoder(model: bytes) -> Iterator[PieceEncoder]:
    """An encoder for one task.  Its states refer to one another, so they are collected
    at the end; else a reused Python worker would hold them through later work.  Until then
    there is nothing to collect, and looking for it takes a tenth of the time."""
    collecting, own = gc.isenabled(), None
    gc.disable()
    try:
        own = PieceEncoder(model)
        yield own
    finally:
        if own:
            own.start.known.clear()
            own.ids.clear()
        del own
        if collecting:
            gc.enable()
        gc.collect()


def _blocks(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts in blocks of bounded size, NULL as empty.  What is made of a block goes back to
    Spark by itself: ids take more room than their text, so those of a whole batch are never held."""
    for texts in batches:
        for part in slices(texts.cast(pa.binary()).fill_null(b""), BLOCK):
            yield part.cast(pa.string()).to_pylist()


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text, the end id last.  A NULL text is an empty one."""
    kind = pa.list_(pa.int32())

    @F.arrow_udf("array<int>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _encoder(model) as own:
            for block in _blocks(batches):
                yield pa.array(own.encode(block), kind)

    return apply(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that token ids stand for; NULL for NULL."""

    @F.arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield pa.array([None if (r := row.as_py()) is None else library.decode(r) for row in rows], pa.string())

    return apply(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct (ids, decoded): both directions in one pass, for tables that only keep digests."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("ids array<int>, decoded string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _encoder(model) as own:
            for block in _blocks(batches):
                ids = own.encode(block)
                parts = [pa.array(ids, kind[0].type), pa.array(own.library.decode(ids), pa.string())]
                yield pa.StructArray.from_arrays(parts, fields=list(kind))

    return apply(text)

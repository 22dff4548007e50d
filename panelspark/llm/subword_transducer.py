"""SentencePiece encoding and decoding by weighted finite-state transduction.

A model is compiled into three machines.  The normaliser rewrites characters by
the model's own rules, the longest match first, marks spaces and adds the
leading one.  The piece machine reads characters and emits pieces; its
states remember the last piece.  The fallback machine emits bytes for characters
without a piece.  Composed with an input they span a lattice of all ways to read
it, and the encoding is the lattice's shortest path in the tropical semiring.

Unigram models weigh an arc by the piece's negative log-probability; a character
without a piece costs ``UNKNOWN_COST`` more than the least likely piece.  Merge
(BPE) models have no such weights: there an arc from piece ``a`` to piece ``b``
weighs 0 if merging the characters of ``a + b`` gives back exactly ``a, b``, and
is missing otherwise.  One path is left, and it is the model's encoding.

Pieces never join a character to a later space mark, so texts are composed word
by word.  Common words are remembered; the new ones of a batch are composed
together, all lattices advancing by one character at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS, CACHED_PAIRS = 250_000, 1_000_000
#: Words composed together, and the length from which a word is composed by itself.
WORDS_AT_ONCE, LONG_WORD = 50_000, 500
#: Remembered answers of the merge machine that whole batches look up, as a power of two.
SLOT_BITS = 20
#: What an unknown character costs in a unigram model, on top of the costliest piece; the library's own constant.
UNKNOWN_COST = 10.0
_WORD = re.compile(f"{SPACE}*+[^{SPACE}]+|{SPACE}+")


class Transducer:
    """Encoder and decoder compiled from the content of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        self.merges = spec.trainer_spec.model_type == 2
        if spec.trainer_spec.model_type not in (1, 2) or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and merge models with spaces before words are supported")
        self._compile_rules(SentencePieceNormalizer(model_proto=model).decompile() if spec.normalizer_spec.precompiled_charsmap else [])
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.squeeze = spec.normalizer_spec.remove_extra_whitespaces
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.ids, self.scores, self.bytes, self.unknown = {}, {}, {}, 0
        self.surface: list[bytes] = []
        for i, piece in enumerate(spec.pieces):
            self.surface.append(b"")
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == kinds.USER_DEFINED or SPACE in piece.piece.lstrip(SPACE):
                raise ValueError(f"pieces defined by users or across words are not supported: {piece.piece!r}")
            elif piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                self.surface[i] = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.UNKNOWN:
                self.unknown = i
                self.surface[i] = " ⁇ ".encode()
        self.unknown_weight = UNKNOWN_COST - min(self.scores.values(), default=0.0)
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self._compile_pieces()

    def _compile_pieces(self) -> None:
        """The piece machine as arrays: a transition is a state and a character class, sorted for binary search."""
        states = {text: i for i, text in enumerate(sorted(self.prefixes | self.ids.keys()), 1)} | {"": 0}
        letters = {text[-1] for text in states if text}
        self.classes = np.zeros(0x110000, np.int64)
        self.classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1
        moves = sorted((states[text[:-1]] * self.width + int(self.classes[ord(text[-1])]), i) for text, i in states.items() if text)
        self.moves, self.targets = np.array(moves, np.int64).reshape(-1, 2).T.copy()
        self.emits = np.full(len(states), -1)
        self.emits[[states[text] for text in self.ids]] = list(self.ids.values())
        self.texts = {i: text for text, i in self.ids.items()}
        self.weights = np.zeros(len(self.surface))
        self.weights[list(self.ids.values())] = [-self.scores[text] for text in self.ids]
        self.slots, self.answers = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, bool)

    def _compile_rules(self, rules: list[tuple[str, str]]) -> None:
        """The normaliser: a rule can only apply to a character with a rule of its own or one before a continuation."""
        self.rules = dict(rules)
        self.longest_rule = max(map(len, self.rules), default=0)
        single = "".join(map(re.escape, sorted(text for text in self.rules if len(text) == 1)))
        later = "".join(map(re.escape, sorted({c for text in self.rules for c in text[1:]})))
        spans = ([f".[{later}]+"] if later else []) + ([f"[{single}]"] if single else [])
        self.changing = re.compile("|".join(spans), re.DOTALL) if spans else None

    def _rewrite(self, span: re.Match) -> str:
        """A span of characters after the rules, from the left and the longest match first."""
        text, at, out = span[0], 0, []
        while at < len(text):
            size = next((n for n in range(min(self.longest_rule, len(text) - at), 0, -1) if text[at:at + n] in self.rules), 0)
            out.append(self.rules[text[at:at + size]] if size else text[at])
            at += size or 1
        return "".join(out)

    def normalise(self, text: str) -> str:
        some = bool(text)
        if self.changing:
            text = self.changing.sub(self._rewrite, text)
        if self.squeeze:
            text = " ".join(filter(None, text.split(" ")))
            some = bool(text)
        marked = (SPACE if self.prefix and some else "") + text.replace(" ", SPACE)
        return marked.rstrip(SPACE) if self.squeeze else marked

    def _merged(self, symbols: list[str]) -> list[str]:
        """Join the neighbours with the best-scored piece, leftmost first, until none is left."""
        while len(symbols) > 1:
            best, at = -inf, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1], -inf)
                if score > best:
                    best, at = score, i
            if at < 0:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _follows(self, a: str, b: str) -> bool:
        """Whether the merge machine has an arc from the state of piece ``a``, empty at the start, that emits ``b``."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = self._merged([*a, *b]) == ([a, b] if a else [b])
        return known

    def shortest_path(self, word: str) -> list[str]:
        """Pieces and single characters along the lattice's shortest path."""
        ids, scores, prefixes, follows = self.ids, self.scores, self.prefixes, self._follows
        best: list[tuple[float, str] | None] = [(0.0, ""), *[None] * len(word)]
        for start in range(len(word)):
            if best[start] is None:
                continue
            so_far, before = best[start]
            for end in range(start + 1, len(word) + 1):
                piece = word[start:end]
                if piece in ids or end == start + 1:
                    if self.merges:
                        if best[end] is None and follows(before, piece):
                            best[end] = (0.0, piece)
                    else:
                        weight = so_far - scores.get(piece, -self.unknown_weight)
                        if best[end] is None or weight < best[end][0]:
                            best[end] = (weight, piece)
                if piece not in prefixes:
                    break
        path, end = [], len(word)
        while end:
            path.append(best[end][1])
            end -= len(best[end][1])
        return path[::-1]

    def _text_of(self, piece: int) -> str:
        """Text of a piece; numbers from the end of the vocabulary on stand for single characters, -1 for the start."""
        return "" if piece < 0 else self.texts[piece] if piece < len(self.surface) else chr(piece - len(self.surface))

    def _follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """``_follows`` for arrays of piece numbers."""
        keys = (before + 1) * (len(self.surface) + 0x110000) + pieces
        slots = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        known, answers = self.slots[slots] == keys, self.answers[slots]
        new = np.flatnonzero(~known)
        if len(new):
            _, firsts, back = np.unique(keys[new], return_index=True, return_inverse=True)
            firsts = new[firsts]
            found = np.array([self._follows(self._text_of(a), self._text_of(b))
                              for a, b in zip(before[firsts].tolist(), pieces[firsts].tolist())])
            answers[new] = found[back]
            # of keys that share a slot, the last one is remembered with its own answer
            self.slots[slots[firsts]] = keys[firsts]
            own = self.slots[slots[firsts]] == keys[firsts]
            self.answers[slots[firsts][own]] = found[own]
        return answers

    def _arcs(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every arc; a character without a piece is an arc of its own."""
        classes = np.append(self.classes[codes], 0)
        at, state, found = starts, np.zeros(len(starts), np.int64), []
        depth = 0
        while len(at):
            keys = state * self.width + classes[at + depth]
            places = np.minimum(np.searchsorted(self.moves, keys), len(self.moves) - 1)
            moved = (self.moves[places] == keys) & (classes[at + depth] > 0)
            next_state = np.where(moved, self.targets[places], 0)
            pieces = np.where(moved, self.emits[next_state], -1)
            depth += 1
            if depth == 1:
                pieces = np.where(pieces < 0, codes[at] + len(self.surface), pieces)
            emitting = pieces >= 0
            found.append((at[emitting], at[emitting] + depth, pieces[emitting]))
            at, state = at[moved], next_state[moved]
        return tuple(np.concatenate(part) for part in zip(*found))

    def _paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces along the shortest paths of all ``words``, one after the other, and the word of each piece.

        Every word has one lattice node more than characters; the nodes of all words lie in one row."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths + 1)
        first = np.cumsum(lengths + 1) - lengths - 1
        last = first + lengths
        inner = np.ones(len(codes), bool)
        inner[last] = False
        codes[last] = 0x10FFFF  # a code without a character: no piece crosses the end of a word
        start, end, piece = self._arcs(codes, np.flatnonzero(inner))
        turn = start - first[word[start]]
        order = np.argsort(turn, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        bounds = np.searchsorted(turn[order], np.arange(lengths.max() + 1))
        cost, through, origin = np.full(len(codes), inf), np.full(len(codes), -1), np.full(len(codes), -1)
        cost[first] = 0
        for low, high in zip(bounds[:-1], bounds[1:]):
            a, b, p = start[low:high], end[low:high], piece[low:high]
            if self.merges:
                use = np.flatnonzero((cost[a] < inf) & (cost[b] == inf))
                use = use[self._follow(through[a[use]], p[use])]
                weight = np.zeros(len(use))
            else:
                weight = cost[a] + np.where(p < len(self.weights), self.weights[np.minimum(p, len(self.weights) - 1)], self.unknown_weight)
                use = np.flatnonzero(weight < cost[b])
                weight = weight[use]
            cost[b[use]], through[b[use]], origin[b[use]] = weight, p[use], a[use]
        on_path, at = np.zeros(len(codes), bool), last
        while len(at):
            on_path[at] = True
            at = origin[at]
            at = at[origin[at] >= 0]
        return through[on_path], word[on_path]

    def _ids_of(self, pieces: list[int]) -> bytes:
        """Packed ids of a path with characters that have no piece: their bytes, or one unknown id for a run."""
        ids: list[int] = []
        for piece in pieces:
            if piece < len(self.surface):
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in self._text_of(piece).encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, "<i4").tobytes()

    def compose(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of each distinct word."""
        composed = {}
        for word in words:
            if len(word) >= LONG_WORD:
                composed[word] = self._ids_of([self.ids.get(p, len(self.surface) + ord(p[0])) for p in self.shortest_path(word)])
        short = [word for word in words if len(word) < LONG_WORD]
        for at in range(0, len(short), WORDS_AT_ONCE):
            some = short[at:at + WORDS_AT_ONCE]
            pieces, owner = self._paths(some)
            ends = np.cumsum(np.bincount(owner, minlength=len(some))).tolist()
            spelled = set(owner[pieces >= len(self.surface)].tolist())
            packed, begin = pieces.astype("<i4").tobytes(), 0
            for i, (word, end) in enumerate(zip(some, ends)):
                composed[word] = self._ids_of(pieces[begin:end].tolist()) if i in spelled else packed[4 * begin:4 * end]
                begin = end
        return composed

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the empty text has none."""
        split = [_WORD.findall(self.normalise(text)) for text in texts]
        found = [list(map(self.words.get, words)) for words in split]
        new = self.compose(list({word for words, ids in zip(split, found) for word, packed in zip(words, ids) if packed is None}))
        if len(self.words) + len(new) <= CACHED_WORDS:
            self.words.update(new)
        coded = [np.frombuffer(b"".join([new[word] if packed is None else packed for word, packed in zip(words, ids)]), "<i4")
                 for words, ids in zip(split, found)]
        if self.bytes:
            return coded
        # a run of unknown characters is one id, also across words
        return [ids[(ids != self.unknown) | (np.append(-1, ids[:-1]) != self.unknown)] for ids in coded]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; invalid byte sequences become replacement characters."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _machine(model: bytes) -> Transducer:
    """One machine for all tasks of a Python worker, with the words it remembers."""
    return Transducer(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``, repeated and null ids included.

    ``decoded`` is the text that ``ids`` give back.  A null text counts as empty."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = _machine(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                ids = machine.encode_all([t or "" for t in some["text"]])
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "ids": ids, "decoded": [machine.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(code, "doc_id bigint, ids array<int>, decoded string")


def model_file(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def subwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every whole text of ``documents`` and decode it again."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_file())

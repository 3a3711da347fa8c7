"""Encoding and decoding with a SentencePiece byte-pair model, by vectorised merge rounds.

The distinct words of a slice of documents are encoded together: their symbols lie in one flat array,
and each round merges, in every unfinished word, the pair of best rank, at all its places at once.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from medledger.llm.corpus import map_texts, read_table

BLANK = "▁"  # stands for a blank inside pieces
# Distinct words remembered per process; beyond it the memory starts afresh.
REMEMBERED = 1 << 20
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNKNOWN_SURFACE = " ⁇ "  # what an unknown id decodes to


class PieceModel:
    """The merge table of a model file without character normalisation, and words encoded so far.

    A word starts at the first blank of a run of blanks; no piece reaches from a character into a
    following blank, so words can be encoded apart from each other.
    """

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        if (model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not spec.add_dummy_prefix or any(BLANK in text.lstrip(BLANK) for _, text, _ in normal)
                or any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces)):
            raise ValueError(f"{path}: only byte-pair models over unchanged text with pieces inside words")
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.byte_value = {i: b for b, i in self.bytes.items()}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.surface = [p.piece.replace(BLANK, " ") for p in model.pieces]
        self.surface[self.unknown] = UNKNOWN_SURFACE
        # Characters and pieces share one numbering: a piece's id, then numbers for characters that only occur inside.
        self.size = len(model.pieces)
        number = {text: i for i, text, _ in normal}
        for _, text, _ in normal:
            for letter in text:
                number.setdefault(letter, len(number) + self.size)
        self.letter = {text: i for text, i in number.items() if len(text) == 1}
        span = self.span = max(number.values()) + 2
        order = {score: rank for rank, score in enumerate(sorted({s for _, _, s in normal}, reverse=True))}
        rank_of = {i: order[score] for i, _, score in normal}
        rules = {number[text[:k]] * span + number[text[k:]]: (rank_of[i], i) for i, text, _ in normal
                 for k in range(1, len(text)) if text[:k] in number and text[k:] in number}
        self.pairs = np.array(sorted(rules), np.int64)
        self.rank, self.merged = np.array([rules[p] for p in self.pairs.tolist()], np.int64).T
        # A merge whose result may merge again at a better or equal rank changes what comes next, so such
        # merges go one at a time; all others can go together.
        self.alone = np.zeros(span, bool)
        for pair, (rank, _) in rules.items():
            for part in divmod(pair, span):
                self.alone[part] |= rank <= rank_of.get(part, -1)
        self.id_text = [str(i) for i in range(len(model.pieces))]
        self.ids: dict[str, str] = {}  # per word, its ids joined by commas
        self.decoded: dict[str, str] = {}  # words that decode to something else than themselves

    def look_up(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each symbol at ``at`` with the next one; without a rule the rank is the last."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self.span + symbols[after]
        rule = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        valid = (self.pairs[rule] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(valid, self.rank[rule], len(self.pairs)), self.merged[rule]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all words after the last merge, their words, and where their first letters stand."""
        letters, other, never = self.letter, self.span - 1, len(self.pairs)
        text = "".join(words)
        symbols = np.fromiter((letters.get(c, other) for c in text), np.int64, len(text))
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        place = np.arange(len(symbols))
        rank, result = self.look_up(symbols, owner, place)
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(rank, first)
            over = np.repeat(best == never, sizes)
            if over.any():
                done.append((symbols[over], owner[over], place[over]))
                symbols, owner, place, rank, result = (x[~over] for x in (symbols, owner, place, rank, result))
                going = best < never
                best, sizes = best[going], sizes[going]
                if not len(symbols):
                    break
            spots = np.flatnonzero(rank == np.repeat(best, sizes))
            spots = spots[self.together(spots, owner[spots], result[spots])]
            symbols[spots] = result[spots]
            fresh, stays = np.zeros((2, len(symbols)), bool)
            fresh[spots] = True
            stays[:] = True
            stays[spots + 1] = False
            symbols, owner, place, rank, result, fresh = (
                x[stays] for x in (symbols, owner, place, rank, result, fresh))
            fresh[:-1] |= fresh[1:]  # the symbol before a merged one has a new neighbour
            at = np.flatnonzero(fresh)
            rank[at], result[at] = self.look_up(symbols, owner, at)
        symbols, owner, place = map(np.concatenate, zip(*done))
        order = np.argsort(place, kind="stable")
        return symbols[order], owner[order], place[order]

    def together(self, spots: np.ndarray, owner: np.ndarray, result: np.ndarray) -> np.ndarray:
        """Which of a round's pairs merge now: all but those that overlap one to their left (as in aaa).

        In words where a result could merge on at once, only the leftmost pair does.
        """
        index = np.arange(len(spots))
        word_starts = np.append(True, owner[1:] != owner[:-1])
        run_starts = word_starts | np.append(True, spots[1:] != spots[:-1] + 1)
        take = (index - np.maximum.accumulate(np.where(run_starts, index, 0))) % 2 == 0
        first = np.flatnonzero(word_starts)
        alone = np.repeat(np.logical_or.reduceat(self.alone[result], first), np.diff(np.append(first, len(spots))))
        return take & (word_starts | ~alone)

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, decode them from their ids, and remember both."""
        symbols, owner, places = self.merge([word.replace(" ", BLANK) for word in words])
        symbols, ends = symbols.tolist(), np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        start, letters = 0, None
        for word, end in zip(words, ends):
            own = symbols[start:end]
            if max(own) >= self.size:  # characters without a piece of their own become bytes
                letters = letters or "".join(words)
                own = [i for symbol, place in zip(own, places[start:end].tolist()) for i in
                       ([symbol] if symbol < self.size else
                        [self.bytes.get(b, self.unknown) for b in letters[place].encode()])]
            start = end
            self.ids[word] = ",".join(map(self.id_text.__getitem__, own))
            if (decoded := self.decode(own)) != word:
                self.decoded[word] = decoded

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` with the added first blank still in place."""
        value = self.byte_value
        if value.keys().isdisjoint(ids):
            return "".join(map(self.surface.__getitem__, ids))
        out, run = [], bytearray()
        for i in ids:
            if i in value:
                run.append(value[i])
                continue
            out.append(run.decode("utf-8", "replace"))
            run.clear()
            out.append(self.surface[i])
        return "".join(out) + run.decode("utf-8", "replace")

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """Per text its ids joined by commas, and the text that they decode to."""
        split = [words_of(text) for text in texts]
        if new := {word for words in split for word in words if word not in self.ids}:
            if len(self.ids) + len(new) > REMEMBERED:
                self.ids.clear()
                self.decoded.clear()
                new = {word for words in split for word in words}
            self.learn(sorted(new))
        ids, decoded = self.ids.__getitem__, self.decoded.get
        return [(",".join(map(ids, words)), "".join(map(decoded, words, words))[1:]) for words in split]


def words_of(text: str) -> list[str]:
    """The text behind its added first blank, cut before every blank that follows another character."""
    if not text:
        return []
    parts = text.replace(BLANK, " ").split(" ")
    if "" not in parts:
        return [" " + part for part in parts]
    words, blanks = [], ""
    for part in parts:
        blanks += " "
        if part:
            words.append(blanks + part)
            blanks = ""
    return [*words, blanks] if blanks else words


@cache
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encoded_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  digests: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids (array) and the text decoded from them.

    With ``digests``, ids and text are replaced by ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256.  Empty and null texts give no ids and the empty text.  Repeated rows and null ids are
    encoded like any other row; further columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def make():
        model = load_model(model_path)

        def apply(ids, texts):
            joined, decoded = zip(*model.encode(texts)) if texts else ((), ())
            out = {"doc_id": ids, "n_tokens": [x.count(",") + 1 if x else 0 for x in joined]}
            if digests:
                return out | {"ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in joined],
                              "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded]}
            return out | {"ids": [[int(i) for i in x.split(",")] if x else [] for x in joined],
                          "decoded": list(decoded)}
        return apply

    rest = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return map_texts(docs, f"doc_id {id_type}, n_tokens long, {rest}", make, id_col, text_col, rows=500)


def run_encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_texts(read_table(spark, folder, "documents"), path, digests=True)

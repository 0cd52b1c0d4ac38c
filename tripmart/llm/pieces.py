"""SentencePiece byte-pair encoding and decoding of whole texts, for many words at once.

No piece goes on past a space after other characters, so a text falls apart into words that begin with
their spaces, and each different word of a block is encoded once.  Words fall apart further between characters that
no piece holds side by side, so text without spaces has short parts too.  The parts' symbols lie in flat arrays.
In each round every part merges its best pair wherever it stands, from the left, up to the first merge that makes an
equal or better pair; the arrays close up, and parts without a pair leave.  That is the library's own order of merges.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tripmart.llm.textblocks import Block, binary, blocks, hashes, ragged

MARK = "▁"  # how pieces write a space
NONE = np.iinfo(np.int64).max
KNOWN_WORDS = 1_000_000  # words whose ids a worker keeps before it starts afresh


def _code(char: str) -> int:
    return int.from_bytes(char.encode(), "little")


class Pieces:
    """The tables of a model: a byte-pair model with byte fallback that leaves its input as it is."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        plain = {model.id_to_piece(i): i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(MARK in piece.lstrip(MARK) for piece in plain):
            raise ValueError("a piece goes on past a space; words can't be encoded one by one")
        self.bytes = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
        if not all(map(model.is_byte, self.bytes.tolist())):
            raise ValueError("the model has no piece for each byte")
        # Characters are symbols even where they are no piece; those have ids from ``size`` on.
        chars = dict.fromkeys(c for piece in plain for c in piece)
        symbols = plain | {c: size + k for k, c in enumerate(c for c in chars if c not in plain)}
        chars = sorted((_code(c), symbols[c]) for c in chars)
        chars = sorted([*chars, (32, symbols[MARK])])
        self.char_code, self.char_symbol = (np.array(x, np.int64) for x in zip(*chars))
        self.size, self.base = size, size + len(symbols)
        scores = {i: model.get_score(i) for i in plain.values()}
        rank = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted((symbols[piece[:k]] * self.base + symbols[piece[k:]], rank[scores[i]], i)
                       for piece, i in plain.items() for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols)
        self.pair, self.pair_rank, self.pair_piece = (np.array(x, np.int64) for x in zip(*pairs))
        self.beside = np.unique([symbols[a] * self.base + symbols[b] for piece in plain for a, b in zip(piece, piece[1:])])
        texts = [bytes([self.bytes.tolist().index(i)]) if model.is_byte(i) else b"" if model.is_control(i)
                 else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        self.piece_end = np.cumsum([len(t) for t in texts])
        self.piece_size = np.diff(self.piece_end, prepend=0)
        self.piece_data = np.frombuffer(b"".join(texts), np.uint8)
        self._forget()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        known = (self.pair[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_rank[at], NONE), self.pair_piece[at]

    def _parts(self, word: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Numbers of the parts that the words' characters fall into."""
        key = symbol[:-1] * self.base + symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        joined = (self.beside[at] == key) & (symbol[:-1] >= 0) & (symbol[1:] >= 0) & (word[:-1] == word[1:])
        return np.append(0, np.cumsum(~joined))[:len(symbol)]

    def _in_turn(self, best: np.ndarray, part: np.ndarray, symbol: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Those of the equal pairs ``best`` that their parts merge before any other pair."""
        start = np.diff(best, prepend=-2) != 1
        turn = np.arange(len(best))
        best = best[(turn - np.maximum.accumulate(np.where(start, turn, 0))) % 2 == 0]  # the others lose a symbol
        home = part[best]
        first = np.diff(home, prepend=-1) != 0
        several = ~first | np.append(~first[1:], False)
        if not several.any():
            return best
        look = best[several]
        made, least = piece[look], rank[look]
        left = np.maximum(look - 1, 0)
        before = np.where(np.diff(look, prepend=-3) == 2, np.roll(made, 1), symbol[left])
        after = np.minimum(look + 2, len(symbol) - 1)
        better = (self._pairs(before, made)[0] <= least) & (part[left] == part[look]) & (look > 0)
        better |= (self._pairs(made, symbol[after])[0] <= least) & (part[after] == part[look]) & (look + 2 < len(symbol))
        stops = np.zeros(len(best), np.int64)
        stops[several] = better
        stops = np.cumsum(stops) - stops
        return best[stops == np.repeat(stops[first], np.diff(np.append(np.flatnonzero(first), len(best))))]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, word after word, and how many each has."""
        at = ragged(starts, ends - starts)
        word = np.repeat(np.arange(len(starts)), ends - starts)
        head = (data[at] & 0xC0) != 0x80
        byte, at, word = at, at[head], word[head]
        size = np.diff(np.append(np.flatnonzero(head), len(byte)))
        code = np.zeros(len(at), np.int64)
        for k in range(4):
            code |= np.where(size > k, data[np.minimum(at + k, len(data) - 1)].astype(np.int64) << 8 * k, 0)
        where = np.minimum(np.searchsorted(self.char_code, code), len(self.char_code) - 1)
        symbol = np.where(self.char_code[where] == code, self.char_symbol[where], -1)
        done = []
        part = self._parts(word, symbol)
        owner = word[np.flatnonzero(np.diff(part, prepend=-1))]
        key, piece = self._pairs(symbol[:-1], symbol[1:])
        rank = np.append(key, NONE)
        piece = np.append(piece, 0)
        rank[np.flatnonzero(np.diff(part))] = NONE
        while len(symbol):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            length = np.diff(np.append(first, len(part)))
            least = np.minimum.reduceat(rank, first)
            over = np.repeat(least == NONE, length)
            if over.any():
                done.append((part[over], symbol[over], at[over], size[over]))
                live = ~over
                part, symbol, at, size, rank, piece = (x[live] for x in (part, symbol, at, size, rank, piece))
                if not len(symbol):
                    break
                length, least = length[least != NONE], least[least != NONE]
                first = np.cumsum(length) - length
            best = self._in_turn(np.flatnonzero(rank == np.repeat(least, length)), part, symbol, rank, piece)
            symbol[best] = piece[best]
            size[best] += size[best + 1]
            keep = np.ones(len(symbol), bool)
            keep[best + 1] = False
            part, symbol, at, size, rank, piece = (x[keep] for x in (part, symbol, at, size, rank, piece))
            best -= np.arange(len(best))
            for left in (best, best[best > 0] - 1):
                left = left[left + 1 < len(symbol)]
                rank[left], piece[left] = self._pairs(symbol[left], symbol[left + 1])
                rank[left[part[left] != part[left + 1]]] = NONE
            rank[-1] = NONE
        if not done:
            return np.empty(0, np.int64), np.zeros(len(starts), np.int64)
        part, symbol, at, size = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(part, kind="stable")
        part, symbol, at, size = part[order], symbol[order], at[order], size[order]
        count = np.where((symbol >= 0) & (symbol < self.size), 1, size)  # a character without a piece: its bytes
        ids = np.repeat(symbol, count)
        spelt = np.flatnonzero(np.repeat(count != 1, count) | (ids < 0) | (ids >= self.size))
        ids[spelt] = self.bytes[data[ragged(at, count)[spelt]]]
        return ids, np.bincount(np.repeat(owner[part], count), minlength=len(starts))

    def _ids(self, word: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word (a sorted hash) stands among the known words, after the new ones are encoded."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(word, self.known, assume_unique=True)
        if new.any():
            ids, count = self.encode_words(data, starts[new], ends[new])
            begin = np.cumsum(count) - count + len(self.known_ids)
            known = np.append(self.known, word[new])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.known_begin = np.append(self.known_begin, begin)[order]
            self.known_size = np.append(self.known_size, count)[order]
            self.known_ids = np.append(self.known_ids, ids.astype(np.uint16 if self.size <= 1 << 16 else np.uint32))
        return np.searchsorted(self.known, word), self.known_ids

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_begin, self.known_size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.uint16 if self.size <= 1 << 16 else np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with its begin and end id, and where each text's ids start.

        Every text that isn't empty must have one more space in front.
        """
        space = np.append(block.data[:block.size] == 32, False)
        mark = np.flatnonzero(block.data[:block.size] == 0x81)  # the last byte of a written mark, which counts as a space
        mark = mark[(block.data[mark - 1] == 0x96) & (block.data[mark - 2] == 0xE2) & (mark > 1)]
        start = space[:-1].copy()
        space[mark] = True
        start[1:] &= ~space[:-2]
        first = block.offsets[:-1][np.diff(block.offsets) > 0]
        start[first] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], block.size) if len(starts) else starts
        word, one, which = np.unique(hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        at, ids = self._ids(word, block.data, starts[one], ends[one])
        begin, size = self.known_begin[at][which], self.known_size[at][which]
        total = np.append(0, np.cumsum(size))[np.searchsorted(starts, block.offsets)]
        offsets = total + 2 * np.arange(len(total))
        out = np.empty(offsets[-1], np.uint32)
        inner = np.ones(len(out), bool)
        inner[offsets[:-1]] = inner[offsets[1:] - 1] = False
        out[inner] = ids[ragged(begin, size)]
        out[offsets[:-1]], out[offsets[1:] - 1] = self.begin, self.end
        return out, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts of such ids as bytes, without the space in front, and where each begins."""
        size = self.piece_size[ids]
        data = self.piece_data[ragged(self.piece_end[ids] - size, size)]
        begin = np.append(0, np.cumsum(size))[offsets]
        full = np.diff(begin) > 0
        keep = np.ones(len(data), bool)
        keep[begin[:-1][full]] = data[begin[:-1][full]] != 32
        return data[keep], np.append(0, np.cumsum(keep))[begin]


@lru_cache(maxsize=2)
def _load(path: str) -> Pieces:
    return Pieces(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's ids and the text that they stand for.

    ``model_path`` is a SentencePiece model file that the driver can read; Spark hands it to the executors.
    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit numbers, with begin and end id) and
    ``decoded``.  Each row is encoded by itself, whatever its id; a null text is empty and has two ids.  Other
    columns are left out.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def encode(batches):
        pieces = _load(SparkFiles.get(name))
        for batch, block in blocks(batches, max_bytes=4 << 20):
            ids, offsets = pieces.encode(block)
            text, begin = pieces.decode(ids, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), binary(ids.astype("<u4").view(np.uint8), offsets * 4),
                 binary(text, begin, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
                         StructField("decoded", StringType())])
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    return docs.select("doc_id", text.alias("text")).mapInArrow(encode, schema)

"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Encoding starts from single characters.  All adjacent pairs that together form
a piece wait in an agenda ordered by the score of that piece, equal scores from
left to right; the first pair is joined, its new neighbours enter the agenda,
and so on until no pair is left.  Characters without a piece become bytes.

No piece reaches across the start of a word, so a text is encoded word by word
and every distinct word once.  Short words go through their agendas side by
side in arrays; long ones use a heap.  Each new word is also encoded by the
sentencepiece library, batch by batch, and a difference fails the job.
"""

import hashlib
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from encore.llm.batches import map_texts
from encore.llm.word_ids import WordEncoder
from encore.llm.words import Words, split_words

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
SHORT = 48  # characters up to which words are encoded side by side
_NONE = 2**31 - 1


class PieceVocabulary:
    """Symbols and merges of a model whose type is BPE with byte fallback.

    A symbol is a piece's id, or minus the code point of a character without a piece, less one."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = lib.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(n)]
        self.pieces = {lib.id_to_piece(i): i for i in range(n) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.first_byte = lib.piece_to_id("<0x00>")
        scores = np.array([lib.get_score(i) for i in range(n)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.rank_of = np.append(self.rank, np.int32(_NONE))  # -1, no piece, comes last
        chars = sorted({c for p in self.pieces for c in p})
        self.symbol_of = -1 - np.arange(0x110000, dtype=np.int32)
        self.symbol_of[[ord(c) for c in chars if c in self.pieces]] = [self.pieces[c] for c in chars if c in self.pieces]
        merges = {}
        for piece, i in self.pieces.items():
            for k in range(1, len(piece)):
                left, right = self.symbol(piece[:k]), self.symbol(piece[k:])
                if left is not None and right is not None:
                    merges[self._key(left, right)] = i
        self.merges = merges
        self.keys = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.keys.tolist()], np.int32)

    def symbol(self, text: str) -> int | None:
        return self.pieces.get(text, int(self.symbol_of[ord(text)]) if len(text) == 1 else None)

    @staticmethod
    def _key(left, right):
        return (left << 32) + right if isinstance(left, int) else (left.astype(np.int64) << 32) + right

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def agenda(self, word: str) -> list[int]:
        """Symbols of one word, with a heap of pairs."""
        symbols: list[int | None] = [int(self.symbol_of[ord(c)]) for c in word]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        heap = []

        def push(i: int, j: int) -> None:
            if i >= 0 and j < len(word) and (piece := self.merges.get(self._key(symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (int(self.rank[piece]), i, j, symbols[i], symbols[j], piece))

        for i in range(len(word) - 1):
            push(i, i + 1)
        while heap:
            _, i, j, left, right, piece = heapq.heappop(heap)
            if symbols[i] == left and symbols[j] == right and after[i] == j:
                symbols[i], symbols[j], after[i] = piece, None, after[j]
                if after[j] < len(word):
                    before[after[j]] = i
                push(before[i], i)
                push(i, after[i])
        return [s for s in symbols if s is not None]

    def agendas(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(symbols, word of each) of many short words, one merge per word and round."""
        symbol = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        piece = self.join(symbol[:-1], symbol[1:]) if len(word) else symbol  # what each symbol forms with the next
        piece = np.append(np.where(word[1:] == word[:-1], piece, -1), -1)[:len(word)]
        done = []
        while len(word):
            rank = self.rank_of[piece]
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(word))))
            over = best == _NONE
            done.append((symbol[over], word[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            hit = hit[np.append(True, word[hit][1:] != word[hit][:-1])[:len(hit)]]  # the leftmost of each word
            symbol[hit] = piece[hit]
            piece[hit] = piece[hit + 1]
            over[hit + 1] = True
            hit = (np.cumsum(~over) - 1)[hit]
            symbol, word, piece = symbol[~over], word[~over], piece[~over]
            for left in (hit[hit > 0] - 1, hit):  # only these have a new neighbour
                left = left[:np.searchsorted(left, len(word) - 1)]
                joined = self.join(symbol[left], symbol[left + 1])
                piece[left] = np.where(word[left] == word[left + 1], joined, -1)
        symbol, word = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        short = [i for i, w in enumerate(words) if len(w) <= SHORT]
        symbol, word = self.agendas([words[i] for i in short])
        word = np.array(short, np.int64)[word]
        for i, w in enumerate(words):
            if len(w) > SHORT:
                own = self.agenda(w)
                symbol, word = np.append(symbol, own), np.append(word, np.full(len(own), i))
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]
        size = np.bincount(word, np.where(symbol >= 0, 1, 1 + (symbol < -0x80) + (symbol < -0x800) + (symbol < -0x10000)), len(words)).astype(np.int64)
        ids = np.repeat(symbol, np.where(symbol >= 0, 1, 1 + (symbol < -0x80) + (symbol < -0x800) + (symbol < -0x10000)))
        bare = symbol[symbol < 0]
        ids[ids < 0] = self.first_byte + np.frombuffer((-1 - bare).astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        return self._checked(words, ids, size)

    def _checked(self, words: list[str], ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hold the ids against the library's, which sees each word after a line feed so that it adds no space to it."""
        theirs = [own[2:] for own in self.library.encode(["\n" + w for w in words], num_threads=1)]
        their_size = np.fromiter(map(len, theirs), np.int64, len(theirs))
        flat = np.fromiter((i for own in theirs for i in own), np.int64, int(their_size.sum()))
        if not (np.array_equal(their_size, size) and np.array_equal(flat, ids)):
            word = next(w for w, own, end, n in zip(words, theirs, np.cumsum(size).tolist(), size.tolist()) if own != ids[end - n:end].tolist())
            raise ValueError(f"the word {word!r} is encoded otherwise than by the sentencepiece library")
        return ids, size

    def encoder(self) -> WordEncoder:
        """From texts to ids, without begin and end.  A text has to start with a space more than it has."""
        return WordEncoder(cut_words, lambda words: self.encode_words([w.replace(" ", SPACE) for w in words]))


def cut_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Cut texts before the spaces of each word and around line feeds.  No byte is left out."""
    breaks = np.zeros(len(data), bool)
    space, feed = data == 32, data == 10
    # 0x81 may end a character that stands for a space; two of these can be one piece.
    breaks[1:] = (space[1:] & ~space[:-1] & (data[:-1] != 0x81)) | (feed[1:] != feed[:-1])
    return split_words(data, bounds, breaks=breaks, spaces=np.zeros(256, bool))


def with_space(texts: pa.Array) -> pa.Array:
    """Texts with a space before them, as the library adds one; null and empty texts become empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> tuple[PieceVocabulary, WordEncoder]:
    vocabulary = PieceVocabulary(model)
    return vocabulary, vocabulary.encoder()


def encode_texts(docs: DataFrame, model_file: str, keep_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded) for every row of ``docs``.

    Ids include begin and end; a null or empty text has only these and decodes
    to an empty text.  The digests are of the ids as little-endian unsigned
    32-bit integers and of the decoded text in UTF-8.  ``keep_ids=False``
    leaves the ids and the decoded text out.
    """
    with open(model_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        vocabulary, encoder = _vocabulary(sent.value)
        library = vocabulary.library

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            flat, size = encoder(with_space(batch.column("text")))
            ends = np.cumsum(size)
            ids = [np.concatenate([[library.bos_id()], flat[e - n:e], [library.eos_id()]]).astype("<u4") for e, n in zip(ends, size)]
            decoded = [library.decode(own.tolist()) for own in ids]
            columns = {"n_tokens": pa.array(size + 2),
                       "ids_sha256": pa.array([hashlib.sha256(own.tobytes()).hexdigest() for own in ids]),
                       "decoded_sha256": pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded])}
            if keep_ids:
                columns |= {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded)}
            return pa.RecordBatch.from_pydict(columns)
        return encode

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, make, schema + ", ids array<int>, decoded string" * keep_ids)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file, keep_ids=False)

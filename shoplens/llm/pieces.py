"""SentencePiece encoding and decoding by a Viterbi pass over shared prefixes.

Texts fall into marked words: a run of space marks and what follows it.  The
distinct words of a batch are sorted, so each one continues the longest prefix
it shares with the one before, like a depth-first walk over their trie, and the
forward state of that prefix is kept.

The vocabulary holds merge ranks, not probabilities, so the best path is not the
one with the largest sum.  Two pieces may follow each other only if merging
their joined text yields just these two; under that rule one path is left for
every prefix, and it is what merging the whole word would give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.llm.staging import short_batches, tidy

MARK = "\u2581"
#: Stands for a mark that is part of the text itself; it is coded in bytes.
LITERAL = "\n\u2581"
WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Words whose encodings a task remembers, and the characters that it splits into words at a time.
REMEMBERED, CHARS_AT_ONCE = 300_000, 1_000_000


class PieceCodec:
    """Vocabulary of a SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes_at, self.ids, self.rank = {}, {}, {}
        self.decoded: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes_at[value] = i
                self.decoded.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.decoded.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, model.get_score(i)
                self.decoded.append(piece.replace(MARK, " ").encode())
        self.names = {i: piece for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.follows: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours again and again."""
        parts, rank = list(text), self.rank
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                score = rank.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, pair: int) -> bool:
        """Whether merging leaves two pieces apart; ``pair`` holds the ids of both."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        before, piece = self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]
        ok = self.follows[pair] = self.merged(before + piece) == [before, piece]
        return ok

    def encode_words(self, words: set[str]) -> None:
        """Encode distinct words in sorted order into ``known``."""
        find, allowed, longest = self.ids.get, self.follows.get, self.longest
        # Id (-1: in bytes) and length of the piece that ends the best path over the first i characters.
        last, lengths, previous = [-1], [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], lengths[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Only one piece can end here, so the order of trying does not matter.
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = find(word[start:end])
                    if piece is None:
                        continue
                    before = last[start]
                    if before < 0:
                        break
                    pair = before << 32 | piece
                    ok = allowed(pair)
                    if ok or ok is None and self._may_follow(pair):
                        break
                else:
                    piece, start = -1, end - 1
                last.append(piece)
                lengths.append(end - start)
            out, end = [], len(word)
            while end:
                if last[end] >= 0:
                    out.append(last[end])
                else:
                    out.extend(self.bytes_at[b] for b in reversed(word[end - 1].encode("utf-8", "surrogatepass")))
                end -= lengths[end]
            out.reverse()
            self.known[word] = array("i", out).tobytes()
            previous = word

    def words(self, text: str) -> list[str]:
        """Marked words of a text; none for an empty one."""
        if not text:
            return []
        if MARK in text:
            # A mark in the text is a word of its own, coded in bytes, so that it does not come back as a space.
            parts = text.split(MARK)
            out = self.words(parts[0]) or [MARK]
            for part in parts[1:]:
                out.append(LITERAL)
                out.extend(WORD.findall(part.replace(" ", MARK)))
            return out
        return WORD.findall(MARK + text.replace(" ", MARK))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text, some texts at a time so that few words are in memory."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHARS_AT_ONCE or end == len(texts):
                out += self._encode(texts[start:end])
                start, size = end, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.words(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.encode_words(set(chain.from_iterable(split)) - self.known.keys() - {LITERAL})
        self.known[LITERAL] = array("i", [self.bytes_at[b] for b in MARK.encode()]).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """Text of piece ids; undoes ``encode`` exactly."""
        return b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Append ``piece_ids`` and ``exact`` to every document.

    ``exact`` says whether the ids decode to the very text.  Null and empty
    texts get an empty list.
    """
    path = model_path or default_model()
    short_batches(documents)

    @F.arrow_udf("piece_ids array<int>, exact boolean")
    @tidy
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(path)
        for texts in batches:
            found, exact = [], []
            for start in range(0, len(texts), 100):
                part = texts[start:start + 100].to_pylist()
                ids = codec.encode(part)
                found += ids
                exact += [codec.decode(i.tolist()) == (t or "") for i, t in zip(ids, part)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["piece_ids", "exact"])

    coded = documents.drop("piece_ids", "exact").withColumn("_coded", encode("text"))
    return coded.withColumns({"piece_ids": F.col("_coded.piece_ids"), "exact": F.col("_coded.exact")}).drop("_coded")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Append ``decoded``, the text of ``piece_ids``; a null list gives an empty text."""
    path = model_path or default_model()

    @F.arrow_udf(StringType())
    @tidy
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(path)
        for lists in batches:
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array([codec.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return encoded.withColumn("decoded", decode("piece_ids"))

"""SentencePiece encoding and decoding of whole tables, exactly as the library does it.

Text is encoded with byte-pair merging as SentencePiece defines it: of all neighbouring
pieces whose concatenation is a piece, the one with the best score merges first. Instead
of replaying the merges, the encoder keeps a table over the prefixes of a word. Every
prefix has exactly one encoding, so it is enough to store its last piece. An automaton
yields all pieces that end at a position; the last piece is the one that can stand beside
the last piece of the prefix before it, which holds if that pair alone encodes to itself.
The ids are then read off the table backwards. Work grows with the length of the word,
whatever it looks like.

No piece reaches over the start of a word, so words are encoded one by one, and each
worker remembers the encodings of words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import portions

SPACE = "▁"
#: Words a worker remembers twice over: those met lately, and those met before them.
REMEMBERED_WORDS = 60_000
REMEMBERED_LENGTH = 64
#: Pairs of pieces a worker remembers as standing beside each other or not.
REMEMBERED_PAIRS = 500_000


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model with byte fallback and no text normalization."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.text = [library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.text[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.byte_range = frozenset(self.byte_ids.values())
        self.ids = {
            self.text[i]: i
            for i in ids
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        }
        self.score = {p: library.get_score(i) for p, i in self.ids.items()}
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model needs byte fallback and pieces that do not reach over the start of a word")
        probe = " Ａ  b "
        if library.decode(library.encode(probe)) != probe or library.encode("a", out_type=str)[0][0] != SPACE:
            raise ValueError("the model must keep text as it is and add a space before it")
        # Pieces that merging never produces, not even from their own characters, are no candidates.
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or self._plain(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece), {}))
        self.automaton.make_automaton()
        single = {c for p in self.ids for c in p}
        if not single <= self.ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.known = single
        # Characters outside the vocabulary stand alone; line ends are the usual ones.
        breaks = "".join(c for c in "\n\t\r" if c not in single)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{re.escape(breaks)}]+|{SPACE}+|[{re.escape(breaks)}]" if breaks else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.number = [str(i) for i in ids]
        self.tested: list[dict[str, bool]] = []
        self.memory: dict[str, tuple[str, int, str]] = {}
        self.older: dict[str, tuple[str, int, str]] = {}

    def _plain(self, word: str) -> list[str]:
        """Merge the best pair (the leftmost of equals) until none is left; for short strings."""
        pieces, none = list(word), float("-inf")
        scores = [self.score.get(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            del scores[at]
            # Only the pairs on either side of the merged piece have changed.
            for i in (at - 1, at):
                if 0 <= i < len(scores):
                    scores[i] = self.score.get(pieces[i] + pieces[i + 1], none)
        return pieces

    def _beside(self, left: str, right: str, known: dict[str, bool]) -> bool:
        """Whether the pair encodes to itself; kept in ``known``, the answers for ``right``."""
        if len(self.tested) >= REMEMBERED_PAIRS:
            for answers in self.tested:
                answers.clear()
            self.tested.clear()
        self.tested.append(known)
        fits = known[left] = self._plain(left + right) == [left, right]
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word. Characters without a piece become their UTF-8 bytes."""
        # The entry past the end stays empty: it is what index -1, before the first character, reads.
        last: list[str | None] = [None] * (len(word) + 1)
        for end, (piece, size, known) in self.automaton.iter(word):
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    last[end] = piece
                else:
                    fits = known.get(before)
                    if fits or (fits is None and self._beside(before, piece, known)):
                        last[end] = piece
        ids: list[int] = []
        end = len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece is None:
                ids.extend(self.byte_ids[b] for b in reversed(word[end].encode("utf-8", "replace")))
                end -= 1
            else:
                ids.append(self.ids[piece])
                end -= len(piece)
        return ids[::-1]

    def decode_ids(self, ids: list[int]) -> str:
        """Text of ids of whole words, spaces included."""
        if self.byte_range.isdisjoint(ids):
            return "".join([self.text[i] for i in ids]).replace(SPACE, " ")
        out = bytearray()
        for i in ids:
            piece = self.text[i]
            out += self.text[i].encode() if piece in self.ids else bytes([int(piece[3:5], 16)])
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def _word(self, word: str) -> tuple[str, int, str]:
        entry = self.older.get(word)
        if entry is None:
            ids = self.encode_word(word)
            entry = (",".join([self.number[i] for i in ids]), len(ids), self.decode_ids(ids))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.memory) >= REMEMBERED_WORDS:
                self.older = dict(self.memory)
                self.memory.clear()
            self.memory[word] = entry
        return entry

    def encode(self, text: str | None) -> tuple[str, int, str]:
        """(ids joined by commas, their number, the text they decode to) of a whole text."""
        if not text:
            return "", 0, ""
        seen, make = self.memory.get, self._word
        entries = [seen(w) or make(w) for w in self.words.findall(SPACE + text.replace(" ", SPACE))]
        return ",".join([e[0] for e in entries]), sum([e[1] for e in entries]), "".join([e[2] for e in entries])[1:]


def encoded(documents: DataFrame, model_file: str, text: str = "text") -> Column:
    """A struct column for ``documents``: ids (joined by commas), n_tokens and decoded.

    ``model_file`` is read once where the job is started and sent to the tasks. Text gets
    no begin or end ids. ``decoded`` is the text made from the ids again; it equals the
    input but for the word marker U+2581, which decodes to a space. NULL and empty texts
    have no ids and decode to an empty text.
    """
    with open(model_file, "rb") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids string, n_tokens long, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The tables go with the task: workers live on, and other steps need their memory.
        model = PieceModel(sent.value)
        for texts in portions(batches):
            ids, sizes, decoded = zip(*map(model.encode, texts))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.string()), pa.array(sizes, pa.int64()), pa.array(decoded, pa.string())], ["ids", "n_tokens", "decoded"]
            )

    return encode(F.col(text))


def with_token_ids(documents: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The documents with a further column of token ids as an array, ready for packing.

    The text is replaced by what the ids decode to, so both say the same. NULL texts stay NULL
    and have an empty array.
    """
    found = documents.withColumn(ids, encoded(documents, model_file, text))
    numbers = F.when(F.col(ids)["n_tokens"] == 0, F.array().cast("array<int>")).otherwise(F.split(F.col(ids)["ids"], ",").cast("array<int>"))
    return found.withColumns({text: F.when(F.col(text).isNotNull(), F.col(ids)["decoded"]), ids: numbers})

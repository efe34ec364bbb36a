"""Token ids of texts with a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Id that ends each document, as it stands in the ids.
END_ID = 2
END = END_ID.to_bytes(4, "little")
#: What makes white space uneven: other kinds than blanks and line breaks, or two in a row.
UNEVEN = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["  ", " \n", "\n ", "\n\n"]
#: Bytes that a worker's memory of words may take, about; beyond that it starts afresh.
REMEMBERED_BYTES = 64 << 20
#: What an entry of the memory takes besides its characters and ids.
ENTRY_BYTES = 180

MARKS = ".,;:!?#%&*$|)"
#: How byte-level tokenizers write bytes: visible Latin-1 characters stand for themselves, the others for characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512)))
#: Latin letters with and without accents. Unicode's normal form C keeps each as it is, whatever stands beside it.
LATIN = [c for c in map(chr, range(0x250)) if c.isalpha()]


def byte_characters(letters: str) -> str:
    """Letters as byte-level tokenizers write their UTF-8 bytes."""
    return letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class WordIds(dict):
    """Ids of words, as little-endian 32-bit integers; `blank` says whether one stands before each word."""

    def __init__(self, encode, blank: bool):
        self.encode, self.blank = encode, blank
        self.size, self.marks = 0, {}

    def __missing__(self, word: str) -> bytes:
        if self.size >= REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        # A text is always split between a letter and marks. The last letter has to stay
        # one in lower case: that of a dotted capital I ends in a mark of its own.
        if word[-1:] in MARKS and (core := word.rstrip(MARKS)).lower()[-1:].isalpha():
            ids = self[core] + self.marked(word[len(core):])
        else:
            ids = self.encode(word, self.blank)
        self[word] = ids
        self.size += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def marked(self, marks: str) -> bytes:
        """Ids of marks after a word. Only short ones are remembered, of which there are few."""
        if marks in self.marks:
            return self.marks[marks]
        ids = self.encode(marks, False)
        if len(marks) <= 2:
            self.marks[marks] = ids
        return ids


class TextEncoder:
    """Encode whole texts, remembering words.

    Both kinds of tokenizer file here split a text before a blank, and around a line
    break, that stands between two other characters, so a text's ids are those of
    its words and line breaks in a row. Texts with several blanks in a
    row, blanks beside other white space, or special-token strings go to the
    library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.whole_only = UNEVEN + [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.normal = self.tokenizer.normalizer
        self.byte_level = self.whole("é") == self.piece(byte_characters("é"))
        # How pieces show Latin letters. Those that don't stay letters in lower case are left out.
        shown = {c: self.normalized(c) for c in LATIN if c.isascii() or self.byte_level}
        self.shown = {ord(c): byte_characters(s) for c, s in shown.items() if s.isalpha()}
        self.latin = frozenset(map(chr, self.shown))
        # How a piece shows the blank before its word, if it keeps it.
        self.blank = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.later = WordIds(self.word, True)
        self.first = WordIds(self.word, False) if self.blank else self.later
        self.line_break = self.whole("\n")

    def word(self, text: str, blank: bool) -> bytes:
        """Ids of one word, with or without a blank before it. Words of letters are a
        single piece to the merge table, which then is asked directly."""
        before = self.blank if blank else ""
        if text and self.latin.issuperset(text):
            return self.piece(before + text.translate(self.shown))
        letters = self.normalized(text)
        if self.byte_level and letters.isalpha():
            return self.piece(before + byte_characters(letters))
        return self.whole(" " + text if blank else text)

    def normalized(self, text: str) -> str:
        return text if self.normal is None else self.normal.normalize_str(text)

    def piece(self, characters: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(characters)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        """Ids of a text (null: empty) with END_ID after them, four bytes each."""
        text = text or ""
        if text != text.strip() or any(s in text for s in self.whole_only):
            return self.whole(text) + END
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.line_break.join(lines) + END


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return TextEncoder(path)

"""Small text helpers that run inside tasks: words, word hashes and token ids."""

from __future__ import annotations

import os
import re
import string
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters, which no spaces divide into words
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SPLIT_OFF = string.punctuation.replace("'", "")  # an apostrophe can belong to a contraction
CACHE_ENTRIES = 400_000  # forgotten and started anew beyond this, to bound a worker's memory


class WordHashes(dict):
    """64-bit hash of each word, remembered between rows; a word in Latin-1 bytes has the hash of its text."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        text = word.decode("latin-1") if isinstance(word, bytes) else word
        value = self[word] = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str] | list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class PartHashes(WordHashes):
    """64-bit hashes of the parts of a text that ASCII white space separates once every byte is replaced by ``table``."""

    def __init__(self, table: bytes):
        super().__init__()
        self.table = table

    def __missing__(self, part: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[part] = xxhash.xxh3_64_intdigest(part)
        return value

    def in_text(self, text: str | None) -> np.ndarray:
        return self.of((text or "").encode("utf-8", "surrogatepass").translate(self.table).split())


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores; single characters in scripts without spaces."""
    if not text:
        return []
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD_OR_CHARACTER.findall(text.lower())
    return WORD.findall(text.lower())


_LATIN_WORDS = bytes(ord(c.lower()) if WORD.match(c) else 32 for c in map(chr, range(256)))


def words_to_hash(text: str | None) -> list[str] | list[bytes]:
    """:func:`words`, but in bytes where the text is Latin-1, which takes a fraction of the time."""
    try:
        return (text or "").encode("latin-1").translate(_LATIN_WORDS).split()
    except UnicodeEncodeError:
        return words(text)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive unit hashes (one hash for a shorter sequence)."""
    n = max(1, len(units) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(length, len(units))):
        total = mix(total + units[k:k + n] + np.uint64(k + 1))
    return total


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    turn for the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenIds(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of texts.

    Made for vocabularies that lower-case the text, drop white space and never
    merge letters with other characters (``word_bpe_49k.json``).  There a text's ids are those
    of its space-separated parts one after another, so every distinct part is
    encoded once and remembered.  Strings of special tokens in a text are
    ordinary text, or with ``special`` those tokens.
    """

    def __init__(self, path: str, special: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = {t.content: np.array([i], "<u4").tobytes()
                        for i, t in self.tokenizer.get_added_tokens_decoder().items()} if special else {}
        self.between = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.model = self.tokenizer.model
        self.characters = _byte_characters()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        core = part.rstrip(SPLIT_OFF)
        if part != core and core and core[-1].isalpha() and core[-1] <= "ÿ":
            ids = self[core] + self[part[len(core):]]
        elif part.isalpha() and max(part) <= "ÿ":
            lower = part.lower()
            if lower != part:
                ids = self[lower]
            else:
                shown = lower.encode().decode("latin-1").translate(self.characters)
                ids = np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        self[part] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self.plain(part) for part in self.between.split(text))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        if not text.isascii() and not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def token_ids(path: str, special: bool = False) -> TokenIds:
    """The tokenizer of a file, loaded once per worker."""
    return TokenIds(path, special)


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rows_in_blocks(batches, size: int = 1 << 24):
    """Split Arrow batches so that each holds about ``size`` bytes, or one longer row."""
    for batch in batches:
        start, per_row = 0, max(1, batch.nbytes // max(1, batch.num_rows))
        step = max(1, size // per_row)
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step


def batch_of(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """An Arrow batch from columns given by name."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
         for f in schema], schema=schema)

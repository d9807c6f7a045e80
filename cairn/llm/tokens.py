"""Token ids of whole texts, with a memory of the words met before.

Vocabularies that end words with a suffix, fold case and drop white space give
a word the same ids wherever it stands. For those the encoder asks the
tokenizer once per new word and joins what it knows; others encode each text
whole. Either way the ids equal those of the whole text.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words kept per Python worker, about 160 MB; then the memory starts afresh.
KNOWN_WORDS = 800_000
_MARKS = frozenset(b".,;:!?")


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Letters(dict):
    """The character that stands for each byte of a letter in a byte-level vocabulary."""

    spell = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.spell.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class Encoder:
    def __init__(self, path: str, limit: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.model = self.tokenizer.model
        self.letters = _Letters()
        self.sizes: np.ndarray | None = None
        folds = "Lowercase" in str(self.tokenizer.normalizer) and "ByteLevel" in str(self.tokenizer.pre_tokenizer)
        self.by_word = folds and bool(getattr(self.model, "end_of_word_suffix", None))

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _ask(self, words: list[bytes]) -> None:
        """Latin letters alone need no normalising or splitting, which take most of the time."""
        rest = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(low := text.lower()) < "\u0250":
                ids = [t.id for t in self.model.tokenize(low if low.isascii() else low.translate(self.letters))]
                self.known[word] = array("I", ids).tobytes()
            else:
                rest.append((word, text))
        found = self.tokenizer.encode_batch([text for _, text in rest], add_special_tokens=False)
        self.known.update((word, array("I", e.ids).tobytes()) for (word, _), e in zip(rest, found))

    def _learn(self, words: set[bytes]) -> None:
        """A letter or digit followed by one final mark is always a border between two tokens."""
        if len(self.known) + len(words) > self.limit:
            self.known.clear()
        marked = [w for w in words if len(w) > 1 and w[-1] in _MARKS and w[-2:-1].isalnum()]
        parts = {w[:-1] for w in marked} | {w[-1:] for w in marked} | words.difference(marked)
        self._ask([w for w in parts if w not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in marked)

    def encode(self, data: bytes | None) -> np.ndarray:
        """Ids of the whole UTF-8 text as unsigned 32-bit integers; none for null."""
        if not data:
            return np.empty(0, "<u4")
        if not self.by_word:
            text = data.decode("utf-8", "replace")
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words = (data if b"<|" in data else data.lower()).split()
        ids = list(map(self.known.get, words))
        if None in ids:
            self._learn({w for w, x in zip(words, ids) if x is None} if len(self.known) < self.limit else set(words))
            ids = list(map(self.known.get, words))
            if None in ids:  # the memory was cleared meanwhile
                self._learn({w for w, x in zip(words, ids) if x is None})
                ids = [self.known[w] for w in words]
        return np.frombuffer(b"".join(ids), "<u4")

    def spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the whole text, and each token's first character and the one after its last.

        A token of a byte-level vocabulary has as many bytes as its name has
        characters. Where folding changed a text's length these do not add up,
        and the tokenizer's own offsets are taken.
        """
        if self.by_word:
            if self.sizes is None:
                suffix = self.model.end_of_word_suffix
                names = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
                self.sizes = np.array([len(name.removesuffix(suffix)) for name, _ in names])
            ids, raw = self.encode(data), np.frombuffer(data, np.uint8)
            letters = np.flatnonzero((raw != 32) & ((raw < 9) | (raw > 13)))
            sizes = self.sizes[ids]
            ends = np.cumsum(sizes)
            if not len(ids) or ends[-1] == len(letters):
                before = np.cumsum((raw & 0xC0) != 0x80)
                return ids, before[letters[ends - sizes]] - 1, before[letters[ends - 1]]
        found = self.tokenizer.encode(data.decode("utf-8", "replace"), add_special_tokens=False)
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        return np.asarray(found.ids, "<u4"), offsets[:, 0], offsets[:, 1]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once and kept."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]

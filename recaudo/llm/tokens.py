"""Token ids of whole texts, as the public tokenizer libraries give them."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The file in the tokenizer folder that the queries encode with.
BYTE_BPE = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text before merging; each part is encoded alone.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Begins a word that has no space before it; all others have one, which is left out.
START = "\0"

#: Latin, Greek and Cyrillic text and common punctuation, where every Unicode
#: version agrees on what is a letter. Other texts go to the library whole.
SETTLED = regex.compile(r"[\x01-ԯ‐-‧€]*+")

#: Distinct words remembered by one Python worker, some 150 MB at most.
REMEMBERED = 300_000


def tokenizer_file(name: str = BYTE_BPE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the rest for letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: 0x100 + i for i, byte in enumerate(rest)}


BYTE_LETTERS = _byte_letters()
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])


def _letters(part: str) -> str:
    """A part of a text in the letters of a byte-level vocabulary."""
    if part.isascii() and part[1:].isalpha():
        return part.replace(" ", SPACE_LETTER)
    return part.encode().decode("latin-1").translate(BYTE_LETTERS)


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordPool:
    """Remembers the ids of words: word ``w`` has ``sizes[w]`` ids in ``pool`` from ``starts[w]`` on."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.pool = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """The remembered number of each word; new ones are encoded first."""
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            flat, sizes = self.encode(_last(self.numbers, known))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.pool = np.concatenate([self.pool, flat])
            self.sizes = np.concatenate([self.sizes, sizes])
        return found

    def ids(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words in a row, and where each word's begin and the last ends."""
        sizes = self.sizes[found]
        after = np.append(0, np.cumsum(sizes))
        places = np.repeat(self.starts[found] - after[:-1], sizes) + np.arange(after[-1])
        return self.pool[places], after


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without added special tokens.

    Where the file describes plain byte-level BPE, a text's ids are those of its
    words in a row, each with the space before it, so a distinct word is encoded by
    the library once and then looked up. Texts holding a special token's string, or
    characters outside ``SETTLED``, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(self.library.to_str())
        cutter = parts["pre_tokenizer"] or {}
        self.by_word = (parts["normalizer"] is None and cutter.get("type") == "ByteLevel"
                        and cutter["use_regex"] and not cutter["add_prefix_space"]
                        and not parts["model"].get("ignore_merges"))
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.words = WordPool(self._encode_new)

    def _whole(self, text: str) -> bool:
        return (not self.by_word or any(s in text for s in self.special)
                or not (text.isascii() and "\0" not in text or SETTLED.fullmatch(text)))

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words not seen before, in a row, and how many each has.

        Parts that several of them share are merged once, but only words are remembered."""
        merge = self.library.model.tokenize
        part_ids: dict[str, tuple[int, ...]] = {}
        flat: list[int] = []
        ends = [0]
        for word in words:
            # Most are letters and perhaps a sign after a space, which need no pattern.
            stem = word.rstrip(",.")
            if stem.isalpha():
                parts = (" " + stem, word[len(stem):]) if len(stem) < len(word) else (" " + stem,)
            else:
                parts = PARTS.findall(word[1:] if word[:1] == START else " " + word)
            for part in parts:
                ids = part_ids.get(part)
                if ids is None:
                    part_ids[part] = ids = tuple([token.id for token in merge(_letters(part))])
                flat += ids
            ends.append(len(flat))
        return np.array(flat, np.uint32), np.diff(ends)

    def _encode_split(self, words: pa.ListArray) -> list[np.ndarray]:
        """The ids of texts that are split into words; repeated words are looked up once."""
        coded = words.flatten().dictionary_encode()
        found = self.words.number(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        flat, after = self.words.ids(found)
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        return [flat[a:b] for a, b in zip(after[ends[:-1]], after[ends[1:]], strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.words.numbers) > REMEMBERED:
            self.words.forget()
        groups: dict[str, list[int]] = {"whole": [], "parts": [], "words": []}
        for i, text in enumerate(texts):
            # A single space always goes with what follows it, so a text without two
            # spaces in a row can be cut at each space.
            groups["whole" if self._whole(text) else "parts" if "  " in text else "words"].append(i)
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for kind, places in groups.items():
            chosen = [texts[i] for i in places]
            if not chosen:
                continue
            if kind == "whole":
                encoded = [np.array(e.ids, np.uint32) for e in
                           self.library.encode_batch_fast(chosen, add_special_tokens=False)]
            elif kind == "parts":
                encoded = self._encode_split(pa.array([
                    [part[1:] if part[0] == " " else START + part for part in PARTS.findall(text)]
                    for text in chosen], pa.list_(pa.string())))
            else:
                encoded = self._encode_split(pc.split_pattern(pa.array([START + text for text in chosen]), " "))
            for i, ids in zip(places, encoded, strict=True):
                out[i] = ids
        return out

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [len(ids) for ids in self.encode(texts)]


def _last(numbers: dict[str, int], known: int) -> list[str]:
    """The words numbered from ``known`` on, in order."""
    tail = reversed(numbers)
    return [next(tail) for _ in range(len(numbers) - known)][::-1]


class PieceEncoder:
    """Encodes texts with a ``sentencepiece`` model, without begin and end tokens."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.library.encode(texts, num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.library.encode(texts, num_threads=1)]


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder | PieceEncoder:
    """The encoder for a vocabulary file, loaded once in each Python process."""
    return PieceEncoder(path) if path.endswith(".model") else TextEncoder(path)

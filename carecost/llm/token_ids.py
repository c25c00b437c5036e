"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer never joins two words, so a text's ids are those of its words
in a row, and a task encodes each word that it meets once. New words are taken
apart into the pieces that the tokenizer's own rules give, because many words
share the same few pieces. Words outside those plain rules go through the whole
tokenizer, and so do whole texts if the tokenizer has other rules.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Distinct words whose ids a task remembers.
REMEMBERED = 1_000_000

#: The rules of tokenizers whose words can be taken apart here: lower case, and
#: runs of letters, single digits and runs of other characters as pieces.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
#: Words of printable ASCII and Western European letters, whose case and composition are never in doubt.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if it is visible, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """The ids of words (UTF-8) as little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.letters, self.pieces = _byte_letters(), {}
        named = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile("|".join(named) or "(?!)")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.pieces.clear()
        text = word.decode()
        if PLAIN.fullmatch(text) and not self.named.search(text):
            ids = b"".join([self.pieces.get(p) or self._piece(p) for p in PIECES.findall(text.lower())])
        else:
            ids = whole_text(self.tokenizer, text)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = self.pieces[piece] = b"".join([token.id.to_bytes(4, "little") for token in self.tokenize(letters)])
        return ids


def whole_text(tokenizer, text: str) -> bytes:
    """The ids of a text by the tokenizer alone."""
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _rules(part) -> dict | None:
    return part and json.loads(part.__getstate__())


@lru_cache(maxsize=1)
def _text_encoder(tokenizer_path: str):
    """A function from a text to its ids, remembering the words that it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    if (_rules(tokenizer.normalizer), _rules(tokenizer.pre_tokenizer)) != (NORMALIZER, PRE_TOKENIZER):
        return lambda text: whole_text(tokenizer, text)
    ids = WordIds(tokenizer).__getitem__
    return lambda text: b"".join(map(ids, text.encode().split()))


def token_bytes(texts: list[str | None], tokenizer_path: str, end_id: int) -> Iterator[bytes]:
    """Per text, its token ids and the end id as little-endian 32-bit numbers; a null text has the end id alone."""
    encode, end = _text_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
    for text in texts:
        yield encode(text or "") + end

"""Token ids of texts by a byte-level BPE tokenizer, as little-endian 32-bit numbers.

The tokenizer never joins a word with what stands before the space in front of
it, so a text may be cut there and each word encoded on its own.  Words repeat
a lot; each is encoded once per process and then looked up.  Texts that quote an
added token, such as an end mark, are encoded whole: it has an id of its own.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

#: Words remembered per process; beyond that the memory starts anew.
MEMORY = 400_000
#: Longer words are encoded each time, so the memory is bounded in bytes too.
LONGEST = 64

#: How byte-level tokenizers of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space that no word follows: such texts are encoded whole.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _added_tokens(path: str) -> re.Pattern | None:
    """Finds the added tokens of the tokenizer file at ``path`` in a text; None if it has none."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens") or []
    return re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None


def _whole_encoder(path: str, plain: bool = False):
    """``text -> ids`` for the tokenizer file at ``path``; added tokens have their own ids unless ``plain``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def plain_encoder(path: str):
    """``text -> ids`` for the tokenizer file at ``path``; added tokens are ordinary text.

    If merges are ranked as their results are numbered, the vocabulary alone
    says which merge comes first, and a faster library can apply it.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, merges = model["vocab"], model["merges"]
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in merges]
    if all(a < b for a, b in zip([255, *merged], merged)):
        import tiktoken

        of, results = byte_of(), set(merged)
        ranks = {bytes(of[c] for c in token): k for token, k in vocabulary.items() if k < 256 or k in results}
        return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return _whole_encoder(path, plain=True)


class TokenIds(dict):
    """Called with a text, gives its ids; holds the ids of each known word with a space before it."""

    def __init__(self, path: str):
        super().__init__()
        self._encode = plain_encoder(path)
        self._added = _added_tokens(path)
        self._encode_whole = _whole_encoder(path) if self._added else None

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(" " + word)).tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if self._added and self._added.search(text):
            return array("I", self._encode_whole(text)).tobytes()
        if _LOOSE_SPACE.search(text):
            return array("I", self._encode(text)).tobytes()
        if len(self) > MEMORY:
            self.clear()
        first, *words = text.split(" ")
        return array("I", self._encode(first)).tobytes() + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for ``path``, one per process."""
    return TokenIds(path)

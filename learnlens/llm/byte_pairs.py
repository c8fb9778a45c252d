"""Byte-level byte-pair ids of whole texts, encoded at once or looked up chunk by chunk."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

# A single blank between two characters that are no white space always starts a new token, so the text
# on either side can be encoded on its own, each later part with its blank in front.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_TOUCHING = re.compile(r"\s\s")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(text: str) -> list[str]:
    """Parts of a text between single blanks; joined by blanks they give the text back."""
    return _CUT.split(text) if _TOUCHING.search(text) else text.split(" ")


class ChunkIds:
    """Encodes texts by their chunks and remembers the ids of up to ``most`` chunks.

    If ``most`` is 0, texts are encoded whole, which is cheaper where ``encode`` takes less time than the lookups.
    ``encode`` turns strings into their ids, packed as little-endian unsigned
    32-bit integers and so ready to be joined.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 300_000):
        self.encode, self.most, self.known = encode, most, {}

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; none for null."""
        if not self.most:
            return self.encode([t or "" for t in texts])
        out = []
        # A few megabytes of text at a time bound what is added beyond ``most``.
        for start in range(0, len(texts), 256):
            parts = [chunks(t or "") for t in texts[start:start + 256]]
            if len(self.known) > self.most:
                self.known.clear()
            new = list(set().union(*(p[1:] for p in parts)).difference(self.known))
            packed = self.encode([" " + c for c in new] + [p[0] for p in parts])
            self.known.update(zip(new, packed))
            find = self.known.__getitem__
            out += [first + b"".join(map(find, p[1:])) for first, p in zip(packed[len(new):], parts)]
        return out


@functools.cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def library_ids(path: str) -> ChunkIds:
    """Ids of whole texts from the tiktoken library, loaded once in a worker process.

    It refuses texts with very long runs of white space. The tokenizers library encodes those, with the same
    ids for any text but in more time.
    """
    import tiktoken
    from tiktoken_ext.openai_public import r50k_pat_str

    from learnlens.llm.transducer import PairMerger

    known = PairMerger(path)
    ranks = {token: i for i, token in enumerate(known.bytes) if token and i not in known.special.values()}
    fast = tiktoken.Encoding("byte-level", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens=known.special)

    def encode(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return array("I", _tokenizer(path).encode(text, add_special_tokens=False).ids).tobytes()

    return ChunkIds(lambda texts: list(map(encode, texts)), most=0)

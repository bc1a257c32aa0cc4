"""A byte-level BPE tokenizer that tasks load from a broadcast vocabulary."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern of the byte-level vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a byte-level BPE ``tokenizer.json`` on the driver's disk.

    The default is ``byte_bpe_50k.json`` in the folder named by the
    environment variable TOKENIZER_DIR.  A vocabulary is a few megabytes, so
    jobs broadcast the text and no executor needs the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """The tokenizer of a vocabulary text, with special tokens wherever a text holds them."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        model = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
        byte_of = byte_characters()
        ranks = {bytes(byte_of[c] for c in piece): rank
                 for piece, rank in model["model"]["vocab"].items() if piece not in special}
        self.merges = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens=special)

    @cached_property
    def patient(self) -> Tokenizer:
        """A tokenizer of the same vocabulary that is slower but takes any text."""
        return Tokenizer.from_str(self.vocabulary)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The bytes of each token."""
        return np.array([len(self.merges.decode_single_token_bytes(i))
                         for i in range(self.merges.n_vocab)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text as unsigned 32-bit integers."""
        try:
            return self.merges.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The split pattern runs out of stack on very long runs of white space.
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> ByteTokenizer:
    return ByteTokenizer(vocabulary)

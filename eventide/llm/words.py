"""A word tokenizer that looks up each distinct word once.

Vocabularies that drop white space and mark the ends of words give a word the
same ids wherever it stands, so a text's ids are those of its words in a row.
Words of common characters are split and merged with the vocabulary's ranks,
which takes a quarter of the time that the tokenizer itself needs for a word.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from eventide.llm.bpe import byte_characters

# Words that a task remembers, and the longest of them in bytes.
REMEMBERED, REMEMBERED_BYTES = 500_000, 64
# A token that ends with one of these, closing marks aside, ends a sentence.
SENTENCE_ENDS, CLOSING = ".!?…。！？", "\"')]}»”’"

# Characters whose composed form and lower case depend on no neighbour.
_COMMON = re.compile("[\x01-\u024f\u2010-\u2027\u3001-\u3003\u3041-\u3096\u4e00-\u9fa5]*")
# How the vocabulary splits words further; white space beyond ASCII also parts them.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}\x85\xa0]+")
# Stands for the mark of a word's end; no common character.
_END = "\0"


def read_word_vocabulary(path: str | None = None) -> str:
    """The text of a word ``tokenizer.json`` on the driver's disk, for broadcasting.

    The default is ``word_bpe_49k.json`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


class Words(dict):
    """The ids of each word, packed in bytes, found by the tokenizer when first asked for."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        byte_of = byte_characters()
        tokens = json.loads(vocabulary)["model"]["vocab"]
        ranks = {}
        # Ids of added tokens, such as special ones, follow the vocabulary's own.
        self.ends_sentence = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        for token, number in tokens.items():
            word, mark, _ = token.partition("</w>")
            data = bytes(byte_of[c] for c in word)
            ranks[data + _END.encode() if mark else data] = number
            text = data.decode("utf-8", "replace")
            self.ends_sentence[number] = bool(mark) and text.rstrip(CLOSING).endswith(
                tuple(SENTENCE_ENDS))
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}",
                                        mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        # Special tokens are written between these marks.
        if _COMMON.fullmatch(text) and "<|" not in text:
            ids = self.merges.encode_ordinary(_END.join([*_PARTS.findall(text.lower()), ""]))
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(self) < REMEMBERED and len(word) <= REMEMBERED_BYTES:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole text in UTF-8, as unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.uint32)


@lru_cache(maxsize=2)
def words(vocabulary: str) -> Words:
    return Words(vocabulary)

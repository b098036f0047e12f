"""Token counts of whole texts, without building the tokens of ordinary words.

The vocabulary holds many whole words. Before any text is read, each of these strings is put
through the merges by itself; those that come out as one token are proven whole. In a text, a
piece between two split points that is proven whole counts as one token at once, and only the
other pieces are merged.

No split point depends on what lies beyond white space, and no added token holds white space. So
a text's count is the sum over its words, and a Python worker looks up words that it has met.

Defined cases: a null text is empty and has no tokens; a string of an added token, such as an
end-of-text mark, is that one token; repeated rows are counted alike; other columns are ignored; very long
texts and words are counted whole, but a word over LONG bytes is not remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose counts a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 200_000
#: Bytes of the longest word that is remembered.
LONG = 64
#: Words of visible ASCII characters, which the vocabulary writes as they are, and how they are split.
VISIBLE = re.compile(rb"[!-~]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def proven_whole(tokenizer: Tokenizer, word_end: str = "</w>") -> frozenset[str]:
    """Strings of the vocabulary (in its own letters for bytes) that are a single token when they stand alone."""
    merged = tokenizer.model.tokenize
    ends = (token.removesuffix(word_end) for token in tokenizer.get_vocab() if token.endswith(word_end))
    return frozenset(s for s in ends if s and len(merged(s)) == 1)


class TokensOfWords(dict):
    """The number of tokens of each word met so far."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> int:
        count = self.counted(word)
        if len(word) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def counted(self, word: bytes) -> int:
        text, t = word.decode(), self.tokenizer
        if any(token in text for token in self.added):
            return len(t.encode(text, add_special_tokens=False).ids)
        if VISIBLE.fullmatch(word):
            pieces = PIECES.findall(text.lower())
        else:
            pieces = [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text))]
        return sum(1 if piece in self.whole else len(t.model.tokenize(piece)) for piece in pieces)


def token_count(text: str | F.Column, vocabulary_file: str | None = None) -> F.Column:
    """The number of tokens of a text column.

    vocabulary_file: a byte pair vocabulary of lower-case words with word ends, by default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names. Every executor must be able to read it.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = proven_whole(Tokenizer.from_file(vocabulary_file))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = TokensOfWords(Tokenizer.from_file(vocabulary_file), whole)
        for texts in batches:
            yield pd.Series([sum(map(tokens.__getitem__, t.encode().split())) if t else 0 for t in texts], dtype="int64")

    return count(text)

"""A vocabulary file of the ``tokenizers`` library, ready for use in tasks."""

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.word_cache import WordCache

# Has capitals, and each kind of ASCII white space and closing punctuation next to letters, digits and marks.
_PROBE_TEXT = " It's, of 's. The  New YORK!?\n\nTimes ,\t1 2.\x0b3\x0c. .\r\ne \u0301 ΟΔΟΣ café; ×: a.b 語 言 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. It travels with the tasks, so executors need no copy of the file."""

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read ``name`` from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def codec(self) -> "Codec":
        """This process's codec for the vocabulary."""
        return _load_codec(self.definition)


class Codec:
    """Encodes and decodes as the library does, without truncation, padding or added special tokens.

    Ids are packed into bytes as ``dtype``, the narrowest unsigned type that holds them. Where the tokenizer folds case,
    splits off punctuation and drops white space, a word has the same ids everywhere, and a ``WordCache`` keeps them.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self._words = WordCache(self.encode_whole, self.dtype)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added, *map(str.capitalize, added)]).encode()
        self._by_word = self._words.encode([probe]) == [self.encode_whole(probe)]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The packed ids of each UTF-8 text. Pass about a megabyte of text at a time."""
        return (
            self._words.encode(texts)
            if self._by_word
            else list(map(self.encode_whole, texts))
        )

    def encode_whole(self, text: bytes) -> bytes:
        """The packed ids of one text, from one call of the library."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return array(self.dtype.char, encoding.ids).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, special tokens included. Null gives null; unknown ids are skipped."""
        values = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, self.size)
        ).fill_null(False)
        if (
            self._tokenizer.decoder is None
            and is_known.false_count == 0
            and self._tokens.null_count == 0
        ):
            # Without a decoder the library joins the tokens with spaces, which Arrow does for a batch at once.
            offsets = pc.subtract(ids.offsets, ids.offsets[0])
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, self._tokens.take(values), mask=ids.is_null()
                ),
                " ",
            )
        return pa.array(
            (row if row is None else self._decode_row(row) for row in ids.to_pylist()),
            pa.string(),
        )

    def _decode_row(self, ids: list[int | None]) -> str:
        usable = [number for number in ids if number is not None and number >= 0]
        return self._tokenizer.decode(usable, skip_special_tokens=False)

    @cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(map(self._tokenizer.id_to_token, range(self.size)), pa.string())


_load_codec = lru_cache(maxsize=1)(Codec)

"""Token ids of tokenizers that drop white space, one lookup per distinct word of a column.

Such tokenizers encode what stands between white space on its own. A column's words are therefore
found by array operations, and each distinct one is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from particula.llm.pretokens import PretokenCoder, byte_ranks
from particula.llm.wordhash import word_bounds

WORD_END = b"\xff"
#: What such tokenizers split lower-case ASCII words into: contractions, letters, single digits, and runs of signs.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall


class WordCoder(PretokenCoder):
    """Token ids of white-space separated words, by a tokenizer file in its default settings."""

    def __init__(self, tokenizer_file: str) -> None:
        # Spark runs one task a core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        # The end of a word is a byte that UTF-8 never uses.
        ranks = {token[:-4] + WORD_END if token.endswith(b"</w>") else token: i for token, i in byte_ranks(tokenizer_file).items()}
        encode = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

        def merged(words: list[str]) -> Iterator[list[int]]:
            # Only ASCII words without a control string can be split and lower-cased here.
            plain = [word.isascii() and "<|" not in word for word in words]
            others = tokenizer.encode_batch_fast([w for w, easy in zip(words, plain, strict=True) if not easy], add_special_tokens=False)
            rest = iter(others)
            for word, easy in zip(words, plain, strict=True):
                if not easy:
                    yield next(rest).ids
                elif word.isalpha():
                    yield encode(word.lower().encode() + WORD_END)
                else:
                    yield [i for part in PARTS(word.lower()) for i in encode(part.encode() + WORD_END)]

        # The tokenizer finds control strings by itself.
        self.control = None
        self.known = {}
        self.merged = merged

    def _coded(self, data, offsets, starts=None, rows=None):
        inside, starts, rows = word_bounds(data, offsets)
        kept = np.append(0, np.cumsum(inside))
        bounds = np.append(kept[starts], kept[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside])).dictionary_encode()
        ids = self.ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), "<u4"), counts, words.indices.to_numpy(), rows


@cache
def word_coder(tokenizer_file: str) -> WordCoder:
    """This process's word coder for a tokenizer file."""
    return WordCoder(tokenizer_file)

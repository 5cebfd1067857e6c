"""Cutting text into words that tokenizers never join.

A word is a stretch of text with the white space before it.  Cuts lie only
before a space or line feed that follows a character other than white space.
Byte-level vocabularies split there before they merge anything, and piece
vocabularies mark the start of a word there, so a text's tokens are those of
its words in turn.
"""

from __future__ import annotations

import os
import re
from functools import cache

# White space other than a space or line feed never starts a new word, as some
# vocabularies join it with what stands before it.
cut = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+").findall


@cache
def byte_tokenizer(path: str, special_as_text: bool):
    """The vocabulary at ``path``, loaded once per Python worker."""
    # A task has one core; threads of its own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer

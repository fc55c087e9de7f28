"""Token ids of whole texts, by the ``tokenizers`` library.

Byte-level tokenizers first cut a text into words, numbers, marks and white space, each with the space
before it, and never join characters across such a cut. Some cuts are easy to find, such as
those before a space that a visible character follows. So many texts at once are split there into words by
Arrow, and only their distinct words are cut further. Most parts occur again and again, so each Python
worker keeps the ids of those it has met, up to ``PARTS_KEPT`` of them.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
PARTS_KEPT = 1_000_000
LONGEST_KEPT = 60
TEXTS_AT_ONCE = 2000  # bounds the memory that their words take
ID = np.dtype("<u4")

# The parts that GPT-2's tokenizer cuts a text into.
PART = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters that Python's \w, \d and \s may class otherwise than the tokenizer: some separators and
# fractions, and all outside of Latin to Cyrillic, common punctuation, kana and Chinese characters.
UNSURE = re.compile(r"[\x1c-\x1f²³¹¼-¾\u0530-\u200f\u2028-\u3040\u3100-\u4dff\u9fea-\U0010ffff]")
# Words begin at a space before a visible character; other spaces belong to the word before them.
WORD_START = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")
MARK = "\0"  # put where texts are split
# Commas and full stops behind a letter or digit begin a part.
COMMA = re.compile(r",(?<=[0-9A-Za-zÀ-ÖØ-öø-ʯ],)")
FULL_STOP = re.compile(r"\.(?<=[0-9A-Za-zÀ-ÖØ-öø-ʯ]\.)")
# A line end between visible characters is a part of its own.
LINE_END = re.compile(r"\n(?<=[!-~¡-\u052f]\n)(?=[!-~¡-\u052f])")


def tokenizer_json(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's definition, from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def mark_words(text: str) -> str:
    """``text`` with MARK at the cuts that are easy to find."""
    text = FULL_STOP.sub(MARK + ".", COMMA.sub(MARK + ",", LINE_END.sub(f"{MARK}\n{MARK}", text)))
    return WORD_START.sub(MARK + " ", text) if OTHER_SPACE.search(text) else text.replace(" ", MARK + " ")


class PartIds(dict):
    """Ids, as little-endian 32-bit integers, of words and parts of texts, computed when first asked for."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")  # texts with such strings go to the library whole
        self.model = self.tokenizer.model
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str  # gives parts in the characters that the model has for bytes
        every_byte = [chr(x) for x in (*range(0x800), *range(0x800, 0x110000, 0x800)) if not 0xD800 <= x < 0xE000]
        self.characters = {byte: ord(y) for x in every_byte for byte, y in zip(x.encode(), self.cut(x)[0][0], strict=True)}

    def encode(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        unsure = UNSURE.search(word)
        parts = LINE_END.split(word) if unsure else PART.findall(word)
        if len(parts) > 1:
            return (self["\n"] if unsure else b"").join(map(self.__getitem__, parts))
        cut = [part for part, _ in self.cut(word)] if unsure else [word.encode().decode("latin-1").translate(self.characters)]
        ids = self.packed([token.id for part in cut for token in self.model.tokenize(part)])
        if len(word) <= LONGEST_KEPT:
            if len(self) >= PARTS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text; none for NULL."""
        return self.ids_of_texts([text])[0]

    def ids_of_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each whole text; none for NULL."""
        texts = [text or "" for text in texts]
        apart = {i: self.encode(text) if self.added.search(text) else self[text] for i, text in enumerate(texts) if MARK in text or self.added.search(text)}
        marked = ["" if i in apart else mark_words(text) for i, text in enumerate(texts)]
        words = pc.split_pattern(pa.array(marked, pa.large_string()), MARK)
        distinct = words.flatten().dictionary_encode()
        ids = pa.array([self[word] for word in distinct.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary())
        by_text = pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices))
        joined = pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [apart.get(i, ids) for i, ids in enumerate(joined)]


@functools.lru_cache(maxsize=1)
def part_ids(definition: str) -> PartIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread: Spark runs a task per core
    return PartIds(definition)


def text_encoder(spark: SparkSession, tokenizer_dir: str | None, end_id: int) -> Callable[[Sequence[str | None]], Iterator[bytes]]:
    """A function for use in tasks that gives the ids of each text and ``end_id``, 4 bytes each.

    The definition is read on the driver and broadcast, so executors need no tokenizer files.
    """
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_dir))
    end = end_id.to_bytes(4, "little")

    def encode(texts: Sequence[str | None]) -> Iterator[bytes]:
        encoder = part_ids(definition.value)
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            for ids in encoder.ids_of_texts(texts[first : first + TEXTS_AT_ONCE]):
                yield ids + end

    return encode

"""Token ids, their files and packing against the tokenizer and exact round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailrake.llm import tokens
from mailrake.llm.packing import pack_documents, plan_places
from mailrake.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files
from mailrake.llm.tokens import ID, PART, TOKENIZER_FILE, UNSURE, part_ids, tokenizer_json


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return found


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


PARTS = st.sampled_from([" ", "  ", "\n", "\t", "it's", "'s", "don't", "ÄÖ", "é", "\nword", "Word,###", "the.\nEnd", "a b.\n\nc", "x.\ny!\nz", "word", "Word,", "...", "12", "²", "ª", "\xa0", " ", "語", "😀", "é", "<|endoftext|>", "'", "ǅ"])


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)))
def test_ids_equal_those_of_the_whole_text(text):
    encoder = part_ids(tokenizer_json())
    assert np.frombuffer(encoder.text_ids(text), ID).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.lists(PARTS | st.sampled_from(["\0", " \0", "“a", " ก", "\u3000"]), max_size=8).map("".join), max_size=5))
def test_ids_of_many_texts_equal_those_of_each(texts):
    encoder = part_ids(tokenizer_json())
    assert [np.frombuffer(ids, ID).tolist() for ids in encoder.ids_of_texts(texts)] == [ids_of(encoder.tokenizer, text) for text in texts]


def test_repeated_words_are_cut_into_parts_once(tokenizer, monkeypatch):
    cut = []

    class Counted:
        def findall(self, text):
            cut.append(text)
            return PART.findall(text)

    monkeypatch.setattr(tokens, "PART", Counted())
    text = "Over and over, the same words.\n" + " over and over,  the same words." * 500
    encoder = tokens.PartIds(tokenizer_json())
    assert np.frombuffer(encoder.text_ids(text), ID).tolist() == ids_of(tokenizer, text)
    assert sum(map(len, cut)) < 200


def test_parts_are_those_of_the_tokenizer_for_every_sure_character(tokenizer):
    for char in map(chr, [*range(0xD800), *range(0xE000, 0x110000)]):
        if not UNSURE.match(char):
            text = f"a{char}a 1{char}1 #{char}# {char}\n{char}{char} \t{char}'s"
            assert [text[slice(*span)] for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == PART.findall(text)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_numbers_round_trip(numbers):
    control, data = encode_numbers(np.array(numbers, np.uint32))
    assert len(control) == -(-len(numbers) // 4)
    assert decode_numbers(control, data, len(numbers)).tolist() == numbers


def test_files_round_trip(spark, docs, cluttered, tokenizer, scratch):
    write_token_files(cluttered(docs), f"{scratch}/tokens")
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, docs.select("doc_id", "text").orderBy("doc_id").collect(), strict=True):
        want = [*ids_of(tokenizer, text), 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(want))
        assert np.frombuffer(row["ids"], ID).tolist() == want
        start += len(want)


def test_frequent_ids_take_one_byte(spark, scratch):
    write_token_files(spark.createDataFrame([(1, "the " * 500 + "end")], "doc_id long, text string"), f"{scratch}/tokens")
    row = spark.read.parquet(f"{scratch}/tokens/documents").first()
    assert len(row["data"]) == row["n"]


def test_packing(docs, cluttered, tokenizer):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in pack_documents(cluttered(docs)).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append(row)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    total = 0
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = [*ids_of(tokenizer, text), 2]
        total += len(ids)
        start = 0
        for i, row in enumerate(sorted(pieces[doc_id], key=lambda r: r["piece"])):
            assert (row["piece"], row["start"]) == (i, start)
            assert row["length"] == 1024 or i == 0
            assert row["ids_crc32"] == zlib.crc32(np.array(ids[start : start + row["length"]], ID).tobytes())
            start += row["length"]
        assert start == len(ids)
    assert len(sequences) <= -(-total // 1024) * 1.05 + 1


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 50), max_size=20))
def test_plan_places_every_piece_once(counts):
    taken, filled = defaultdict(list), defaultdict(list)
    for length, first, stop, sequence, offset in plan_places(counts, 20):
        for i in range(stop - first):
            taken[length].append(first + i)
            filled[sequence + i].append((offset, length))
    assert {k: sorted(v) for k, v in taken.items()} == {k: list(range(n)) for k, n in counts.items()}
    for parts in filled.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 20

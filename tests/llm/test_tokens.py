"""Token ids of odd texts, against one library call per text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from candlewick.llm import tokens
from candlewick.llm.tokens import encoded, tokenizer_path

# Made up for the test: digits, marks, white space of all kinds and special tokens, in any order.
PARTS = ["a", "B", "0", " ", "  ", "\n", "\r\n", "\t", ",", ".", "'s", "'", "é", "é", "²", "１", " 0", "00", "̸", "<", "<|endoftext|>",
         "漢", " ", " ", "😀", "‍", "_", "-5", "İ", "x"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_texts_get_the_library_ids(name):
    draw, path = random.Random(1), tokenizer_path(name)
    texts = [None, ""] + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(3000)]
    library, seen = Tokenizer.from_file(path), 0
    for first, ids, bounds in encoded(path, pa.array(texts)):
        for row in range(len(bounds) - 1):
            text = texts[first + row] or ""
            assert ids[bounds[row] : bounds[row + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
            seen += 1
    assert seen == len(texts)


def test_an_idle_process_gives_up_its_encoders():
    for text in ("one two", "three"):
        assert [len(ids) for _, ids, _ in encoded(tokenizer_path("word_bpe_49k.json"), pa.array([text]))]
    assert tokens.encoder.cache_info().currsize
    tokens.idle.join(30)
    assert not tokens.encoder.cache_info().currsize

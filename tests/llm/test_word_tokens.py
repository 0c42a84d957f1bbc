"""Word-wise token ids equal the tokenizer's own ids of the whole text."""

import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from queuelens.llm.sequence_packing import default_tokenizer_file
from queuelens.llm.word_tokens import WordTokens

# Made up for the test: control strings, contractions, combining marks and odd white space.
_PARTS = [
    "Hello", "WORLD.", "<|endoftext|>", "<|EndOfText|>", "x<|endoftext|>Y", "don't", "A'S", "É", "é", "İx",
    "ΣΑΣ", "a b", "́x", "12.5", "...", "a?!", "　", "ß", "\x00", "日本", "\x1c", "\x85",
]


def test_ids_of_odd_texts():
    definition = Path(default_tokenizer_file()).read_text()
    tokenizer, words = Tokenizer.from_str(definition), WordTokens(definition, most=50)
    pick = random.Random(1)
    for _ in range(500):
        texts = ["".join(pick.choice(_PARTS) + pick.choice([" ", "", "\n"]) for _ in range(pick.randint(0, 8))) for _ in range(3)]
        whole = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert words.encode([t.encode() for t in texts]) == whole
    assert words.encode([None, b""]) == [b"", b""]

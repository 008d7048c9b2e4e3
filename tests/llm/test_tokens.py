"""Tests that encoding with a per-word cache produces the same token IDs as encoding the full text."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from placeloom.llm import tokens
from placeloom.llm.tokens import Vocabulary
from tests.llm.corpora import make_edge_case_texts

FRAGMENTS = [
    "a",
    "Be",
    "'s",
    "'",
    "ll",
    "7",
    ".",
    ",",
    "!",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "é",
    "ß",
    "×",
    "ж",
    "語",
    "🙂",
    "́",
    "<|endoftext|>",
    "<|",
    "\x00",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 5000)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 30_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = (
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)]
        + make_edge_case_texts()[1:]
        + ["", ""]
    )
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    encoded = Vocabulary.load(path, end_id=9).encode(
        [batch[:7], batch[7:-2], batch[-2:]]
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [(key, ids.tolist()) for key, ids in encoded] == [
        (key, [*encoding.ids, 9]) for key, encoding in enumerate(expected)
    ]

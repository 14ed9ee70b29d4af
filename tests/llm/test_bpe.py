import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gustline.llm.bpe import ByteEncoder, WordEncoder
from gustline.llm.tokens import SPLIT_PATTERN, decode_documents, encode_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

# Texts made up for the test.
TEXTS = [
    "", " ", "\n\n  a", "it's  they'll\tgo ", "Straße été é ΣΑΣ İx", "a\xa0 b\x1c c　d", "<|endoftext|> <|startoftext|>",
    "12345 6½ กำ \U0001f600\U0001f600!!", "x" * 5000, "ab" * 3000 + " " * 400 + "\n", "\x00\x7f-" * 50, " ́a", "a​ b",
]


def random_texts(n):
    draw = random.Random(5)
    letters = "aaeeinrstou 'll\n\t .,!?0123éüßф中\xa0"
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(300))) for _ in range(n)]


def test_byte_encoding_equals_the_public_library():
    own = ByteEncoder(RANKS, SPLIT_PATTERN)
    ranks = {t: i for i, t in enumerate(own.tokens) if t}
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + random_texts(400)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text), text[:80]
        assert own.decode(ids) == text.encode()


def test_word_encoding_equals_the_public_library():
    theirs = Tokenizer.from_file(WORDS)
    theirs.encode_special_tokens = True
    texts = TEXTS + random_texts(400)
    expected = theirs.encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, WordEncoder(WORDS).encode(texts), expected, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text[:80]


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, "a b", 2), (2, "a b", 2), (None, "c", 3)]])
def test_document_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    decoded = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decoded) == sorted((str(r[0]), (r[1] or "").encode()) for r in rows)

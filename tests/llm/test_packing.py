import os

import numpy as np
from tokenizers import Tokenizer

from tradelens.llm import packing
from tradelens.llm.queries import tokenizer_path


def test_added_tokens_are_found_in_texts():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a <|endoftext |> b"):
        assert packing.load_encoding(tokenizer_path()).encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


def test_very_long_runs_of_blanks_are_encoded(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(table, tokenizer_path()).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 1]

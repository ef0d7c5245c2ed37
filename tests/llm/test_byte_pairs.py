"""Chunked encoding against encoding each text whole, and the way back to the text."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from ledgerlab.llm import byte_pairs
from ledgerlab.llm.subwords import SPLIT, read_ranks

ROW = "doc_id long, text string, key string, ids string"


def whole(text: str, ranks: bytes) -> bytes:
    bpe = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    return np.array(bpe.encode_ordinary(text), "<u4").tobytes()


def test_chunked_texts_encode_like_whole_ones(spark):
    # The texts are random strings made up for the test.
    rng = random.Random(5)
    alphabet = ["a", "b", " ", " ", "  ", "\n", "'re", "'", "é", "日本", "7", "!", "\t", "　", "<|endoftext|>", "🙂"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([3, 40, 90, 400]))) for _ in range(150)]
    texts += ["x" * 300, " " * 300, "a" * 90 + " " * 90 + "b", "'re" * 100, "", None, texts[3], texts[3]]
    ranks = read_ranks(name="byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t, "k", "old") for i, t in enumerate(texts)], ROW)
    encoded = byte_pairs.encode_texts(docs, ranks, chunk=32, overlap=12)
    out = encoded.withColumn("back", byte_pairs.decoded("ids", ranks)).collect()
    assert len(out) == len(texts) and {r.key for r in out} == {"k"}
    for r in out:
        assert r.ids == whole(r.text or "", ranks), repr(r.text)
        assert r.back.decode() == (r.text or "")
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_one_word_longer_than_the_overlap_is_encoded_too(spark):
    rng = random.Random(6)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(5000))
    texts = spark.createDataFrame([("t", text), ("u", "x" * 900)], "key string, text string")
    ranks = read_ranks(name="byte_bpe_50k.tiktoken")
    found = {r.key: r.ids for r in byte_pairs.stitched_ids(texts, ranks, 256, 40).collect()}
    assert found == {"t": whole(text, ranks), "u": whole("x" * 900, ranks)}
    assert byte_pairs.cut_texts(texts, 256, 40).agg(F.max(F.length("text"))).first()[0] < 3 * 256

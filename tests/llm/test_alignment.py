"""Token alignment against plain loops over whole texts, encoded without any division into words."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from slicewright.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    documents = []
    for doc_id, text in texts:
        if not text:
            documents.append((doc_id, [], [], []))
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            documents.append((doc_id, [], [], []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        common, groups, i, j = {end: k for k, end in enumerate(b_ends)}, [], 0, 0
        for k, end in enumerate(a_ends):
            if end in common:
                groups.append((a[i:k + 1], b[j:common[end] + 1]))
                i, j = k + 1, common[end] + 1
        documents.append((doc_id, a, b, groups))
    counts = Counter((g[0][-1], g[1][-1]) for d in documents for g in d[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    found = []
    for doc_id, a, b, groups in documents:
        links = [counts[g[0][-1], g[1][-1]] for g in groups]
        best = sum(n == highest[g[1][-1]] for n, g in zip(links, groups, strict=True))
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((doc_id, len(a), len(b), len(groups), len(groups), hashlib.sha256(text.encode()).hexdigest() if groups else "", best, sum(links)))
    return found


def test_alphabet_is_that_of_byte_level_decoding():
    alphabet = alignment.byte_alphabet()
    assert sorted(alphabet.values()) == list(range(256))
    decoder = decoders.ByteLevel()
    assert all(decoder.decode([c]) == chr(byte) for c, byte in alphabet.items() if byte < 128)


def test_odd_texts_equal_the_plain_alignment(spark):
    # made-up texts: runs of white space, special tokens as text, characters that a tokenizer changes, long texts
    odd = [None, "", " ", "   ", "a", " lead", "trail ", "two  spaces   three\n\n line\tend \n", "<|endoftext|> and <s> </s> <0x0A>", "has ▁ mark",
           "naïve café — 東京都 🙂🙂 हिन्दी", "nul \x00 and \x1c sign", "　wide space x", "it's 'tis 'll", "y" * 5_000, "word, and more. " * 2_000]
    texts = [*enumerate(odd), (None, "no id"), (4, "a"), (4, "a")] + [(50 + i, "the same copy") for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("pair", F.lit(1)).withColumn("n_a", F.lit("x")).repartition(4)
    got = alignment.count_links(alignment.align(table, *FILES)).collect()
    assert Counter(map(tuple, got)) == Counter(plain_alignment(texts))
    assert alignment.count_links(alignment.align(table.limit(0), *FILES)).count() == 0


def test_job_equals_the_plain_alignment(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = alignment.alignment_job(spark, sf001).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert Counter(map(tuple, got)) == Counter(plain_alignment(texts))

"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_good_documents_once_and_redacts_them(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    good = {i: prose(80) for i in range(1, 41)}
    # Made-up address; one exact and one near copy; short, empty and null texts.
    good[40] += " write to some.body@mail.example.org soon"
    rows = [*good.items(), (50, good[1]), (51, good[2] + " end"), (52, "too short"), (53, ""), (54, None)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", 0, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, dup_of long, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: tokenizer.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in result}
    assert set(texts) <= set(good) and len(texts) > 20
    good[40] = good[40].replace("some.body@mail.example.org", "[EMAIL]")
    assert all(texts[i] == good[i] for i in texts)
    taken = sum(len(good[r.doc_id].split()) for r in result)
    assert abs(taken - sum(len(t.split()) for t in good.values())) <= 2 * 84


def test_stages_keep_every_good_document_before_the_mix(spark):
    # Made-up documents without copies or personal data pass the first three stages unchanged.
    texts = [" ".join(f"{w}{i}" for w in "word text line page note book side part item form".split()
                      for i in range(k, k + 6)) for k in range(0, 300, 10)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == set(enumerate(texts))

"""The whole corpus pipeline over a small table with repeated, null and empty rows."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from moundlab.llm.tokenizer import Tokenizer, read_vocabulary, tokenizer_path


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "stone river wood cloud field lamp".split() for b in "ing er ed ly ness s".split()]
    rows = [(i, " ".join(rng.choice(words) for _ in range(80)), "en", f"host{i % 3}") for i in range(60)]
    rows += [(100 + i, t + " indeed", "en", s) for i, t, _, s in rows[:10]]  # near copies
    rows += [rows[20], (200, None, None, None), (201, "", "en", "host1"), (202, "too short", "de", "host2")]
    rows += [(203, rows[30][1][::-1] + " write to pat@example.org", "en", None)]  # made up for this test
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    encoded = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer(read_vocabulary(tokenizer_path()))
    texts = {r["doc_id"]: tokenizer.decode(np.array(r["ids"])) for r in encoded}
    assert set(texts) <= set(range(60)) | {203}
    assert len(texts) > 40
    assert all(texts[i] == t for i, t, _, _ in rows if i in texts and i < 60)
    assert 203 not in texts or "pat@example.org" not in texts[203]

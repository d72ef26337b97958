"""Quality counts against plain loops, and what the bands reject."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recaudo.llm import quality
from recaudo.llm.tokens import tokenizer_file

MODEL = tokenizer_file(quality.PIECE_BPE)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    marked = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(marked))


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", "<x>", "\n", "\n", " ", "\t", "\x0b", "\x85", " ", "c d"])))
def test_counts_equal_plain_loops(parts):
    text = " ".join(parts)
    assert quality.measures(MODEL).measure([text, text])[1][:5] == plain_counts(text)


def test_junk_goes_and_prose_stays(table, prose):
    rng = random.Random(4)
    texts = {i: prose(i, 200, 30) for i in range(300)}
    texts |= {1_000: None, 1_001: "", 1_002: "few words", 1_003: "same old words " * 50,
              1_004: " ".join("".join(chr(rng.randrange(0x1200, 0x1300)) for _ in range(6)) for _ in range(100))}
    rows = {r.doc_id: r for r in quality.judge_documents(table(texts.items()), MODEL).collect()}
    assert all(plain_counts(text or "") == tuple(rows[key])[2:7] for key, text in texts.items())
    assert [rows[key].base_failed for key in range(1_000, 1_005)] == [True, True, True, True, False]
    assert not any(rows[key].kept for key in range(1_000, 1_005))
    assert sum(rows[key].kept for key in range(300)) >= 295
    assert quality.judge_documents(table([]), MODEL).count() == 0


def test_junk_is_rejected_in_every_language(spark, data_dir):
    judged = quality.judge_documents(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"), MODEL)
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = judged.where("not base_failed").join(labels, "doc_id").groupBy("group", "quality").agg(
        F.avg((~F.col("kept")).cast("int")).alias("rejected")).collect()
    rejected = {(r.group, r.quality): r.rejected for r in rows}
    assert {language for language, _ in rejected} == {"de", "en", "es", "fr"}
    assert all(share > 0.7 if good == 0 else share < 0.02 for (_, good), share in rejected.items())


def test_a_rare_character_does_not_reject_prose(table, prose):
    texts = {i: prose(i, 600, 30) for i in range(100)}
    texts |= {1_000 + i: f"{texts[i]} \u9f98" for i in range(100)}
    texts[2_000] = " ".join(f"\u9f98\u9750 {word}" for word in texts[0].split()[:300])
    rows = {r.doc_id: r for r in quality.judge_documents(table(texts.items()), MODEL).collect()}
    assert all(rows[i].byte_share == 0 < rows[1_000 + i].byte_share for i in range(100))
    assert sum(rows[1_000 + i].kept for i in range(100)) >= sum(rows[i].kept for i in range(100)) - 1 >= 95
    assert rows[2_000].byte_share > 0.05 and not rows[2_000].kept


def test_repeats_are_counted_among_millions_of_different_words():
    words = np.arange((1 << 21) + 1_000)
    assert quality.repeated_words(words) == 0
    assert quality.repeated_words(np.append(words, [5, 6, 7])) == 6

"""Token counts of every prefix against the tokenizer's own library."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txlens.llm import token_counts

# Made-up parts that texts are put together from.
PARTS = [
    "a", "b", "The", "ing", "aaaa", "'", "'s", "'re", "'LL", "1", "23", "!", "!!", " ", "\n", "\x85", "\x1c", "\x00",
    "é", "ß", "İ", "Σ", "日本", "한", "👩‍🚀", "½", "ा", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startof",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def own(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [len(found.ids) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def model(path):
    return token_counts.load_word_pieces(path)


def test_every_prefix_has_the_librarys_count(model, own):
    drawn = random.Random(7)
    counter = token_counts.PrefixCounter(model)
    texts = ["".join(drawn.choices(PARTS, k=drawn.randint(1, 12))) for _ in range(1500)]
    for text, counts in zip(texts, counter.count(pd.Series(texts))):
        assert counts.tolist() == own([text[: end + 1] for end in range(len(text))]), text


def test_parts_of_a_composed_character_count_as_the_whole(model, own):
    text = "cafés é x"
    counts = token_counts.PrefixCounter(model).count(pd.Series([text]))[0]
    assert len(counts) == len(text)
    assert counts[3] == counts[4] == own(["café"])[0]
    assert counts[-1] == own([text])[0]


def test_counts_answer_questions_without_encoding(spark, model, own):
    texts = ["one two three fourteenth", "", None, "x" * 30_000 + " end", "one two three fourteenth"]
    rows = [(i % 4, text, "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts string")
    counted = token_counts.prefix_counts(docs.drop("counts"), model, keep=["text"])
    answers = counted.select(
        "text",
        token_counts.total_tokens().alias("total"),
        token_counts.fitting_characters(2).alias("fits"),
        token_counts.tokens_between(F.lit(4), F.lit(13)).alias("between"),
    ).collect()
    assert len(answers) == len(texts)
    for row in answers:
        text = row.text or ""
        assert row.total == own([text])[0]
        fits = [end for end in range(len(text[:200]) + 1) if own([text[:end]])[0] <= 2]
        assert row.fits == fits[-1]
        if text.startswith("one"):
            assert row.between == own(["two three"])[0]


def test_an_empty_table_gives_an_empty_result(spark, model):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.prefix_counts(nothing, model).collect() == []

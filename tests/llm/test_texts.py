"""Scores, encodings and rewrites of texts, on small rows that include odd ones."""

import json
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from tests.llm.test_duplicates import made_texts
from txlens.llm import decontaminate, language_model, pieces, quality, surrogates, toolcalls

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_texts())), SCHEMA).cache()


def test_pieces_equal_the_models_own_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    model = pieces.load_model(path)
    found = pieces.decode(pieces.encode(docs, model, keep=["text"]), model, "decoded").collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.tokens == own.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_pieces_are_decoded_without_python_and_with_broken_characters_replaced(spark):
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(5)
    # Made-up tokens, whose bytes seldom make whole characters.
    rows = [(draw.choices(model.byte_ids.tolist() + model.ids[:50].tolist(), k=size),) for size in range(60)]
    decoded = pieces.decode(spark.createDataFrame(rows, "tokens array<int>"), model)
    for row in decoded.collect():
        octets = b"".join(model.surfaces[token] for token in row.tokens)
        assert row.text == octets.decode("utf-8", "replace").removeprefix(" ")
    assert "Python" not in decoded._jdf.queryExecution().toString()


def test_benchmark_words_are_hit(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [
        (1, "before ONE, two three four five six seven eight nine ten. after"),
        (2, f"x {item} y {item}"),
        (3, "one two three four five six seven eight nine"),
        (4, "tiny item here"),
        (5, None),
        (6, ""),
    ]
    items = [(10, item), (9, "Tiny item"), (8, None), (7, ""), (10, item)]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in found.collect()} == {
        1: (12, 10, ["10"]),
        2: (26, 24, ["10"]),
        3: (9, 0, []),
        4: (3, 2, ["9"]),
        5: (0, 0, []),
        6: (0, 0, []),
    }


def test_benchmark_hits_equal_brute_force(spark):
    draw = random.Random(3)
    items = [(i, " ".join(draw.choices("abcdefgh", k=draw.randrange(14)))) for i in range(40)]
    docs = [(i, " ".join(draw.choices("ABcdefgh", k=draw.randrange(60)))) for i in range(60)]
    docs += [(100 + i, f"x {text} {text[::-1]} y") for i, text in items]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), 4, slack=2
    )
    for row in found.collect():
        words = dict(docs)[row.doc_id].lower().split()
        hit, named = set(), set()
        for item_id, text in items:
            own = text.split()
            size = min(4, len(own))
            windows = {tuple(own[at : at + size]) for at in range(len(own) - size + 1)} if own else set()
            for at in range(len(words)):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    named.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(named))
        assert not named & set(row.near_ids)


def test_passages_near_to_a_benchmark_item_are_found(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [
        (1, f"before {item.replace('one', 'one AND')} after"),
        (2, item.replace("eight ", "")),
        (3, item),
        (4, "ten nine eight seven six five four three two one"),
        (5, "one two three " + "far " * 20 + "four five six seven eight nine ten"),
        (6, None),
        (7, "eight eight eight"),
    ]
    items = spark.createDataFrame([(10, item), (11, None)], "item_id long, text string")
    docs = spark.createDataFrame(docs, SCHEMA)
    found = {row.doc_id: row for row in decontaminate.contamination(docs, items, slack=2).collect()}
    assert [doc_id for doc_id, row in sorted(found.items()) if row.near_ids == ["10"]] == [1, 2]
    assert [doc_id for doc_id, row in found.items() if row.contaminated] == [3]


def test_near_passages_are_found_wherever_they_begin_in_an_item(spark):
    words = [f"w{number}" for number in range(40)]
    docs = [(at, " ".join(["x", *words[at : at + 5], "put", "in", *words[at + 5 : at + 10], "y"])) for at in range(31)]
    items = spark.createDataFrame([(10, " ".join(words))], "item_id long, text string")
    found = decontaminate.contamination(spark.createDataFrame(docs, SCHEMA), items, slack=2).collect()
    assert {row.doc_id: (row.n_hit, row.near_ids) for row in found} == {at: (0, ["10"]) for at in range(31)}


def test_benchmark_words_are_hit_in_repeated_rows_and_without_an_id(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"x {item}"), (1, f"x {item}"), (1, "other words"), (None, item), (None, "clean")]
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontaminate.contamination(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_hit) for row in found) == [
        (0, 1, 0),
        (0, 10, 10),
        (1, 2, 0),
        (1, 11, 10),
        (1, 11, 10),
    ]


def test_base_scores_are_exact_and_the_model_learns(docs):
    found = {row.doc_id: row for row in language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    tokens = {row.doc_id: (row.text or "").encode().lower().split() + [b" "] for row in docs.collect()}
    counts = Counter(token for doc_id, words in tokens.items() if doc_id % 3 for token in words)
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for doc_id, words in tokens.items():
        expected = sum(math.log10(counts[word] + 0.1) - total for word in words)
        assert found[doc_id].base_score == pytest.approx(expected)
        assert found[doc_id].n_known == sum(word in counts for word in words)
        assert found[doc_id].score < 0


def test_quality_separates_noise_from_prose(spark):
    texts = made_texts(120)
    rows = [(i, text if i % 2 else (text or "").upper() + " !!! ###" * 20) for i, text in enumerate(texts) if text]
    docs = spark.createDataFrame([*rows, (9998, None), (9999, "")], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i % 3], "doc_id long, quality int")
    statistics = quality.with_statistics(docs)
    scored = quality.score(statistics, quality.fit(statistics, labels)).collect()
    held_out = [row.predicted == row.doc_id % 2 for row in scored if row.doc_id % 3 == 0 and row.doc_id < 9998]
    assert sum(held_out) >= 0.9 * len(held_out)
    assert all(0 <= row.score <= 1 for row in scored) and len(scored) == docs.count()
    unlabelled = quality.score(statistics, quality.fit(statistics, labels.limit(0))).collect()
    assert {row.score for row in unlabelled} == {0.5}


def test_surrogates_keep_kind_and_coreference(spark):
    # Invented persons, addresses and numbers.
    rows = [
        (1, "Mrs. Jones wrote to ann@corp.org from 10.1.2.3, card 4111 1111 1111 1111."),
        (2, "ann@corp.org and bob@corp.org met Mrs. Jones"),
        (3, None),
        (4, "nothing 12 to hide"),
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key")
    texts = {row.doc_id: row.text for row in found.collect()}
    first, second = texts[1].split(), texts[2].split()
    assert (first[1], first[4]) == (second[-1], second[0]) and second[0] != second[2]
    assert not any(real in texts[1] + texts[2] for real in ("Jones", "corp", "10.1.2.3", "4111 1111"))
    assert (texts[3], texts[4]) == (None, "nothing 12 to hide")


def test_whole_names_are_replaced_wherever_they_stand(spark):
    # Invented persons.
    rows = [
        (1, "Mr. John Smith met Mrs. O'Brien-Jones. Smith's car is old, and John knows it."),
        (2, "Mr. McDonald The end of the day. The sun set on McDonald."),
        (3, "Smith and John are no names without a title"),
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key")
    texts = {row.doc_id: row.text for row in found.collect()}
    assert not any(real in texts[1] + texts[2] for real in ("John", "Smith", "Brien", "Jones", "Mc", "Donald"))
    words = texts[1].split()
    assert words[6] == f"{words[2]}'s" and words[11] == words[1] != words[2]
    donald = texts[2].split()[1]
    assert texts[2] == f"Mr. {donald} The end of the day. The sun set on {donald}."
    assert texts[3] == rows[2][1]


def test_tool_calls_are_linked_and_ordered(spark):
    # Invented calls; some are faulty on purpose.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [
            (1, 1, "b", "find", '{"q": "x", "n": 2}', ["a"]),
            (1, 1, "a", "find", '{ "n":1,"q":"é"}', None),
            (1, 1, "c", "find", '{"n": "two", "q": "x"}', []),
            (1, 1, "d", "find", '{"q": "cut \\off', []),
            (1, 1, "e", "lost", "{}", []),
            (1, 1, "f", "find", '{"q": ""}', ["g"]),
            (1, 1, "g", "find", '{"q": ""}', ["f"]),
        ],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([(1, x, "found") for x in "abcdefgz"], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame(
        [("find", {"q": "string", "n": "integer"}, ["q"])],
        "tool string, parameters map<string,string>, required array<string>",
    )
    rows = toolcalls.format_messages(turns, calls, results, tools).collect()
    asked = {row.call_id: row for row in rows if row.part == "1 call"}
    assert [asked[x].step for x in "abf"] == [1, 2, None]
    assert json.loads(asked["a"].message)["arguments"] == {"n": 1, "q": "é"}
    assert '{"arguments":{"n":1,"q":"é"},"id":"a"' in asked["a"].message
    assert json.loads(asked["d"].message)["arguments"] == '{"q": "cut \\off'
    assert {x: asked[x].problem for x in "abcdef"} == {
        "a": None,
        "b": None,
        "c": "argument of wrong type",
        "d": "arguments are not a JSON object",
        "e": "unknown tool",
        "f": "circular or missing need",
    }
    assert {row.problem for row in rows if row.call_id == "z"} == {"result without call"}
    untold = toolcalls.format_messages(turns, calls, results, tools.limit(0)).where("part = '1 call'").collect()
    assert {row.problem for row in untold} == {"unknown tool"}
    quiet = toolcalls.format_messages(turns, calls.limit(0), results, tools).collect()
    assert sorted(row.part for row in quiet) == ["0 turn"] * 2 + ["2 result"] * 8


def test_conversations_may_number_their_own_calls(spark):
    # Invented calls.
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [(conv, 1, name, "find", "{}", needs) for conv in (1, 2) for name, needs in (("x", []), ("y", ["x"]), (None, []), (None, []))],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame(
        [(conv, name, f"found {conv}") for conv in (1, 2) for name in ("x", "y", None)],
        "conv_id long, call_id string, content string",
    )
    tools = spark.createDataFrame([("find", {}, [])], "tool string, parameters map<string,string>, required array<string>")
    rows = toolcalls.format_messages(turns, calls, results, tools).collect()
    for conv in (1, 2):
        own = [row for row in rows if row.conv_id == conv]
        asked = [(row.call_id or "", row.step, row.problem) for row in own if row.part == "1 call"]
        nameless = ("", None, "no identifier")
        assert sorted(asked, key=str) == [nameless, nameless, ("x", 1, None), ("y", 2, None)]
        answered = {(row.call_id, json.loads(row.message)["content"], row.problem) for row in own if row.part == "2 result"}
        found = f"found {conv}"
        assert answered == {("x", found, None), ("y", found, None), (None, found, "result without call")}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(none, items).isEmpty()
    assert language_model.score_texts(none, none).isEmpty()
    assert surrogates.replace_personal_data(none, "key").isEmpty()
    assert quality.with_statistics(none).isEmpty()


def test_a_name_may_be_very_long(spark):
    # Made-up names, one of 100,000 letters and one of as many parts.
    texts = ["Mr. A" + "b" * 100_000 + " left", "Mrs. A" + "-b" * 50_000 + " left", "Mr. O'Brien left"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(enumerate(texts), SCHEMA), secret="test").collect()
    assert len(rows) == 3
    for row in rows:
        assert row.n_replaced >= 1 and row.text != texts[row.doc_id] and row.text.endswith(" left")


def test_further_kinds_of_personal_data_keep_their_form(spark):
    # Invented persons, addresses and numbers.
    rows = [
        (1, "Dr. Anna Weber called. My name is John Smith."),
        (2, "number 123-45-6789, account DE89 3704 0044 0532 0130 00, call +49 170 1234567 now"),
        (3, "from 2001:db8:85a3::8a2e:370:7334 at 12:30:45, std::a1"),
        (4, "Herr Dr. Müller kam. Müllers Auto steht in Elm Dr. The end, the car."),
        (5, "Mr. " + "A." * 50_000),
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key")
    texts = {row.doc_id: row.text for row in found.collect()}
    assert re.fullmatch(r"Dr\. \w+ \w+ called\. My name is \w+ \w+\.", texts[1])
    assert not re.search("Anna|Weber|John|Smith", texts[1])
    form = r"number (\d{3}-\d\d-\d{4}), account (DE\d\d(?: \d{4}){4} \d\d), call (\+49 \d{3} \d{7}) now"
    new = re.fullmatch(form, texts[2]).groups()
    assert not set(new) & set(re.fullmatch(form, rows[1][1]).groups())
    account = new[1].replace(" ", "")
    assert int("".join(str(int(sign, 36)) for sign in account[4:] + account[:4])) % 97 == 1
    assert re.fullmatch(r"from [0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4} at 12:30:45, std::a1", texts[3])
    assert "2001:db8" not in texts[3]
    name = re.fullmatch(r"Herr Dr\. (\w+) kam\. (\w+)s Auto steht in Elm Dr\. The end, the car\.", texts[4])
    assert name[1] == name[2] != "Müller"
    assert texts[5] == rows[4][1]

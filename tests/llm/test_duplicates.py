"""Duplicate removal against brute-force versions, on small rows that include odd ones."""

import random

import numpy as np
import pytest
import xxhash

from txlens.llm import embeddings, lines, repeats, simhash
from txlens.llm.components import connected_components
from txlens.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, fingerprint string, part int"


def made_texts(count=60, seed=5):
    """Invented texts with exact and near copies, repeated lines, and empty, NULL and very long ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéß ") for _ in range(6)).strip() or "x" for _ in range(300)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 80))) for _ in range(count)]
    passage = " ".join(draw.choice(words) for _ in range(30))
    texts += [f"{texts[i]} {passage} end {i}" for i in range(8)] + texts[:5] + [passage, passage + "\n" + passage]
    return texts + ["", None, "short", "  \n\n ", (passage + " ") * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, text, "clash", 1) for i, text in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_suffix_array_orders_every_suffix():
    draw = np.random.default_rng(1)
    for _ in range(300):
        text = draw.integers(1, draw.integers(2, 6), draw.integers(0, 50))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda at: text[at:].tolist())


def test_repeated_passages_match_brute_force(docs):
    found = {row.doc_id: row for row in repeats.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in sorted((row.doc_id, row.text) for row in docs.collect() if row.text is not None):
        octets = text.encode()
        strings = [octets[i : i + 50] for i in range(len(octets) - 49)]
        gone = {i + k for i, string in enumerate(strings) if string in seen for k in range(50)}
        seen.update(strings)
        assert found[doc_id].kept == bytes(x for i, x in enumerate(octets) if i not in gone)
        assert found[doc_id].n_spans == sum(i - 1 not in gone for i in gone)
    assert len(found) == docs.count()


def test_repeated_passages_do_not_depend_on_the_size_of_parts(spark, docs, monkeypatch):
    def removed():
        return sorted(map(tuple, repeats.remove_repeats(docs).collect()))

    whole = removed()
    sizes = []
    deal_out = repeats._deal_out
    monkeypatch.setattr(repeats, "_deal_out", lambda parts, shares: sizes.append(parts) or deal_out(parts, shares))
    monkeypatch.setattr(repeats, "PART_BYTES", 1 << 12)
    assert removed() == whole
    octets = sum(len((row.text or "").encode()) for row in docs.collect())
    assert octets / sizes[0] <= 1 << 12


def test_simhash_groups_match_brute_force(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    expected = {row.doc_id: fingerprint(row.text) for row in docs.collect()}
    group = {doc_id: doc_id for doc_id in expected}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (expected[a] ^ expected[b]).bit_count() <= 3)
    found = simhash.near_duplicates(docs).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in found} == expected
    assert {row.doc_id: row.component_id for row in found} == group


def test_one_line_of_each_group_stays(spark):
    line = "the quick brown fox jumps over the lazy dog while nine other animals look on and wonder what it is about today"
    rows = [
        (3, f"{line}!\n\nonly here", "x", 0),
        (1, f"first\n{line}", "x", 0),
        (2, line, "x", 0),
        (4, None, "x", 0),
        (5, "", "x", 0),
        (None, "no id", "x", 0),
    ]
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "part"]
    assert {row.doc_id: row.text for row in kept.collect()} == {
        1: f"first\n{line}",
        2: "",
        3: "\nonly here",
        4: None,
        5: "",
        None: "no id",
    }


def alike_by_brute_force(texts):
    """Pairs of places in ``texts`` whose sets of 12-character shingles have a similarity of 0.8 or more."""
    sets = [{text[i : i + 12] for i in range(max(1, len(text) - 11))} for text in texts]
    pairs = [(i, j) for j in range(len(sets)) for i in range(j)]
    return [(i, j) for i, j in pairs if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]


def check_groups_of_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, line string")
    expected = connected_components(spark.createDataFrame(alike_by_brute_force(texts), "a long, b long"))
    found = {row.node: row.component for row in lines.groups_of_alike(rows, 0.8).collect()}
    assert found == {row.node: row.component for row in expected.collect()}


def test_lines_are_compared_from_every_character_on(spark):
    draw = random.Random(2)

    def words(*sizes):
        return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(size)) for size in sizes)

    short_words = words(*[8] * 8, *[2] * 9, *[8] * 6)
    long_words = words(*[9] * 9)
    texts = [short_words, short_words[:84] + "Z" + short_words[85:], long_words, long_words[:45] + "Z" + long_words[46:]]
    assert alike_by_brute_force(texts) == [(0, 1)]
    odd = [text for text in dict.fromkeys(made_texts()) if text]
    check_groups_of_lines(spark, texts + odd + ["a\rb" * 40, "a\rb" * 40 + "!", "\u65e5\u672c\U0001f600" * 50, "short?"])


def test_alike_lines_are_found_in_a_family_with_one_frame(spark):
    draw = random.Random(4)
    frame = "thank you for the order that you placed in our shop today, it will be sent to the address of "
    names = ["".join(draw.choice("abcdefghijklmnop") for _ in range(18)) for _ in range(300)]
    texts = [f"{frame}{name}{end}" for name in names for end in (".", "!")]
    assert len(alike_by_brute_force(texts)) == 300
    check_groups_of_lines(spark, texts)


def test_lines_with_only_a_passage_in_common_are_seldom_compared(spark, monkeypatch):
    draw = random.Random(5)

    def words(size):
        return "".join(draw.choice("abcdefghijklmnop ") for _ in range(size))

    passage = words(200)
    texts = [f"{words(90)}{passage}" for _ in range(200)]
    compared, stage = [], lines.stage

    def counted(df, label):
        staged = stage(df, label)
        if label == "line-pairs":
            compared.append(staged.count())
        return staged

    monkeypatch.setattr(lines, "stage", counted)
    check_groups_of_lines(spark, texts + [f"{texts[0]}!"])
    assert max(compared) < 3000, compared


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(6, 12))
    vectors = [(centers[i % 6] + draw.normal(scale=0.25, size=12)).tolist() for i in range(90)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 12, [float("nan")] * 12, [1.0], []]
    rows = [(i, vector, None if i % 31 == 30 else i % 2) for i, vector in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {row.vec_id: row.n_links for row in found.collect()}
    for i, a, label in rows:
        count = 0
        for j, b, other in rows:
            if i != j and a and b and len(a) == len(b) and label is not None and label == other:
                size = np.linalg.norm(a) * np.linalg.norm(b)
                count += bool(size > 0 and np.dot(a, b) / size >= 0.93)
        assert links[i] == count, i


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert {row.node: row.component for row in found.collect()} == expected


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(none).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert lines.drop_repeated_lines(none).isEmpty()
    assert embeddings.near_duplicates(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    ).isEmpty()


def test_documents_may_have_any_columns(spark):
    line = "one line that two documents have in common, word for word"
    rows = [(1, f"{line}\nfirst", 1, 2, 3, 4), (2, f"{line}\nsecond", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int, from_id int, from_hash int, docs int")
    kept = sorted(map(tuple, lines.drop_repeated_lines(docs).collect()))
    assert kept == [rows[0], (2, "second", *rows[1][2:])]

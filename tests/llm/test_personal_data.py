import random
import re

import numpy as np

from pmcast.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_rules(text):
    found = [
        (m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if holds(kind, m.group())
    ]
    return [pii.Span(k, start, end) for start, k, end in sorted(found)]


def test_rules_equal_plain_patterns():
    draw = random.Random(5)
    parts = ["1", "23", ".", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "4111111111111111", "255", "256", "\n", "é", "_"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(40)))
        assert pii.rule_spans(text) == plain_rules(text), text


def test_long_rows_of_digits_and_letters_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1 " * 100_000, "+" + "1 " * 100_000):
        assert pii.rule_spans(text) == []


def made_up_texts(n, seed):
    """Sentences around invented addresses and numbers."""
    draw = random.Random(seed)
    words = "der the river went over small hills and back to town in order".split()
    for i in range(n):
        card = "4" + "".join(draw.choice("0123456789") for _ in range(14))
        card += next(d for d in "0123456789" if luhn(card + d))
        item = (
            f"u{draw.randrange(99)}.x@mail{i % 9}.example.org",
            ".".join(str(draw.randrange(1, 255)) for _ in range(4)),
            card,
            f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}",
            f"lot {draw.randrange(10**9, 10**10)}x",
        )[i % 5]
        yield " ".join(draw.choices(words, k=9)) + f" {item} " + " ".join(draw.choices(words, k=9))


def test_other_spellings_are_added_and_plain_text_left_alone(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts(3000, 1))]
    judge = pii.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    held = {
        "they went to call 415 555 2671 and back": "415 555 2671",
        "write to u5.x at mail3 dot example dot org and back": "u5.x at mail3 dot example dot org",
        "over the hills 4111.1111.1111.1111 and back": "4111.1111.1111.1111",
    }
    for text, wanted in held.items():
        assert [text[s.start : s.end] for s, _ in judge.added(text, pii.rule_spans(text))] == [wanted]
    for text in ("in 1999 and 2004 the town", "key 3fa94c12345678900aa", "at the dot of ten", "", "4111.1111.1111.1112x"):
        assert judge.added(text, []) == []
    wrong = sum(bool(judge.added(t, pii.rule_spans(t))) for t in made_up_texts(1000, 2))
    assert wrong <= 5


def test_documents_with_odd_rows(spark):
    rows = [(1, "a@b.co, 1.2.3.4", 9), (1, "a@b.co, 1.2.3.4", 9), (None, "é +1 (415) 555-2671", 9), (3, None, 9), (4, "", 9), (5, "x" * 50_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = pii.find_personal_data(docs, None).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [(s.kind, s.start, s.end, s.rule) for s in by_id[1].spans] == [("email", 0, 6, True), ("ip", 8, 15, True)]
    assert by_id[1].redacted == "[EMAIL], [IP]"
    assert by_id[None].redacted == "é [PHONE]"
    assert by_id[3].redacted == by_id[4].redacted == "" and by_id[5].redacted == "x" * 50_000
    empty = docs.where("false")
    assert pii.fit(empty) is None and pii.find_personal_data(empty, None).count() == 0


def test_trees_learn_a_rule_of_two_features():
    from pmcast.llm.boosted_trees import BoostedTrees

    x = np.random.default_rng(1).random((4000, 5))
    y = ((x[:, 0] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    trees = BoostedTrees(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97

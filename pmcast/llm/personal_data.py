"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Strict rules find the usual spellings; what they find always counts.  For the rest, generators propose
every span that might be one, overlapping and with many wrong ones: parts of long rows of digits, numbers
without a leading plus, addresses that spell out "at" and "dot".  Boosted trees judge each by its format
and surroundings, and spans above their kind's threshold are added.

The trees learn from the corpus itself.  What the rules find in a bounded sample of documents is right,
as it stands and rewritten in other spellings in the same place; all other proposals there are wrong.
Thresholds come from documents kept aside: the lowest, but at least ``LEAST_CHANCE``, at which
``PRECISION`` of a kind's proposals are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import text_array
from pmcast.llm.boosted_trees import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 20_000
SAMPLE_SPANS = 30_000
PRECISION = 0.99
LEAST_CHANCE = 0.8

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A look-behind keeps the search linear in long rows of digits; the leftmost match starts there anyway.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBERS = re.compile(r"[0-9]++(?:[ ().-]{1,3}[0-9]++)*+")
DIGITS = re.compile(r"[0-9]+")
AT = re.compile(r"\s?[(\[{<]\s?at\s?[)\]}>]\s?|\sat\s|@", re.IGNORECASE)
SPELLED = re.compile(r"[a-z0-9-]{1,63}(?:(?:\s?[(\[{<]\s?dot\s?[)\]}>]\s?|\sdot\s|\.)[a-z0-9-]{1,63}){1,5}", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
MOST_GROUPS = 8

# Words that often stand before a number or address of a kind, or of none.
HINTS = (
    {"email", "mail", "contact", "write", "correo", "courriel"},
    {"ip", "host", "server", "address", "from", "ping", "client"},
    {"card", "visa", "mastercard", "credit", "debit", "karte", "carte", "tarjeta"},
    {"phone", "tel", "call", "fax", "mobile", "telefon", "cell", "sms"},
    {"version", "v", "isbn", "order", "id", "no", "number", "invoice", "section", "token", "key", "password"},
)


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the strict rules find, by start and kind: leftmost matches that don't overlap within a kind."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append(Span(0, start, done))
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(Span(1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(len, DIGITS.findall(m.group()))) <= 15:
            found.append(Span(3, m.start(), m.end()))
    return sorted(found, key=lambda s: (s.start, s.kind))


def proposals(text: str) -> list[Span]:
    """Every span that might be personal data; they overlap, and most are none."""
    found = []
    for m in NUMBERS.finditer(text):
        groups = [(m.start() + a, m.start() + b) for a, b in (g.span() for g in DIGITS.finditer(m.group()))]
        for i, (start, _) in enumerate(groups):
            if start and text[start - 1].isalpha():
                continue  # a number that touches letters is part of a name or key
            count = 0
            for j in range(i, min(i + MOST_GROUPS, len(groups))):
                count += groups[j][1] - groups[j][0]
                if count > 19:
                    break
                end = groups[j][1]
                if text[end : end + 1].isalpha():
                    continue
                if j - i == 3 and count <= 12 and text[start:end].count(".") == 3:
                    found.append(Span(1, start, end))
                if count >= 13:
                    found.append(Span(2, start, end))
                if 9 <= count <= 15:
                    opened = start - 1 if start and text[start - 1] == "(" and ")" in text[start:end] else start
                    found.append(Span(3, opened - 1 if opened and text[opened - 1] == "+" else opened, end))
    for m in AT.finditer(text):
        near = text[max(0, m.start() - 64) : m.start()]
        length = len(near) - len(near.rstrip(LOCAL))
        rest = SPELLED.match(text, m.end()) if length else None
        if rest:
            found.append(Span(0, m.start() - length, rest.end()))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span, as numbers."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 3]
    groups = DIGITS.findall(own)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    words = [w.lower() for w in WORD.findall(before)][-3:]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        len(own), len(digits), len(groups), sizes[0], sizes[-1], min(sizes), max(sizes), len(set(sizes)),
        *(own.count(c) for c in " -.("), own.startswith("+"), "@" in own,
        own.lower().count("dot"), own[-3:].isalpha(),
        int(digits[:1] or 0), bool(digits) and luhn(digits), sum(len(g) <= 3 and int(g) <= 255 for g in groups[:4]) == 4,
        *(any(w in hint for w in words) for hint in HINTS),
        before[-1:].isalnum(), before[-1:] in tuple("+-./="), any(c.isdigit() for c in before[-3:]),
        after[:1].isalnum(), after[:1] in tuple("-/=@"), any(c.isdigit() for c in after),
    ]


def respelled(own: str, kind: int) -> list[str]:
    """Other usual spellings of an item, which the strict rules don't find."""
    groups = DIGITS.findall(own)
    if kind == 0:
        local, domain = own.split("@")
        return [local + at + domain.replace(".", dot) for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))]
    if kind == 2:
        digits = "".join(groups)
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    if kind == 3:
        national = own[1 + len(groups[0]) :].strip(" .-")
        return [own[1:], "-".join(groups), ".".join(groups), *([national, " ".join(groups[1:])] if groups[2:] else [])]
    return []


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """Described spans of a text and whether they are right, respelled items in their place included."""
    rules = rule_spans(text)
    right = set(rules)
    for span in proposals(text):
        yield describe(text, span), span in right
    for kind, start, end in rules:
        for other in respelled(text[start:end], kind):
            a = max(0, start - 40)
            near = text[a:start] + other + text[end : end + 40]
            wanted = Span(kind, start - a, start - a + len(other))
            for span in proposals(near):
                if span.start < wanted.end and wanted.start < span.end:
                    if span == wanted or (span.start, span.end) != wanted[1:]:
                        yield describe(near, span), span == wanted
        if kind == 2:  # the same number with a wrong check digit is no card
            a = max(0, start - 40)
            near = text[a : end - 1] + str((int(text[end - 1]) + 1) % 10) + text[end : end + 40]
            yield from ((describe(near, span), False) for span in proposals(near) if span.kind == 2)


@dataclass(frozen=True)
class Judge:
    """Fitted trees, and for each kind the probability from which a proposal counts."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def added(self, text: str, rules: list[Span]) -> list[tuple[Span, float]]:
        """Proposals that count and overlap neither the rules' spans nor a likelier proposal."""
        free = _Taken(rules)
        spans = [s for s in proposals(text) if free.fits(s)]
        if not spans:
            return []
        chances = self.trees.probability(np.array([describe(text, s) for s in spans], dtype=float))
        good = [(s, float(p)) for s, p in zip(spans, chances, strict=True) if p >= self.thresholds[s.kind]]
        kept = []
        for span, chance in sorted(good, key=lambda g: (-g[1], g[0].start - g[0].end, g[0])):
            if free.fits(span):
                free.take(span)
                kept.append((span, chance))
        return kept


class _Taken:
    """Places of a text that spans cover; a span covers few, so looking each up is cheap."""

    def __init__(self, spans: list[Span]):
        self.places: set[int] = set()
        for span in spans:
            self.take(span)

    def take(self, span: Span) -> None:
        self.places.update(range(span.start, span.end))

    def fits(self, span: Span) -> bool:
        return self.places.isdisjoint(range(span.start, span.end))


def _may_hold(texts: pa.Array) -> np.ndarray:
    """Rows with a digit, an at sign or a spelled-out dot; all others hold nothing."""
    return np.flatnonzero(pc.match_substring_regex(texts, r"[0-9@]|(?i:\bdot\b)").to_numpy(zero_copy_only=False))


def fit(docs: DataFrame, text_col: str = "text", docs_seen: int = SAMPLE_DOCS, spans_seen: int = SAMPLE_SPANS) -> Judge | None:
    """Trees and thresholds from about ``docs_seen`` documents and at most ``spans_seen`` proposals in them.

    Both are drawn by hash.  None if the sample has too few right or wrong proposals to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_array(batch, "text")
            found = [(i, x, y) for i in _may_hold(texts).tolist() for x, y in examples(texts[i].as_py())]
            if found:
                rows, x, y = zip(*found, strict=True)
                draw = batch.column("draw").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([draw, pa.array(x, pa.list_(pa.float64())), pa.array(y)], ["draw", "x", "y"])

    rows = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(text_col), F.lit(11)).alias("draw")).where("text is not null")
    share = docs_seen / max(docs.count(), 1)
    drawn = rows.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003)
    spans = drawn.mapInArrow(run, "draw long, x array<double>, y boolean").distinct()
    seen = spans.orderBy(F.xxhash64("x", "draw"), "draw", "x", "y").limit(spans_seen).collect()
    x = np.array([r["x"] for r in seen], dtype=float)
    y = np.array([r["y"] for r in seen], dtype=float)
    aside = np.array([r["draw"] // 1_000_003 % 4 == 0 for r in seen], dtype=bool)
    if min(y[~aside].sum(), (1 - y[~aside]).sum()) < 10:
        return None
    trees = BoostedTrees(x[~aside], y[~aside])
    chances, thresholds = trees.probability(x[aside]), np.full(len(KINDS), np.inf)
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[aside][:, kind])
        own = own[np.argsort(-chances[own], kind="stable")]
        good = np.flatnonzero(np.cumsum(y[aside][own]) >= PRECISION * np.arange(1, len(own) + 1))
        if len(own) >= 20 and len(good):
            thresholds[kind] = max(chances[own[good[-1]]], LEAST_CHANCE)
    return Judge(trees, thresholds)


def find_personal_data(docs: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, ``spans`` by start and kind, and ``redacted``, the text with each span's kind in its place.

    A span has its kind, start and end in code points, whether a strict rule found it, and its probability
    (1 for rules).  Without a judge there are only the rules' spans.  Null texts count as empty; repeated rows
    and null ids keep their rows; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(judge)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("rule", pa.bool_()), ("chance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_array(batch, "text")
            spans: list[list[tuple]] = [[]] * len(texts)
            changed: dict[int, str] = {}
            for i in _may_hold(texts).tolist():
                text = texts[i].as_py()
                rules = rule_spans(text)
                found = [(s, True, 1.0) for s in rules]
                if sent.value is not None:
                    found += [(s, False, p) for s, p in sent.value.added(text, rules)]
                found.sort(key=lambda f: (f[0].start, f[0].kind))
                if found:
                    spans[i] = [(KINDS[s.kind], s.start, s.end, rule, p) for s, rule, p in found]
                    changed[i] = redact(text, [f[0] for f in found])
            if changed:
                mask = np.zeros(len(texts), dtype=bool)
                mask[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind)), texts], ["doc_id", "spans", "redacted"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long,rule:boolean,chance:double>>, redacted string"
    )


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping ones, the first names all."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]

"""The template that a host's pages were printed from, deduced from the tokens they share.

Tokens that occur equally often on every page of a host form an equivalence class: a template prints
them together, while the data in its slots differ from page to page.  A class counts if it has enough
tokens and pages.  Of its tokens, those count that keep their neighbours in the class on all pages.
Classes are nested: all that a class prints must lie in one slot of the class around it, the same on
all pages; others are chance or copied text.

Pages with equal tokens must be given once, so that copies of an article don't look like a template.
Occurrence vectors are compared by a hash that partial aggregates add up, so no task holds the pages
of a host, however many it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmcast.llm.arrays import mix

#: Distinct pages that must hold a class, and their share of the host's.
MIN_PAGES = 3
MIN_SHARE = 0.5
#: Tokens that a class must have.
MIN_TOKENS = 3
#: Template tokens that are sent to every task (24 bytes each); with more, templates are joined by host instead.
SENT_TOKENS = 500_000

#: Both ends of a page are tokens of the outermost class.
START, END = 1, 2
#: The slot of a class that isn't nested on some page.
TORN = -1


def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pages (``host``, ``page``, ``tokens``) every distinct token with a hash of the page and its count there."""
    for batch in batches:
        lists = batch.column("tokens")
        tokens = lists.flatten().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        for end in (START, END):
            tokens = np.append(tokens, np.full(len(lists), end, np.int64))
            rows = np.append(rows, np.arange(len(lists)))
        order = np.lexsort((tokens, rows))
        tokens, rows = tokens[order], rows[order]
        first = np.flatnonzero(np.r_[True, (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])]) if len(rows) else rows
        counts = np.diff(np.r_[first, len(rows)]).astype(np.uint64)
        pages = batch.column("page").to_numpy(zero_copy_only=False).view(np.uint64)[rows[first]]
        marks = mix(pages ^ mix(counts)).view(np.int64)
        hosts = batch.column("host").take(pa.array(rows[first]))
        yield pa.RecordBatch.from_arrays([hosts, pa.array(tokens[first]), pa.array(marks)], ["host", "token", "mark"])


def equivalence_classes(pages: DataFrame) -> DataFrame:
    """Tokens of each host's large and frequent classes: ``host``, ``token``, ``vector`` (the class), ``pages``."""
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= MIN_PAGES)
    found = (
        pages.mapInArrow(count_occurrences, "host string, token long, mark long")
        .groupBy("host", "token")
        .agg(F.bit_xor("mark").alias("vector"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= MIN_PAGES)
        .join(sizes, "host")
        .where(F.col("pages") >= MIN_SHARE * F.col("held"))
    )
    alike = F.count(F.lit(1)).over(Window.partitionBy("host", "vector"))
    return found.withColumn("alike", alike).where(F.col("alike") >= MIN_TOKENS).select("host", "token", "vector", "pages")


def arrangement(tokens: list[int], classes: Mapping[int, tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """How one page arranges the classes' tokens: each with its neighbours in the class, and the class's slot.

    ``classes`` maps tokens to their class and its number of pages.  Neighbours are taken in a ring, so that
    classes that a page repeats look like those it prints once.  A slot is named by the token before it in
    the nearest class around that is on more pages.
    """
    members = defaultdict(list)
    for t in tokens:
        if t in classes:
            members[classes[t][0]].append(t)
    left = {c: len(ring) for c, ring in members.items()}
    slots: dict[int, int] = {}
    latest: dict[int, int] = {}
    begun: list[tuple[int, int]] = []  # classes with tokens still to come, outermost first
    for t in tokens:
        if t not in classes:
            continue
        c, pages = classes[t]
        if c not in slots:
            slots[c] = next((latest[outer] for outer, held in reversed(begun) if held > pages), 0)
            begun.append((c, pages))
        elif slots[c] != TORN:
            while begun[-1][0] != c:  # a class that began inside this one goes on in its next slot
                slots[begun.pop()[0]] = TORN
        latest[c] = t
        left[c] -= 1
        if not left[c] and slots[c] != TORN:
            begun.pop()
    return [
        (t, before, after, slots[c])
        for c, ring in members.items()
        for t, before, after in zip(ring, ring[-1:] + ring[:-1], ring[1:] + ring[:1], strict=True)
    ]


def with_template(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rows with the ``tokens`` of their ``host`` gathered in ``template``; null if it has none.

    A host's list is at most about twice as long as its pages on average, as each token is on half of them.
    """
    tokens = tokens.checkpoint()
    by_host = tokens.groupBy("host").agg(F.collect_list(F.struct(*[c for c in tokens.columns if c != "host"])).alias("template"))
    return rows.join(F.broadcast(by_host) if tokens.count() <= SENT_TOKENS else by_host, "host", "left")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``token`` of all that templates print, from distinct pages: ``host``, ``page``, ``tokens``."""
    pages = pages.checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, dict[int, tuple[int, int]]] = {}
            rows, places = [], []
            for row, host in enumerate(batch.column("host").to_pylist()):
                if host not in known:
                    template = batch.column("template")[row].as_py() or ()
                    known[host] = {t["token"]: (t["vector"], t["pages"]) for t in template}
                found = arrangement([START, *batch.column("tokens")[row].as_py(), END], known[host]) if known[host] else []
                places += found
                rows += [row] * len(found)
            columns = np.array(places, np.int64).reshape(-1, 4).T
            hosts = batch.column("host").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([hosts, *map(pa.array, columns)], ["host", "token", "before", "after", "slot"])

    def steady(column: str):
        return F.min(column) == F.max(column)

    placed = with_template(pages, equivalence_classes(pages)).select("host", "tokens", "template")
    return (
        placed.mapInArrow(run, "host string, token long, before long, after long, slot long")
        .groupBy("host", "token")
        .agg((steady("before") | steady("after")).alias("ordered"), (steady("slot") & (F.min("slot") != TORN)).alias("nested"))
        .where("ordered AND nested")
        .select("host", "token")
    )

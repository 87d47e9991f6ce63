"""Quality rules for documents, with lines that many documents of a host share.

Everything here is DataFrame expressions: words, repeated lines and repeated
word windows are counted inside the row, and only line hashes are shuffled.

A line is *boilerplate* on a host when more than ``max_documents`` documents and more than
``max_share`` of all documents there hold it, where documents with the same lines count once,
so that copies of an article don't look like a template.  The share keeps short headings and
common phrases of large hosts.  A document that has too few of its words
outside boilerplate lines is rejected.

What is boilerplate in a document depends on its host and lines alone.  It is looked
up by a hash of them, so ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \\t-\\r]+"
GAP = r"[ \\t-\\r]+"
#: Gaps other than a single space.
WIDE_GAP = r"[ \\t-\\r]{2,}|[\\t-\\r]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOCUMENTS = 20
MAX_SHARE = 0.05
MIN_LEFT_SHARE = 0.3
#: Rows of a table that is sent to every task; with more, it is joined by a shuffle.
SENT_ROWS = 250_000


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and repeated words.

    A repeated word lies in a window of three words that the document holds
    at least twice.  Windows are compared by hash: each becomes a long with the
    window's position in its low bits, so that one sort puts equal ones side by side.
    A null text counts as empty: all counts are zero.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        *[F.col(c) for c in keep],
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    )
    words = (
        rows.withColumns({
            "_words": F.expr(f"array_remove(split(_text, '{GAP}'), '')"),
            "_lines": F.expr(f"filter(split(_text, '\\n'), l -> l rlike '{WORD}')"),
        })
        .withColumns({
            "word_chars": F.expr("cast(char_length(array_join(_words, '')) as long)"),
            "n_symbols": F.expr(f"cast(regexp_count(_text, '{SYMBOLS}') as long)"),
            "_n": F.size("_words"),
            "_bits": F.expr("length(bin(size(_words)))"),
        })
        .drop("_text")
    )
    hashes = F.expr(
        """if(_n < 4, cast(array() as array<bigint>), transform(sequence(0, greatest(_n, 3) - 3),
           i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits)))"""
    )
    # Most texts repeat no window; only the others are sorted.
    windows = F.expr(
        """if(size(array_distinct(_hashes)) = size(_hashes), cast(array() as array<bigint>),
           sort_array(transform(_hashes, (x, i) -> x | i)))"""
    )
    twice = F.expr(
        """filter(_windows, (x, k) -> coalesce(shiftright(x, _bits) = shiftright(get(_windows, k - 1), _bits), false)
           or coalesce(shiftright(x, _bits) = shiftright(get(_windows, k + 1), _bits), false))"""
    )
    covered = F.expr(
        """aggregate(transform(_places, (p, k) -> least(3L, coalesce(get(_places, k + 1) - p, 3L))), 0L, (a, x) -> a + x)"""
    )
    return (
        words.withColumn("_hashes", hashes)
        .withColumn("_windows", windows)
        .withColumn("_places", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.expr("shiftleft(1L, _bits) - 1L")))))
        # Filters on the counts would be pushed below them and work them out again for every word;
        # they stay above a generator.
        .select("doc_id", *keep, F.inline(F.array(F.struct(
            F.col("_n").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        ))))
    )


def base_failed(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT) -> Column:
    """Whether the counts of ``text_counts`` show too short or too repetitive a text."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def line_hashes(text_col: str = "text", host_col: str = "source") -> Column:
    """Hash, over host and line, and words of each line with a word.

    Lines are compared in lower case with white space collapsed.
    """
    return F.expr(
        f"""transform(
            array_remove(transform(split(coalesce({text_col}, ''), '\\n'), l -> {_CLEAN}), ''),
            l -> struct({_hash("l", host_col)} as line,
                        cast(octet_length(l) - octet_length(replace(l, ' ', '')) + 1 as long) as words))"""
    )


_CLEAN = f"trim(regexp_replace(l, '{WIDE_GAP}', ' '))"


def _hash(line: str, host_col: str) -> str:
    return f"xxhash64(coalesce(cast({host_col} as string), ''), lower({line}))"


def host_hash(host_col: str = "source") -> Column:
    return F.xxhash64(F.coalesce(F.col(host_col).cast("string"), F.lit("")))


def document_hash() -> Column:
    """Equal for documents of one host with the same lines; from ``lines``, as ``line_hashes`` gives them."""
    return F.xxhash64(F.array_sort("lines.line"))


def _sent(table: DataFrame) -> DataFrame:
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def boilerplate(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """Hashes of the boilerplate lines of each ``document`` that has any, as ``shared``.

    ``documents`` has the columns ``host``, ``document`` and ``lines``.  Lines are counted after copies are
    brought together, combined before each shuffle, so a line that most documents share costs
    no task more than others.
    """
    hosts = documents.select("host", "document").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    held = documents.select("host", "document", F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    often = held.groupBy("host", "line").count().where(F.col("count") > max_documents)
    common = often.join(_sent(hosts), "host").where(F.col("count") > max_share * F.col("n")).select("line")
    return _sent(held.join(_sent(common), "line").groupBy("document").agg(F.collect_list("line").alias("shared")))


def _with_boilerplate(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``boilerplate_words``, ``boilerplate_lines`` and ``line_words``, the words of all lines."""
    words = "aggregate({}.words, 0L, (a, x) -> a + x)"
    return (
        documents.join(found, "document", "left")
        .withColumn("_held", F.expr("filter(lines, l -> array_contains(shared, l.line))"))
        .withColumns({
            "boilerplate_words": F.expr(words.format("_held")),
            "boilerplate_lines": F.size("_held").cast("long"),
            "line_words": F.expr(words.format("lines")),
        })
    )


def depleted(min_left_share: float = MIN_LEFT_SHARE) -> Column:
    """Whether too few of a document's words are left outside boilerplate lines."""
    return F.col("line_words") - F.col("boilerplate_words") < min_left_share * F.col("line_words")


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_left_share: float = MIN_LEFT_SHARE,
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """Counts and verdict for every document.

    ``kept`` is false for documents that fail the base rules or keep less than
    ``min_left_share`` of their words outside boilerplate lines.
    """
    lines = line_hashes(text_col, host_col).alias("lines")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), host_hash(host_col).alias("host"), lines)
    # Counts and hashes are a small part of the texts; stored once, they serve all that follows.
    counted = text_counts(rows, "doc_id", "text", "host", "lines").withColumn("document", document_hash()).checkpoint()
    return (
        _with_boilerplate(counted, boilerplate(counted, max_documents, max_share))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~depleted(min_left_share))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "boilerplate_words", "boilerplate_lines",
        )
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` whose document ``judge`` keeps, their texts without boilerplate lines.

    The base rules are applied where a row is read.  Boilerplate is sent to every task if there
    is little, so texts are not shuffled for it.
    """
    lines = line_hashes(text_col, host_col).alias("lines")
    found = boilerplate(docs.select(host_hash(host_col).alias("host"), lines).select("host", "lines", document_hash().alias("document")).checkpoint())
    whole = docs.select(F.col(id_col), F.col(text_col), lines, F.struct("*").alias("_row"))
    good = text_counts(whole, id_col, text_col, "_row", "lines").where(~base_failed()).withColumn("document", document_hash())
    left = F.expr(
        f"""if(shared is null, _row.{text_col}, array_join(filter(split(_row.{text_col}, '\\n'),
            l -> not array_contains(shared, {_hash(_CLEAN, f"_row.{host_col}")})), '\\n'))"""
    )
    return _with_boilerplate(good, found).where(~depleted()).select(F.col("_row").withField(text_col, left).alias("_row")).select("_row.*")

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from pmcast.llm import phrases


def plain_collocations(rows, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, held in counts.items():
        known = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in known.items():
            longer = [b for q, b in known.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (held[p[:k]] + held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def found(spark, rows, least, limit, parts=3):
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, n int").repartition(parts)
    return sorted(tuple(r) for r in phrases.find_collocations(docs, least=least, limit=limit).collect())


def test_equals_plain_count(spark):
    draw = random.Random(2)
    words = ["New", "york", "CITY", "é", "of", "the", "a", "b", "c1", "İ", "x_"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ? ", "\r\n"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60)))
        rows += [(text, ["en", "de", None][i % 3])] * draw.choice([1, 1, 1, 9])
    rows += [("spam " * 5000, "en"), ("one two three four " * 800, "de"), (None, "en"), ("", "fr"), (" . ", "de")]
    for least, limit in ((3, 50), (30, 2000)):
        assert found(spark, rows, least, limit) == plain_collocations(rows, least, limit)


def test_copies_share_chunks(spark):
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("abcdef", k=4)) for _ in range(3000))
    docs = spark.createDataFrame([(text, "en")] * 40, "text string, lang string").repartition(5)
    chunks = phrases.parse(docs).collect()
    assert len(chunks) < 200
    assert sum(r.words * r.times for r in chunks) == 40 * 3000


def test_phrases_are_passed_on_once_a_core(spark):
    texts = [(" ".join(f"w{(i * k) % 7}" for i in range(400)), "en") for k in range(1, 60)]
    chunks = phrases.parse(spark.createDataFrame(texts, "text string, lang string")).repartition(40)
    marked = spark.sparkContext.broadcast(np.full(phrases.TABLE_BITS // 8, 255, dtype=np.uint8))
    found = phrases._find_phrases(chunks.select("*", F.xxhash64("lang").alias("tongue")), marked)
    distinct = found.select("lang", "phrase").distinct().count()
    assert 0 < found.count() <= distinct * spark.sparkContext.defaultParallelism


def test_no_rows(spark):
    assert found(spark, [], 1, 10, 1) == []
    assert found(spark, [(None, None), ("", "en")], 1, 10, 1) == []

"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pmcast.llm import decontaminate, language_id, language_model, packing, pages, quality, quality_model, repeats, sharding, simhash

ODD_TEXTS = [None, "", " \n\t ", "word", "éè ê", "a" * 5000, "same words again " * 300]


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [made_up_text(rng, rng.randint(5, 200)) for _ in range(60)]
    passage = made_up_text(rng, 60)
    for i in range(0, 40, 4):
        out[i] = out[i][: len(out[i]) // 2] + passage + out[i + 1]
    near = out[7].split()
    out += [out[3], out[3], " ".join([*near[:-1], "changed"]), *ODD_TEXTS]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns beside id and text have names that operators use themselves.
    rows = [(i, t, f"s{i % 3}", 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, bucket int, gram string").repartition(5)


def empty(docs):
    return docs.where("false")


def test_repeats_equal_a_scan_of_all_strings(docs, texts):
    seen, wanted = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[k : k + repeats.SPAN] for k in range(len(data) - repeats.SPAN + 1)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + repeats.SPAN] = b"\1" * repeats.SPAN
        seen.update(strings)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        wanted[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert found == wanted
    assert sum(w[1] for w in wanted.values()) > 1000
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_refined_buckets_are_equal_strings():
    data = np.frombuffer(b"abcabcabcabcabcabcabcabcabcabcabcabc" * 4 + b"xyz" * 9, dtype=np.uint8)
    buckets, strings = repeats.refine(data, 50), [data.tobytes()[i : i + 50].ljust(50, b"\0") for i in range(len(data))]
    assert len(set(zip(buckets.tolist(), strings, strict=True))) == len(set(strings)) == len(set(buckets.tolist()))


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = {r["doc_id"]: r for r in simhash.group_near_duplicates(docs).collect()}
    assert found.keys() == texts.keys()
    prints = {i: r["fingerprint"] % (1 << 64) for i, r in found.items()}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least != label[a]
            label[a] = least
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert simhash.group_near_duplicates(empty(docs)).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (made_up_text(rng, 80) for _ in range(4))
    rows = [(5, a), (5, a), (None, a), (5, b), (None, c), (None, c), (7, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"]) for r in simhash.group_near_duplicates(docs).collect()}
    assert found == {(5, 5), (None, 5), (None, None), (7, 3), (3, 3)}
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(5, a), (5, b), (None, c), (3, d)])


def test_grid_joins_all_fingerprints_within_reach():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for bits in range(1, 5):
        flips = np.array([sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in base], dtype=np.uint64)
        for a, b in zip(base, base ^ flips, strict=True):
            cell, owner = simhash.cells(np.array([a, b]))
            assert set(cell[owner == 0].tolist()) & set(cell[owner == 1].tolist())


def test_packing_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cut = packing.pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=128, with_ids=True).checkpoint()
    rows = packing.pack(cut, 128).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 128 for r in own[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 128
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 128 + 1


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = [1, 1, 2]
    assert packing.plan(counts)[0] == ([6, 2, 2], 1)  # greedy alone would stop at 6 + 3


def test_shards_hold_near_equal_sizes_without_gaps(docs, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes, slots = Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert sharding.assign_shards(empty(docs)).count() == 0


def test_rule_counts_equal_a_plain_count(docs, texts):
    for r in quality.judge(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge(empty(docs)).count() == 0


def test_documents_of_shared_lines_are_rejected_and_copies_are_not(spark):
    rng = random.Random(8)
    shared = [made_up_text(rng, 20) for _ in range(40)]
    article = "\n".join(made_up_text(rng, 30) for _ in range(4))
    rows = [(i, "\n".join(rng.sample(shared, 6))) for i in range(200)]
    rows += [(1000 + i, article) for i in range(100)] + [(2000, shared[0] + "\n" + made_up_text(rng, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("host"))
    kept = {r["doc_id"] for r in quality.judge(docs).where("kept").collect()}
    assert kept == {i for i, _ in rows if i >= 1000}
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == kept


def test_documents_of_a_fixed_template_are_rejected(spark):
    rng = random.Random(10)
    rows = []
    for host in range(4):
        fixed = [made_up_text(rng, 12) for _ in range(10)]
        rows += [(1000 * host + i, "\n".join([*fixed, made_up_text(rng, 9), made_up_text(rng, 9)]), f"h{host}") for i in range(60)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["boilerplate_lines"], r["boilerplate_words"], r["kept"]) for r in found} == {(10, 120, False)}


def test_kept_texts_lose_boilerplate_lines_only(spark):
    rng = random.Random(11)
    own = [[made_up_text(rng, 40), "", "  " + made_up_text(rng, 40)] for _ in range(30)]
    rows = [(None, "\n".join([" Read  OUR rules", *lines, "read our rules"])) for lines in own] + [(1, "\n".join([*own[0], "More"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("host"))
    found = sorted(r["text"] for r in quality.keep_good(docs).collect())
    assert found == sorted(["\n".join(lines) for lines in own] + [rows[-1][1]])


def test_benchmark_items_are_found_and_nothing_else(spark, docs):
    rng = random.Random(9)
    items = [(i, made_up_text(rng, 12 + i)) for i in range(20)] + [(90, "two words"), (91, None), (92, "")]
    held = [(500 + i, made_up_text(rng, 30) + "\n" + t.upper() + "\t" + made_up_text(rng, 9)) for i, t in items[:20]]
    near = items[19][1].split()
    held.append((600, " ".join([made_up_text(rng, 5), *near[:-1], "other"])))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(held, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(rows, benchmark).collect()}
    assert found == {(500 + i, i) for i in range(20)} | {(600, 19)}
    left = {r["doc_id"] for r in decontaminate.without_benchmark(rows, benchmark).collect()}
    assert left == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_language_model_counts_and_gain(docs, texts):
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 4 != 0).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if i % 4 for w in own)
    total = counts.total() + len(counts) + 1
    for i, own in words.items():
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in own))
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert rows[i]["score"] < 0


def test_language_model_with_null_and_repeated_ids(spark):
    rows = [(1, "one zeta eta"), (1, "one zeta eta"), (1, "theta two two"), (None, "one iota"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = language_model.score_documents(docs, F.col("doc_id") < 5).collect()
    counts = Counter(w for i, t in rows if i for w in [*(t or "").split(), None])
    total = counts.total() + len(counts) + 1

    def expected(i, text):
        own = [*(text or "").split(), None]
        return (i or 0, len(own), sum(counts[w] > 0 for w in own), round(float(sum(np.log10((counts[w] + 1) / total) for w in own)), 6))

    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found)
    assert got == sorted(expected(*row) for row in rows)


def test_network_scores_like_one_step_at_a_time():
    rng = np.random.default_rng(3)
    edges = np.array([0, 1, 5, 9])
    model = language_model.RecurrentModel(edges, np.arange(9))
    model.fit(rng.integers(0, 9, 3000))
    texts = [[*rng.integers(1, 9, n), 0] for n in (0, 1, 7, 90)]
    w, n = {k: v.astype(float) for k, v in model.w.items()}, model.hidden

    def log_softmax(x, at):
        return x[at] - np.log(np.exp(x).sum())

    plain = []
    for text in texts:
        h, last, total = np.zeros(n), 0, 0.0
        for word in text:
            x, u = w["seen"][last], h @ w["again"]
            keep, use = (1 / (1 + np.exp(-(x[k : k + n] + u[k : k + n]))) for k in (0, n))
            h = keep * h + (1 - keep) * np.tanh(x[2 * n :] + use * u[2 * n :])
            kind = int(np.searchsorted(edges, word, side="right")) - 1
            first, end = edges[kind], edges[kind + 1]
            total += log_softmax(h @ w["by_class"] + w["class_bias"], kind)
            total += log_softmax((h @ w["by_word"] + w["word_bias"])[first:end], word - first)
            last = word
        plain.append(total)
    first = np.cumsum([0, *map(len, texts)])
    assert model.score(np.concatenate(texts), first, at_once=20) == pytest.approx(plain, rel=1e-4)


def test_network_learns_from_every_document(spark):
    # Each word but the first follows from the one before, which word counts can't tell.
    rng = random.Random(8)
    names = [a + b for a in "abcdefgh" for b in "klmn"]
    follows = dict(zip(names, rng.sample(names, len(names)), strict=True))

    def chain(words: int) -> str:
        out = [rng.choice(names)]
        while len(out) < words:
            out.append(follows[out[-1]] if rng.random() < 0.9 else rng.choice(names))
        return " ".join(out)

    rows = [(i, chain(rng.randint(20, 200))) for i in range(600)] + [(600, chain(30_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    assert np.mean([r["score"] > r["base_score"] for i, r in found.items() if i % 5 == 1]) > 0.95

    vocabulary, start = language_model.train([t for _, t in rows[:50]])
    keyed = docs.select(F.xxhash64("text").alias("key"), "text")
    model, tokens = language_model.learn_from_all(keyed, vocabulary, start)
    assert tokens == sum(len(t.split()) + 1 for _, t in rows)
    raw = [t.encode() for _, t in rows[50:150]]
    read = language_model.read_tokens(vocabulary, np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
    columns, first = language_model.text_columns(vocabulary, read)
    assert model.score(columns, first).sum() > start.score(columns, first).sum()


def test_language_model_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(docs, F.lit(True)).count() == 0


@pytest.mark.parametrize("rows", [0, 10**9])
def test_crowded_cells_lose_no_close_fingerprints(rows):
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 1 << 12, 1500, dtype=np.uint64) * np.uint64(0x0040_1004_0100_4001)
    near = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    for bits in range(5):
        moved = near.copy()
        for _ in range(bits):
            moved ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
        prints = np.concatenate([prints, moved])
    prints = np.unique(prints)
    cell, owner = simhash.cells(prints, rows)
    order = np.argsort(cell, kind="stable")
    found = set()
    for i, j in simhash.close_pairs(cell[order], prints[owner[order]], 4):
        a, b = owner[order][i], owner[order][j]
        found |= set(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True))
    i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4, 1))
    assert {p for p in found if p[0] != p[1]} == set(zip(i.tolist(), j.tolist(), strict=True))


def test_only_an_overfull_text_is_divided_among_shards(spark):
    rng = random.Random(9)
    rows = [made_up_text(rng, 20) for _ in range(1300)] * 2 + ["the same text in every row " * 4] * 1500
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = sharding.assign_shards(docs, 4).collect()
    homes, held = {}, Counter()
    for r in found:
        held[r["shard"]] += r["size"]
        homes.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) == 1
    assert max(held.values()) < 1.05 * min(held.values())
    for shard in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(1, "one", 5), (1, "two", 6), (None, "three", 7), (None, None, 8), (1, "one", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    sharding.write_shards(docs, str(tmp_path / "out"), 2)
    found = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(map(tuple, found.select("doc_id", "text", "_row").collect())) == Counter(rows)
    assert found.select("shard", "slot").distinct().count() == len(rows)


def test_output_probabilities_add_up_to_one():
    edges = np.array([0, 1, 5, 9])
    model = language_model.RecurrentModel(edges, np.arange(9))
    h = np.random.default_rng(0).normal(size=(1, model.hidden)).astype(np.float32)
    logs, _ = model.log_probabilities(np.repeat(h, 9, axis=0), np.arange(9))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_classifiers_learn_planted_signals(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(alphabets))
        text = " ".join("".join(rng.choice(alphabets[lang]) for _ in range(5)) for _ in range(40))
        rows.append((i, text + " ***" * (i % 2), lang, i % 2))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 34", None, None)], "doc_id long, text string, lang string, label int")
    train, test = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    found = {r["doc_id"]: r for r in language_id.predict_language(test, language_id.fit(train)).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang, _ in rows[300:]]) > 0.95
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    model = quality_model.fit(train, train.select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(test, model).collect()}
    assert np.mean([(scores[i] > 0.5) == label for i, _, _, label in rows[300:]]) > 0.95
    assert 0 <= scores[900] <= 1


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # Pages made up for the test: the second host marks nothing but repeats a notice.
    marked = '<nav><a>Menu</a></nav><article><h1>T &amp; t</h1><p>one <b>two</b>three<p>four</article><div class="ad">x</div><footer>f</footer>'
    rows = [(1, "http://a.example/1", marked), (2, None, None), (3, "not a url", "")]
    rows += [(10 + i, f"http://b.example/{i}", f"<div>Read our rules</div><div>story {i}</div>") for i in range(8)]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & t one twothree four", 2: "", 3: ""} | {10 + i: f"story {i}" for i in range(8)}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="layout with-sidebar"><p>story</p><div class="sidebar">x</div></div>', "story"),
        ("<form><div>a long story</div></form><nav>x</nav>", "a long story"),
        ("<form><input><article>story</article>x</form>", "story"),
        ("<p>a long story</p><form>send</form>", "a long story"),
        ("<header>x</header><article><header><h1>title</h1></header><figure><figcaption>caption</figcaption></figure></article>", "title caption"),
        ("<p>before <svg/>after</p><svg><title>x</title></svg>", "before after"),
        ('<article>story</article><div class="comments"><article>x</article></div>', "story"),
        ("<div>story</div><aside><article>x</article></aside>", "story"),
    ],
)
def test_only_what_surrounds_the_article_is_left_out(page, text):
    assert pages.main_text(page) == text


def test_subheadings_that_articles_share_stay(spark):
    # Pages made up for the test.
    rows = [(i, f"http://a.example/{i}", f"<div>Menu</div><article><h2>Background</h2><p>story {i}</p></article>") for i in range(8)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Background story {i}" for i in range(8)}


def test_shared_lines_are_judged_against_the_size_of_their_host(spark):
    from pmcast.llm import quality

    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(900)]
    rows = [(i, "\n".join([t, "Menu and search", *(["Introduction"] if i < 30 else [])]), "large") for i, t in enumerate(own)]
    rows += [(1000 + i, t + "\nIntroduction", "small") for i, t in enumerate(own[:30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert len(texts) == len(rows)
    assert texts[5] == own[5] + "\nIntroduction"  # 30 of 900 documents
    assert texts[500] == own[500]
    assert texts[1005] == own[5]  # all 30 of 30

"""All stages of the corpus pipeline on rows made up for the test."""

import os
import random

import corpus_pipeline
from pmcast.session import work_path


def test_stages_take_odd_ids_and_clashing_columns(spark, tmp_path):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    passage, item = prose(60), prose(40)
    texts = [prose(120) for _ in range(8)]
    rows = [
        (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]),
        (4, texts[4] + " " + passage), (5, passage + " " + texts[5]),
        (6, texts[6]), (7, texts[6]), (8, texts[7] + " " + item), (9, None), (10, ""), (11, "too short"),
    ]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), "own", -1, "x", 3) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, _row string, n_bytes long, row string, document long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = kept.collect()
    assert {(r._row, r.n_bytes, r.row, r.document) for r in found} == {("own", -1, "x", 3)}
    by_text = {r.text: r for r in found}
    assert {texts[0], texts[1], texts[2], texts[3], texts[4] + " " + passage, texts[6]} <= set(by_text)
    assert len(found) == 7 and by_text[texts[6]].doc_id == 6
    assert any(t.endswith(texts[5]) and passage not in t for t in by_text)

    before = set(os.listdir(work_path(spark, "corpus"))) if os.path.isdir(work_path(spark, "corpus")) else set()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 7
    folder = work_path(spark, "corpus").removeprefix("file:")
    assert len(set(os.listdir(folder)) - before) <= 2  # the result, and the numbered rows of one stage

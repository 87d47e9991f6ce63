"""Main text of pages: all pages here are made up for the tests."""

import random

import pytest

from pmcast.llm import page_templates, pages

SCHEMA = "page_id long, url string, html string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))


def unmarked_page(rng, site, number):
    """A page whose only hints are what its host's other pages share; and its article."""
    blocks = [words(rng, 6), words(rng, 40)]
    body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
    for heading in ("Background", "Method", "Outlook"):
        if rng.random() < 0.6:
            text = words(rng, 30)
            body += f"<h2>{heading}</h2><p>{text}</p>"
            blocks += [heading, text]
    notice = "<div><p>We moved</p><p>Read more</p><p>Close</p></div>" if rng.random() < 0.7 else ""
    menu = "".join(f"<li><a href='/{k}'>{site} item {k}</a></li>" for k in range(5))
    page = (
        f"<html><body class='post-{number}'><div><ul>{menu}</ul></div>{notice}<div id='text-{number}'>{body}</div>"
        f"<div><p>Imprint of {site}</p><p>All rights reserved</p></div></body></html>"
    )
    return page, " ".join(blocks)


def test_templates_of_unmarked_pages_are_told_from_their_articles(spark):
    rng = random.Random(3)
    rows, wanted = [], {}
    for site, size in (("large", 60), ("small", 4)):
        for _ in range(size):
            page, text = unmarked_page(rng, site, len(rows))
            wanted[len(rows)] = text
            rows.append((len(rows), f"https://{site}.example/{len(rows)}", page))
    copies = [(1000 + k, rows[0][1], rows[0][2]) for k in range(200)]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows + copies, SCHEMA)).collect()}
    assert len(found) == len(rows) + len(copies)
    assert {k: found[k] for k in range(60)} == {k: wanted[k] for k in range(60)}
    assert all(found[1000 + k] == wanted[0] for k in range(200))
    hits = sum(len(set(found[k].split()) & set(wanted[k].split())) for k in range(60, 64))
    assert hits / sum(len(set(wanted[k].split())) for k in range(60, 64)) > 0.95
    assert hits / sum(len(set(found[k].split())) for k in range(60, 64)) > 0.9


@pytest.mark.parametrize("name", ["post-comments", "comment-list", "ad-slot", "newsletter-signup"])
def test_parts_with_longer_names_are_left_out(name):
    assert pages.main_text(f'<article><p>a whole story</p><div class="{name}">x y</div></article>') == "a whole story"
    assert pages.main_text(f'<div>a whole story</div><div class="{name}">x y</div>') == "a whole story"


def test_teasers_marked_as_articles_dont_hide_the_story():
    teasers = "<article>one</article><article>two</article>"
    assert pages.main_text(f'{teasers}<div id="content">a much longer story</div>') == "a much longer story"
    assert pages.main_text(f"<main>{teasers}</main><div>a much longer text beside it</div>") == "one two"


def test_wrappers_named_after_a_part_are_the_page_itself():
    page = '<div class="content-sidebar-wrap"><p>a whole story</p><div class="ad-slot">x</div></div>'
    assert pages.main_text(page) == "a whole story"
    assert pages.main_text('<article><pre><span class="comment"># code</span> x</pre></article>') == "# code x"


def test_arrangement_names_neighbours_and_slots():
    # Class 7 frames the page; class 8 is printed twice in one slot; 9 reaches over two slots.
    classes = {1: (7, 9), 2: (7, 9), 10: (7, 9), 20: (8, 5), 21: (8, 5), 30: (9, 5), 31: (9, 5)}
    found = page_templates.arrangement([1, 20, 5, 21, 20, 21, 30, 10, 31, 2], classes)
    assert (1, 2, 10, 0) in found and (2, 10, 1, 0) in found
    assert [r for r in found if r[0] == 20] == [(20, 21, 21, 1)] * 2
    assert {r[3] for r in found if r[0] in (30, 31)} == {page_templates.TORN}


def test_classes_equal_those_of_whole_occurrence_vectors(spark):
    rng = random.Random(8)
    rows = [("h", p, [t for t in range(10, 22) for _ in range(rng.choice((1, 1, 2)) if t % 4 else 1)]) for p in range(6)]
    vectors = {t: tuple(r[2].count(t) for r in rows) for t in range(10, 22)} | {1: (1,) * 6, 2: (1,) * 6}
    wanted = {t for t, v in vectors.items() if list(vectors.values()).count(v) >= page_templates.MIN_TOKENS}
    found = page_templates.equivalence_classes(spark.createDataFrame(rows, "host string, page long, tokens array<long>")).collect()
    assert {r.token for r in found} == wanted
    assert all((a.vector == b.vector) == (vectors[a.token] == vectors[b.token]) for a in found for b in found)


def test_odd_pages(spark):
    rows = [(None, None, None), (1, "x", ""), (1, "x", "<p>a</p>"), (2, None, "<" * 5000), (3, "x", "<div>" * 3000 + "deep")]
    df = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA + ", host string")
    found = [(r.page_id, r.text) for r in pages.extract_main_text(df).collect()]
    assert len(found) == 5 and (None, "") in found and (1, "") in found and (1, "a") in found and (3, "deep") in found
    assert pages.extract_main_text(df.limit(0)).count() == 0

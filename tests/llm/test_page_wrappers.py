"""Main text by the match of a page with its host's wrapper.  All pages here are made up."""

from __future__ import annotations

import time

from corvid.llm import main_text


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_pages_with_and_without_an_article_element(spark):
    pages = ["<body><article><p>In an article</p></article>", "<body><div><p>Without one</p></div>", '<body><ul><li><a href="/">Only a link</a></ul>']
    assert texts(spark, pages) == ["In an article", "Without one", ""]


def test_class_names(spark):
    page = '<article><div class="social-history"><p>A chapter</p></div><div class="social-links">Like</div><div class="shareButtons">Share</div><div id="comments"><p>First!</p></div>'
    assert texts(spark, [page]) == ["A chapter"]


def test_lines_that_all_pages_repeat(spark):
    notice = "<p>Write to us."
    pages = [f"<article><h2>News</h2><p>This is what happened on day {n}, told at length.<p>More of day {n}.{notice}</article>" for n in range(8)]
    assert texts(spark, pages) == [f"News\nThis is what happened on day {n}, told at length.\nMore of day {n}." for n in range(8)]
    # The same line in an article that is not the host's habit stays, and so do copies.
    assert texts(spark, pages[:3])[0].endswith("Write to us.")
    assert texts(spark, [pages[0]] * 9) == ["News\nThis is what happened on day 0, told at length.\nMore of day 0.\nWrite to us."] * 9


def test_groups_fold_and_wrappers_align():
    def block(trail):
        return main_text.Block(trail, "x", 0, False, False)

    assert main_text.fold([block(t) for t in (1, 2, 3, 2, 3, 2, 3, 4, 1)]) == [(1, [0]), (2, [1, 3, 5]), (3, [2, 4, 6]), (4, [7]), (1, [8])]
    assert main_text.match([1, 2, 3, 4, 1], [2, 5, 4, 3, 1]) in ([(1, 0), (2, 3)], [(1, 0), (3, 2)])
    merged = main_text.align([main_text.Slot(t) for t in (1, 2, 3)], [main_text.Slot(t) for t in (1, 4, 3)])
    assert [(slot.trail, slot.pages) for slot in merged] == [(1, 2), (2, 1), (4, 1), (3, 2)]


def test_long_and_broken_pages_take_time_in_step():
    pages = [
        "<a " * 300_000, '<a b="' * 100_001, "<!" * 300_000, "<div>x" * 100_000, "<div>x</p>" * 100_000, "<b" * 300_000,
        "".join(f'<dt class="{"abcdefghij"[n % 7]}{"klmnopq"[n % 5]}">t<dd>u' for n in range(60_000)),
    ]
    for page in pages:
        start = time.process_time()
        own = main_text.own_wrapper(main_text.read_blocks(page))
        main_text.align(own, own[::-1])
        assert time.process_time() - start < 20

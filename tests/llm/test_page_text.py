"""Main text of pages; all pages here are made up for the tests."""

from __future__ import annotations

from shoplens.llm.page_text import page_texts

PAGES = "page_id long, url string, html string, text string"


def test_template_and_labelled_parts_go(rows):
    page = ("<html><head><title>t</title></head><body><div id='top-menu'><a href=/>Home</a></div><div><p>Our house motto</p></div>"
            "<div class=c><h1>News {i}</h1><p>First  part of story {i} &amp; more<p>Second <b>part</b>\n of {i}</div>"
            "<div><a href=/1>Story {i} link</a> <a href=/2>Other link {i}</a></div><div class='comments'><p>Nice {i}</p></div>"
            "<script>var x = '<p>no</p>';</script><footer>End</footer></body></html>")
    data = [(i, f"http://site.example/{i}", page.replace("{i}", str(i)), "x") for i in range(12)]
    got = {r.page_id: r.text for r in page_texts(rows(data, PAGES)).collect()}
    assert got == {i: f"News {i}\nFirst part of story {i} & more\nSecond part of {i}" for i in range(12)}


def test_story_outside_of_teaser_articles_stays(rows):
    page = ("<body><div><h1>News {i}</h1><p>Story {i} in a plain section</p></div><article><a href=/{i}>Read {i} next</a></article>"
            "<article class='comment odd'><p>Reader {i} says</p></article></body>")
    got = {r.page_id: r.text for r in page_texts(rows([(i, "http://a.example/", page.replace("{i}", str(i)), None) for i in range(9)], PAGES)).collect()}
    assert got == {i: f"News {i}\nStory {i} in a plain section" for i in range(9)}


def test_topics_of_an_article_do_not_drop_it(rows):
    html = "<body><article class='post tag-social'><header><h1>Title</h1></header><p>Story</p></article></body>"
    assert page_texts(rows([(1, "http://b.example/", html, None)], PAGES)).first().text == "Title\nStory"


def test_notice_beside_the_story_goes_from_two_pages_on(rows):
    page = "<body><h1>News {i}</h1><p>Story {i} begins here<p>All rights are ours<p>Story {i} ends here</body>"
    data = [(i, f"http://{'few' if i < 2 else 'many'}.example/{i}", page.replace("{i}", str(i)), None) for i in range(12)]
    got = {r.page_id: r.text for r in page_texts(rows(data, PAGES)).collect()}
    assert got == {i: f"News {i}\nStory {i} begins here\nStory {i} ends here" for i in range(12)}


def test_nearly_equal_pages_keep_their_text(rows):
    page = "<body><h1>A long title of the one story</h1><p>The same long words stand on each page.</p><p>Views: {i}</p></body>"
    got = page_texts(rows([(i, "http://near.example/", page.replace("{i}", str(i)), None) for i in range(7)], PAGES)).collect()
    assert all(r.text.startswith("A long title of the one story\nThe same") for r in got)


def test_copies_of_one_page_keep_their_text(rows):
    html = "<body><article><h1>Title</h1><p>Same words on each page.</p></article></body>"
    got = page_texts(rows([(i, "http://copy.example/", html, None) for i in range(20)], PAGES)).collect()
    assert {r.text for r in got} == {"Title\nSame words on each page."}


def test_names_that_describe_an_element_do_not_drop_it(rows):
    page = ("<body><div id=content class='{c}'><div><h1>News {i}</h1><p>Story {i} of the day</p></div>"
            "<div class='page sidebar'><p>Aside {i}</p></div></div></body>")
    names = ["has-sidebar", "no-sidebar", "with-comments", "ad-free", "tag-social", "sidebar"]
    data = [(10 * k + i, f"http://{c}.example/", page.replace("{i}", str(i)).replace("{c}", c), None)
            for k, c in enumerate(names) for i in range(6)]
    got = {r.page_id: r.text for r in page_texts(rows(data, PAGES)).collect()}
    assert {k: t for k, t in got.items() if k < 50} == {10 * k + i: f"News {i}\nStory {i} of the day" for k in range(5) for i in range(6)}
    assert all(f"Story {k % 10} of the day" in t for k, t in got.items())


def test_forgotten_end_tags_hide_no_text(rows):
    data = [(i, f"http://open{i}.example/", f"<body><{tag}><p>Story told in full</p><button>Send</button><p>The end</p></body>", None)
            for i, tag in enumerate(["button", "svg", "select", "noscript"])]
    assert {r.text for r in page_texts(rows(data, PAGES)).collect()} == {"Story told in full\nThe end"}


def test_odd_rows(rows):
    data = [(1, None, None, None), (2, "http://[bad", "", None), (3, "x", "plain < text", None), (4, "x", "<p>cut off <b", None),
            (4, "x", "<p>cut off <b", None), (None, "x", "<div>" * 5000 + "deep", None), (5, "x", "<p>long " + "word " * 100_000, None)]
    got = page_texts(rows(data, PAGES)).collect()
    assert sorted((r.page_id or 0, r.text[:12]) for r in got) == [
        (0, "deep"), (1, ""), (2, ""), (3, "plain < text"), (4, "cut off"), (4, "cut off"), (5, "long word wo")]
    assert page_texts(rows([], PAGES)).collect() == []

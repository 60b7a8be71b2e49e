import time

from cohortcast.llm.html_text import extract_main_text, main_text

BODY = "A long enough paragraph of the article, which says something about its subject in plain words. "


def page(inner, before="", after=""):
    return f"<html><head><title>T</title><style>p{{}}</style></head><body>{before}{inner}{after}</body></html>"


def test_article_without_its_surroundings():
    before = '<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div>'
    after = ('<aside>More</aside><div id="cookie-notice">We use cookies</div><form><label>Mail</label><input></form>'
             '<section class="comments"><article><p>First! I liked this very much indeed, thank you.</p></article></section>'
             '<script>var a = "</p>";</script><footer>&copy; Site</footer>')
    inner = f"<article><h1>Fish &amp; chips</h1><p><b>{BODY}<br><p>In  short:\n yes.</p><p>&#8364;&nbsp;5</p></article>"
    assert main_text(page(inner, before, after)) == f"Fish & chips {BODY.strip()} In short: yes. € 5"


def test_page_without_article_element():
    links = '<div><a href="/1">One</a> <a href="/2">Two</a> <a href="/3">Three</a></div>'
    inner = f'<div class="content"><h2>Title</h2><div><p>{BODY * 3}</p><p>Short.</p><p>{BODY * 2}</p></div></div>'
    text = main_text(page(inner, '<div class="menu">' + links + "</div>"))
    assert text == f"Title {(BODY * 3).strip()} Short. {(BODY * 2).strip()}"


def test_form_around_the_page_and_broken_markup():
    assert main_text(page(f"<form><article><p>{BODY}</p></article></form>")) == BODY.strip()
    assert main_text(f"<article><p>{BODY}<p>Cut off here") == f"{BODY.strip()} Cut off here"
    assert main_text("no markup at all") == "no markup at all"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<html></html>"), (4, "<p>" * 3000 + "deep"), (4, "<p>" * 3000 + "deep"), (5, "<<>&#0;&bogus;")]
    pages = spark.createDataFrame(rows, "page_id int, html string").selectExpr("*", "'x' as text", "'y' as n_chars")
    out = extract_main_text(pages).collect()
    assert len(out) == len(rows) and all(r.text is not None and r.n_chars == len(r.text) for r in out)
    assert [r.text for r in out if r.page_id < 4] == ["", "", ""] and [r.text for r in out if r.page_id == 4] == ["deep"] * 2
    assert extract_main_text(pages.where("page_id > 9")).count() == 0


def test_article_in_two_unequal_parts():
    long, short = ["A sentence of the long first part of the story. " * 4] * 12, ["The end of the story, told in a part of its own. " * 4]
    part = lambda texts: "<div>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>"
    page = f"<body><div><a>Home</a></div>{part(long)}<h2>The end</h2>{part(short)}</body>"
    assert main_text(page) == " ".join(" ".join([*long, "The end", *short]).split())


def test_wrappers_named_like_other_parts():
    story = ["A sentence of the story that goes on for a while. " * 4] * 5
    body = "".join(f"<p>{t}</p>" for t in story)
    menu, side = "<div><a>Home</a></div>", '<div class="sidebar"><p>Read this too, it is said to be good.</p></div>'
    expected = " ".join(" ".join(story).split())
    assert main_text(f'<body>{menu}<div class="content-sidebar-wrap"><article>{body}</article>{side}</div></body>') == expected
    assert main_text(f"<body><form>{body}{side}</form></body>") == expected
    comments = '<div class="comments">' + "<p>A comment that is longer than the story itself. </p>" * 90 + "</div>"
    assert main_text(f"<body><article>{body}</article>{comments}</body>") == expected


def test_names_within_an_article_do_not_drop_its_text():
    for title in ('<h2 id="discussion">Part</h2>', '<section id="discussion"><p>Part</p></section>', '<p class="share-price">Part</p>',
                  '<header class="entry-header"><h1>Part</h1></header>', '<div class="entry-header"><h1>Part</h1></div>'):
        assert main_text(f"<body><article>{title}<p>{BODY}</p></article></body>") == f"Part {BODY.strip()}"
    assert main_text(f'<body><article><div class="ad">Buy</div><p>{BODY}</p></article></body>') == BODY.strip()


def test_time_grows_in_proportion_to_nesting():
    nested = lambda n: "".join(f"<div>line {k} of the text " for k in range(n))
    started = time.process_time()
    assert main_text(nested(20_000)).endswith("line 19999 of the text")
    assert time.process_time() - started < 10  # over an hour if it grew with the square

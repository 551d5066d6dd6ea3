import time

from regstack.llm.html_text import extract_text, main_text

# All pages here are made up for the test.
LONG = "A sentence that goes on for a while, with commas, and with words enough to count as prose."


def test_article_without_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home, a, b, c</a></li></ul></nav><div class="ad">{LONG}</div>
    <article><h1>Head &amp; line</h1><p><b>{LONG}<br>more<p>Short.</p><script>var t="</p>";</script><p>x&#233;
      y</p></article><section id="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section>
    <form><p>{LONG}</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text(html) == f"Head & line {LONG} more Short. xé y"


def test_containers_without_article_tag():
    side = '<div class="sidebar-left"><p>' + LONG + "</p></div>"
    html = f"<body>{side}<div id=page><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p><p>No.</p></div><div><a href=x>{LONG}</a></div></div></body>"
    assert main_text(html) == f"Title {LONG} {LONG} No."


def test_pages_that_break_off():
    assert main_text(f"<body><article><p>{LONG}</p><p>and th") == f"{LONG} and th"
    assert main_text(f"<body><article><p>{LONG} a &amp; b &am") == f"{LONG} a & b &am"
    assert main_text(f"<body><article><p>{LONG}</p></arti") == LONG
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<script>x") == ""


def test_odd_rows(spark):
    rows = [(1, "u", f"<p>{LONG}</p>"), (1, "u", f"<p>{LONG}</p>"), (None, None, None), (2, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS row")
    got = sorted((r.row.page_id or 0, r.row.text, r.text) for r in extract_text(pages, ["page_id", "text"]).collect())
    assert got == [(0, 1, ""), (1, 1, LONG), (1, 1, LONG), (2, 1, "")]
    assert extract_text(pages.limit(0), ["url"]).count() == 0


def test_article_in_several_divs_is_whole():
    long = "A sentence, with commas, that goes on for a while, and then some more. " * 6  # made up for the test
    page = f"""<body><div><a href="/">Home page of the site</a></div><div id="page"><h1>Title</h1><div><p>{long}</p><p>{long}</p></div>
    <h2>Further</h2><pre>x = 1</pre><ul><li>first item</li><li><a href="/b">another page</a></li></ul>
    <table><tr><td>cell</td></tr></table><section><p>The end.</p></section></div></body>"""
    body = " ".join(long.split())
    assert main_text(page) == f"Title {body} {body} Further x = 1 first item cell The end."


def test_wrappers_keep_their_article():
    article = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    side = f'<div class="sidebar"><p>{LONG}</p></div>'
    for page in (f'<body><div class="page has-sidebar">{article}{side}</div></body>', f"<body><form action=/><div>{article}</div>{side}</form></body>", f'<body><div id="with-nav"><div class="no-comments"><article>{article}</article></div>{side}</div></body>'):
        assert main_text(page) == f"Title {LONG} {LONG}"
    comments = f'<div class="comments">{f"<p>{LONG}</p>" * 9}</div>'
    assert main_text(f"<body><div>{article}</div>{comments}</body>") == f"Title {LONG} {LONG}"


def test_deep_pages_take_little_time():
    began = time.perf_counter()
    assert LONG in main_text(f"<body>{'<div><p>a, b' * 20_000}<p>{LONG}</p>")
    assert time.perf_counter() - began < 10

from terracell.llm.main_text import extract_pages, main_text

BODY = "The river rose overnight, and by noon, as the wardens had feared, it stood a metre above the bridge. " * 2

# Made-up pages with the usual furniture around an article.
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head>
<body class="with-sidebar"><header><h1>The Daily</h1></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies, many, many cookies, on this site.</div><div id="wrap"><article><header><h1>Flood &amp; bridge</h1></header>
<!-- <p>draft</p> --><p><b>{BODY}<br><p>Second&nbsp;part,
  with <a href="x>y">a link</a> and &lt;tags&gt;.</p><div class="ad">Buy, buy, buy!</div><blockquote>Short.</blockquote>
<form><p>Your mail, please</p><input name=q></form><section id="comments"><p>{BODY}</p></section></article>
<aside><p>{BODY}</p></aside></div><footer>&copy; Daily, all rights, all of them</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE).split("\n") == ["Flood & bridge", BODY.strip(), "Second part, with a link and <tags>.", "Short."]


def test_scoring_finds_the_container_without_semantic_tags():
    links = "".join(f'<li><a href="/{i}">Something else to read, number {i}</a></li>' for i in range(30))
    page = f"<div><div><ul>{links}</ul></div><div><div><p>{BODY}</p><p>Yes.</p><p>{BODY}</p></div></div></div>"
    assert main_text(page).split("\n") == [BODY.strip(), "Yes.", BODY.strip()]


def test_article_in_sections_stays_whole():
    page = "<article>" + "".join(f"<section><h2>Part {i}</h2><p>{BODY}</p></section>" for i in range(4)) + "</article>"
    assert main_text(page).count("Part") == 4 and main_text(page).count("\n") == 7


def test_title_and_short_blocks_beside_the_container_stay():
    links = '<ul><li><a href="/a">Another story to read</a><li><a href="/b">And one more</a></ul>'
    inner = f"<div><p>{BODY}</p><p>{BODY}</p><p>{BODY}</p></div>"
    expected = ["Flood", "A short intro.", *[BODY.strip()] * 3, "Brief end."]
    for page in (f"<div><h1>Flood</h1><p>A short intro.</p>{inner}<section><p>Brief end.</p></section>{links}</div>",
                 f"<body>{links}<div><h1>Flood</h1></div><div>A short intro.</div><div>{inner}</div><div>Brief end.</div></body>"):
        assert main_text(page).split("\n") == expected


def test_words_that_articles_use_too_mark_only_short_elements_and_links():
    links = '<div class="related"><a href="/a">Another story to read</a> <a href="/b">And one more</a></div>'
    page = f"""<article><div class="entry-header"><h1>Floods</h1></div><p>{BODY}</p><h2 id="related-work">Earlier floods</h2>
<section id="popup-books"><p>{BODY}</p></section><p class="notice">Mind the gap.</p><div class="notice">We changed our terms.</div>
{links}<p>It is <math><mi>x</mi><annotation>\\x</annotation></math>.</p></article>"""
    assert main_text(page).split("\n") == ["Floods", BODY.strip(), "Earlier floods", BODY.strip(), "Mind the gap.", "It is x."]


# Ten made-up layouts without an ``article`` element; all hold the same text.
TEXT = f"<p>{BODY}</p><p>Short one.</p><p>{BODY}</p>"
MENU = '<ul class="menu"><li><a href="/a">Home</a><li><a href="/b">Sports</a></ul>'
LAYOUTS = [
    f"<body>{MENU}<main><header><h1>Flood</h1></header>{TEXT}</main></body>",
    f"<body><header>The Daily</header><div class='post-header'><h1>Flood</h1></div><div class='post'>{TEXT}</div></body>",
    f"<div id=page><div id=header>The Daily</div><div id=content><h1>Flood</h1>{TEXT}</div><div id=footer>Contact us</div></div>",
    f"<body>{MENU}<div><h1>Flood</h1>{TEXT}</div><div>&copy; 2020 The Daily</div></body>",
    f"<table><tr><td>{MENU}</td><td><h1>Flood</h1>{TEXT}</td></tr></table>",
    f"<div><h1>Flood</h1><div class='share'><a href='/s'>Share</a></div><div>{TEXT}</div></div><div id='comments'><p>{BODY}</p></div>",
    f"<section><h1>Flood</h1>{TEXT}</section><aside><p>{BODY}</p></aside>",
    f"<body><div role='banner'>The Daily</div><div role='main'><h1>Flood</h1>{TEXT}</div><div role='contentinfo'>Imprint</div></body>",
    f"<body><h1>Flood</h1>{TEXT}<form>Your mail <input></form><div class='cookie-bar'>We use cookies, as all do.</div></body>",
    f"<body><div class='sidebar'><p>{BODY}</p></div><div class='story'><h1>Flood</h1><section class='header'>{TEXT}</section></div></body>",
]


def test_layouts_without_an_article_element():
    for page in LAYOUTS:
        assert main_text(page).split("\n") == ["Flood", BODY.strip(), "Short one.", BODY.strip()], page


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == ""
    assert main_text("just text, no tags") == "just text, no tags"
    assert main_text("<p>open <b>forever <a href='x") .startswith("open forever")
    assert main_text("</div></p><p>one</p>") == "one"
    assert len(main_text("<div>" * 3000 + "deep" + "</div>" * 3000)) == 4


def test_query_columns(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y"), (2, None, None, "y")],
                                  "page_id long, url string, html string, text string")
    rows = sorted(extract_pages(pages).collect())
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, len(main_text(PAGE))), (2, 0), (2, 0)] and rows[1].text == ""

from tabulon.llm.html import extract_text, main_text

# The pages below are made up for these tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="ad-box">Buy <div>now</div></div>%s<div id="comments"><p>First!</p></div><form><p>Mail</p></form>
<footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    html = PAGE % (
        "<article><h1>Title &amp; more</h1><p><b>One\n  two<br><p>Ok.<p class='notice'>We use cookies.<p>Three&nbsp;four "
        "<a href='x>y'>link</a>.</p><div class=ad>Ad</div><p>End.</p><section class='comments'><p>Nice</p></section></article>"
    )
    assert main_text(html) == "Title & more\nOne two\nOk.\nThree four link.\nEnd."


def test_names_that_only_sound_like_boilerplate():
    html = PAGE % (
        "<article><h2 id=comments>Comments on the law</h2><p class='share-price'>It rose to 5.<p>Next.</p><section id='related-work'><div>Others "
        "<a href=1>did</a> it.</div><p>So did we.</p></section><div class='share-tools-x'><a href=1>Send to a friend</a></div>"
        "<div class='related-posts'>See more</div><p>End.</p></article>"
    )
    assert main_text(html) == "Comments on the law\nIt rose to 5.\nNext.\nOthers did it.\nSo did we.\nEnd."


def test_page_without_marked_article():
    long = "A sentence that is long enough to stand out. " * 5
    html = PAGE % f"<div><a href=1>a</a> <a href=2>b</a></div><div><p>{long}</p><p>Short.</p><p>{long}</p></div>"
    assert main_text(html) == "\n".join([long.strip(), "Short.", long.strip()])


def test_short_paragraphs_around_link_lists_are_kept():
    long = "A sentence that is long enough to stand out. " * 20
    links = "<ul><li><a href=1>a</a><li><a href=2>b</a><li><a href=3>c</a></ul>"
    text = main_text(PAGE % f"<p>This is how it began.</p>{links}<p>{long}</p>{links}<p>That is how it ended.</p>{links}<p>Top</p>")
    assert text.startswith("This is how it began.\n") and text.endswith("\nThat is how it ended.")


def test_page_wrapped_in_a_form():
    search = "<form><p>Search</p></form>"
    assert main_text(f"<body><form id=f><nav>Home</nav><article><p>Text.</p></article></form>{search}") == "Text."
    assert main_text(f"<body>{search}<form id=f><nav>Home</nav><p>Text of the whole page.</p><button>Go</button></form>") == "Text of the whole page."
    assert main_text("<article><p>Text of the page.</p><form><p>Mail</p></form><p>End.</p></article>") == "Text of the page.\nEnd."


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text(PAGE % "") == ""
    assert main_text("<article><p>Cut &amp") == "Cut &"
    assert main_text("<article><p>Cut</p><p cla") == "Cut"
    assert main_text("<article><p>a < b</p>") == "a < b"
    assert main_text("no markup at all") == "no markup at all"


def test_long_page_is_kept_whole():
    html = "<article>" + "<p>word</p>" * 50_000
    assert main_text(html).count("\n") == 49_999


def test_rows_and_other_columns_are_kept(spark):
    rows = [(1, "<article>a</article>", "old", None), (1, "<article>a</article>", "old", None), (None, None, None, 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n int")
    got = extract_text(pages)
    assert got.columns == ["page_id", "n", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, None, "a"), (1, None, "a"), (None, 5, "")]
    assert extract_text(pages.limit(0)).count() == 0

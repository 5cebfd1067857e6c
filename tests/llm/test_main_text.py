import time

from lakecart.llm.main_text import extract_main_text, main_text

# A made-up page with the usual clutter round an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everybody does, to make this page better for you.</p></div>
<article><header><h1>A &amp; B</h1></header><p>First, with&nbsp;a <a href="x">link</a>
 and a break<br>here.<p><b>Second, unclosed.<p>5 &lt; 6 caf&eacute;</p><div class="ad"><p>Buy, buy, buy!</p></div>
<form><p>Your name, please</p></form><ul><li>one<li>two</ul>
<section id="comments"><article><p>I disagree, strongly, with all of this, and here is why, in detail.</p></article></section>
</article><aside><p>More, more and more to read, over here.</p></aside><footer><p>&copy; us, all of us</p></footer>"""


def test_only_the_article_stays():
    assert main_text(PAGE).split("\n\n") == [
        "A & B", "First, with a link and a break here.", "Second, unclosed.", "5 < 6 café", "one", "two",
    ]


def test_pages_without_article_element():
    body = "".join(f"<p>Sentence {i}, which is long enough, says something about the matter at hand.</p>" for i in range(5))
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Menu entry, number {i}</a></li>' for i in range(30)) + "</ul>"
    text = main_text(f"<body><div>{menu}</div><div><h2>Head</h2>{body}</div><div><a href='/'>Read, on, here</a></div></body>")
    assert text.startswith("Head\n\nSentence 0") and text.endswith("hand.") and "Menu" not in text


LONG = "".join(f"<p>Sentence {i}, which is long enough, says something about the matter at hand.</p>" for i in range(5))


def test_names_of_clutter_on_and_inside_the_article():
    header = "<header class='entry-header'><h1>Title</h1></header>"
    for page in (
        f"<article>{header}{LONG}</article>",
        f"<div class='content has-sidebar'><article>{header}{LONG}</article></div><div class='sidebar'><p>More, more.</p></div>",
        f"<div class='sidebar-left'><div class='post'>{header}{LONG}</div></div><div class='comments'><p>I disagree.</p></div>",
    ):
        text = main_text(f"<body><div class='header'><p>Site name</p></div>{page}</body>")
        assert text.startswith("Title\n\nSentence 0") and text.endswith("hand.")
    comments = "<div class='comments'>" + LONG.replace("Sentence", "Comment") * 3 + "</div>"
    assert "Comment" not in main_text(f"<body><div><h1>Title</h1>{LONG}</div>{comments}</body>")


def test_short_sections_stay():
    page = f"<body><div>{LONG}</div><div><p>A short end.</p></div><div><a href='/'>Read this next</a></div></body>"
    assert main_text(page).endswith("hand.\n\nA short end.")


def test_odd_rows(spark):
    rows = [(1, None, "u", None), (2, "", "u", 1), (3, "plain text", None, 2), (4, "<article><p>cut &am", "u", 3),
            (4, "<article><p>cut &am", "u", 3), (5, "<p>" + "long, " * 50_000, "u", 4), (6, "<article><p>end<p cla", "u", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, n_chars long")
    got = [(r.page_id, r.text) for r in extract_main_text(pages).collect()]
    assert got == [(1, ""), (2, ""), (3, "plain text"), (4, "cut &am"), (4, "cut &am"),
                   (5, ("long, " * 50_000).strip()), (6, "end")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_an_article_of_links_only_is_kept():
    page = "<nav><a href=n>Home</a></nav><article><p><a href=x>All of this is a link.</a></p></article>"
    assert main_text(page) == "All of this is a link."
    assert main_text("<div><a href=x>Only a link</a></div>") == ""


def test_time_grows_in_step_with_unclosed_elements():
    def seconds(n):
        # A made-up page whose elements are never closed.
        page = "<div><span>some words, and more " * n
        start = time.process_time()
        assert main_text(page).count("some words") == n
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 12 * max(seconds(4_000), 0.02)

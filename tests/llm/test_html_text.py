"""Main text of made-up pages, with and without a marked article."""

import time

from tessera.llm.html_text import extract_text, fit_weights, main_text

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
BODY = ("<h1>A title</h1><p>First &amp; best\n words <b>of</b> the text.</p>"
        "<p>Line one<br>line two.</p><div class='share-box'>Tweet this</div><p>The end</p>")
TEXT = "A title\nFirst & best words of the text.\nLine one line two.\nThe end"


def page(body):
    return (f"<!doctype html><html><head><title>T</title><script>var a='</p><p>no';</script></head><body>{MENU}"
            f"<div class=ad>Buy now</div><!-- <p>hidden</p> -->{body}<section id='comments'><p>I disagree with all "
            "of this text</p></section><footer>&copy; us</footer></body></html>")


def test_article_is_found_with_and_without_marks(spark):
    rows = [(1, page(f"<article>{BODY}</article>")), (2, page(f"<div class='post'>{BODY}</div>")),
            (3, None), (4, ""), (5, "plain < text"), (6, page("<article>One</article>")), (7, "<p>open <b>tags"),
            (8, page("")), (9, "<nav>menu")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 AS text")
    weights = fit_weights(pages)
    assert weights[""] > 0 and all(w < 0 for tag, w in weights.items() if tag)
    found = {r["page_id"]: r["text"] for r in extract_text(pages, weights).collect()}
    assert found == {1: TEXT, 2: TEXT, 3: "", 4: "", 5: "plain < text", 6: "One", 7: "open tags", 8: "", 9: ""}


def test_wrappers_do_not_hide_the_text(spark):
    wrappers = ["<form action='/' id=aspnetForm>{}</form>", "<div class='has-sidebar'>{}</div>",
                "<div id='search-page'>{}</div>", "<form><div class='with-sidebar has-comments'>{}</div></form>"]
    pages = [wrapper.format(page(body).split("<body>")[1].split("</body>")[0])
             for wrapper in wrappers for body in (f"<article>{BODY}</article>", f"<div class='post'>{BODY}</div>")]
    # Here the wrapper has few of the words, or comments have most of them.
    replies = "<section class='post-comments'>" + "<article class='comment'><p>So do I, as I said</p></article>" * 30 + "</section>"
    pages += [f"<div class='has-sidebar'><article>{BODY}</article></div>{replies}", f"<div>{BODY}</div>{replies}"]
    teaser = "<aside class='related'><article><p>Another title</p></article></aside>"
    pages += [f"<main><div class='has-sidebar'><article>{BODY}</article></div></main>{teaser}"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    weights = fit_weights(spark.createDataFrame([(1, page(f"<article>{BODY}</article>"))], "page_id long, html string"))
    found = {r["page_id"]: r["text"] for r in extract_text(rows, weights).collect()}
    assert found == dict.fromkeys(range(len(pages)), TEXT)


def test_headings_and_lists_stay_in_an_article(spark):
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(8))
    bodies = {
        "<h2 id='search-algorithms'>Search</h2><p>One two</p>": "Search\nOne two",
        "<p>One</p><section id='related-work'><h2>Related</h2><p>Two</p></section>": "One\nRelated\nTwo",
        "<p title='The hidden cost'>One</p><label>Two</label>": "One\nTwo",
        f"<p>One two</p><ul>{links}</ul><p>Three</p>": "\n".join(["One two", *(f"Link {i}" for i in range(8)), "Three"]),
        "<p>One<p class=notice>Cookies<p>Two<ul><li class=ad>Buy<li>Three</ul><div hidden>Four</div>": "One\nTwo\nThree",
        "<p>One <a title=don't>two</a></p><div style='display: none'>x</div><div id=site-nav>y</div>": "One two",
    }
    weights = fit_weights(spark.createDataFrame([(1, page(f"<article>{BODY}</article>"))], "page_id long, html string"))
    for body, text in bodies.items():
        for container in ("article", "main"):
            assert main_text(page(f"<{container}>{body}</{container}>"), weights) == text


def test_broken_pages_take_linear_time():
    weights = {"": 1.0, "?": -1.0}
    start = time.monotonic()
    for part in ("<a ", "<a b='>' ", '<a b=">" <p>', "<!", "<", "<head>", "<p>x</b>", "<div>", "<a" + "b" * 99, "<a =", "</"):
        main_text(part * (1_000_000 // len(part)), weights)
        main_text(part * (1_000_000 // len(part)) + "'\"", weights)
    assert time.monotonic() - start < 60
    assert main_text("<article><p>One</p><p>Two <a href='x", weights) == "One\nTwo"
    assert main_text("<article><p>One</p><a href='x>two</a>", weights) == "One\ntwo"


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert extract_text(pages, fit_weights(pages)).count() == 0

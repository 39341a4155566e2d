import time

import pytest

from corpus import saved
from widerow.llm.html_text import Wrapper, align, blocks, main_texts, page_text_report, page_wrapper, template_paths

ARTICLE = (
    "<body class=has-sidebar><nav><ul><li><a href=x>Home</a></ul></nav><div class='ad-box'>Buy</div><script>var t='</p>';</script>"
    "<article><header><h1>Title &amp; more</h1></header><p><b>One\n two<br>three<p>Four <i>fi</i>ve<div class=comments>Nice!</div></article>"
    "<footer>&copy; us</footer>"
)


def plain_page(k):
    return f"<div><p>Read our daily letter</p></div><div class=text><p>Story {k} begins</p><p>and ends {k}.</p></div><p><a>More</a> <a>links {k}</a></p>"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "text string, url string, html string").repartition(3)
    return {r.text: r.text_ for r in main_texts(pages).collect()}


def test_article_without_what_surrounds_it(spark):
    rows = [("a", "http://h/1", ARTICLE), ("b", "http://h/2", None), ("c", None, ""), ("d", "http://x", "just text"), ("e", "http://h/1", ARTICLE[:-200])]
    found = texts(spark, rows)
    assert found["a"] == "Title & more\nOne two three\nFour five"
    assert (found["b"], found["c"], found["d"]) == ("", "", "just text")


def test_repeated_texts_and_link_lists_are_template(spark):
    found = texts(spark, [(str(k), "http://h/", plain_page(k)) for k in range(6)])
    assert found == {str(k): f"Story {k} begins\nand ends {k}." for k in range(6)}


def test_copies_of_a_page_keep_their_own_text(spark):
    copied = "<h1>Title</h1><p>a</p><p>b</p>"
    assert texts(spark, [(str(k), "http://h/", copied) for k in range(4)]) == {str(k): "Title\na\nb" for k in range(4)}
    special = "<div><p>Read our daily letter</p></div><h2>Only here</h2><div class=text><p>Special</p><p>text</p></div>"
    found = texts(spark, [(str(k), "http://h/", plain_page(k) if k < 5 else special) for k in range(10)])
    assert {found[str(k)] for k in range(5, 10)} == {"Only here\nSpecial\ntext"}
    assert found["0"] == "Story 0 begins\nand ends 0."


def test_repeated_texts_inside_articles_are_template(spark):
    page = "<article><h1>Story {0}</h1><p>It begins {0}</p><div>Read our daily letter</div><p>and ends.</p></article>"
    found = texts(spark, [(str(k), "http://h/", page.format(k)) for k in range(4)])
    assert found == {str(k): f"Story {k}\nIt begins {k}\nand ends." for k in range(4)}


def test_alignment_widens_the_wrapper():
    one, two = (page_wrapper(blocks(h)) for h in ("<h1>T</h1><p>a</p><p>b</p>", "<h1>T</h1><h2>s</h2><p>a</p><ul><li>x</ul><p>c</p>"))
    both = align(one, two)
    (h1, h2, p, li) = both.slots.values()
    assert (both.pages, h1.pages, h2.pages, p.pages, li.pages) == (2, 2, 1, 2, 1)
    assert h1.text is not None and p.text is None
    assert both.repeats == [(2, 3)]
    assert Wrapper.read(both.written()) == both
    assert template_paths(both) == []
    assert list(both.only(list(both.slots)[2:]).slots) == list(both.slots)[2:] and both.only(list(both.slots)[2:]).repeats == [(0, 1)]


def test_deep_nesting():
    html = "<div>a" * 20_000 + "</div>b" * 20_000
    assert len(blocks(html)) == 40_000
    assert len(page_wrapper(blocks(html)).slots) == 20_001


def test_empty_table(spark):
    assert texts(spark, []) == {}


def report(spark, folder, pages):
    """The query's texts in the order of ``pages``, all of different hosts unless they name one."""
    rows = [(k, *(page if isinstance(page, tuple) else (f"http://h{k}/", page))) for k, page in enumerate(pages)]
    saved(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder, "pages")
    found = {r.page_id: r for r in page_text_report(spark, str(folder)).collect()}
    assert all(r.n_chars == len(r.text) for r in found.values())
    return [found[k].text for k in range(len(pages))]


STORY = "<p>It was a long day in the old town, and nobody knew why.</p>"
SAID = "It was a long day in the old town, and nobody knew why."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<form id=aspnetForm><div class=menu>Home</div><article><h1>T</h1>{STORY}</article></form>", f"T\n{SAID}"),
        (f"<form><ul class=nav><li>Home</ul><div>{STORY}</div></form>", SAID),
        (f"<form><input><p>Search here</p></form><div>{STORY}</div>", SAID),
        (f"<p>Before</p><svg/>{STORY}<svg><text>no</text></svg>", f"Before\n{SAID}"),
        (f"<p>Before</p><button>Go {STORY}", f"Before\nGo\n{SAID}"),
        (f"<div class='page sidebar-left'><div class=sidebar>Aside</div><div>{STORY}</div></div>", SAID),
        (f"<div class=header><p>My site</p></div><div>{STORY}</div>", SAID),
        (f"<div class=post>{STORY}</div><div class=comments>{'<p>I think so too, and that at length.</p>' * 9}</div>", SAID),
        (f"<main>{STORY}</main><div class=related><article>Another story</article></div>", SAID),
        (f"<p title='a<b'>1 < 2 and 3 > 2</p>{STORY}", f"1 < 2 and 3 > 2\n{SAID}"),
    ],
)
def test_page_parts_that_hold_the_text(spark, tmp_path, html, text):
    assert report(spark, tmp_path, [html, None]) == [text, ""]


def test_headings_and_code_that_articles_share_stay(spark, tmp_path):
    page = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><pre>make all</pre><div>Read our daily letter</div></article>"
    assert report(spark, tmp_path, [("http://h/", page.format(k)) for k in range(5)]) == [f"Cake {k}\nIngredients\n{k} eggs\nmake all" for k in range(5)]


def test_stray_and_unclosed_tags_take_seconds():
    start = time.monotonic()
    for piece in ("a <b ", "<script <", "<button>x", "<svg>", "<!-- ", "<a '", "<div class=sidebar>x", "</div>x", "<p <p>"):
        blocks(piece * (5_000_000 // len(piece) // (1 if piece == "a <b " else 10)))
    assert time.monotonic() - start < 60


def test_class_names_of_single_pages_stay_out_of_the_wrapper(spark):
    def seconds(count):
        pages = [(str(k), "http://h/", "".join(f"<div class=x{chr(97 + j)}{''.join(chr(97 + int(c)) for c in str(k))}><p>Text {k} {j}</p></div>" for j in range(9))) for k in range(count)]
        start = time.monotonic()
        assert texts(spark, pages)["7"] == "\n".join(f"Text 7 {j}" for j in range(9))
        return time.monotonic() - start

    seconds(200)
    assert seconds(20_000) < 15 * max(2, seconds(2000))

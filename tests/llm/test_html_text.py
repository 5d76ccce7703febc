import time

from deedframe.llm.html_text import align, content_blocks, extract_main_text, fold, parse


def text_of(page):
    return [text for _, text in content_blocks(page, None)]


def test_blocks_of_an_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
    <article><h1>Caf&eacute; &amp; bar</h1><p>One <b>bold</b>\n  word<p>Two<br>lines <span class="ad">ad <span>x</span></span>end</p>
    <form>Name <input></form><div id="comments"><p>First!</p></div><!-- no --></article><aside>Side</aside><footer>(c)</footer>"""
    assert text_of(page) == ["Café & bar", "One bold word", "Two lines end"]


def test_odd_markup():
    assert text_of("") == []
    assert text_of("plain 1 < 2 text") == ["plain 1 < 2 text"]
    assert text_of("<p>open <b>never closed<p>next</div></p>") == ["open never closed", "next"]
    assert text_of("<p>a</p><script>never closed") == ["a"]
    assert text_of('<p title="a>b">quoted</p><p class="x>unclosed quote</p>')[0] == "quoted"


def test_alignment_skips_what_one_page_lacks():
    a = fold(parse("<div><ul><li>1<li>2</ul><p>x</p><h2>t</h2></div>")[0])
    b = fold(parse("<div><p>x</p><p>y</p><h2>t</h2></div>")[0])
    assert align(a, b) == {0: 0, 1: 1, 4: 2, 5: 3}


def test_text_of_the_template_is_left_out(spark):
    rows = [
        (i, f"http://Host.example/{i}", f"<div><p>Story number {i}</p><p>Our standard words</p><p>More of {i}</p></div>", "x")
        for i in range(8)
    ]
    rows += [(100 + i, "http://copies.example/", "<article><p>Same</p></article>", "x") for i in range(8)]
    rows += [(200, None, None, None), (201, "", "", None), (202, "no address", "<p>alone</p>", None), (202, "no address", "<p>alone</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    expected = [(i, f"Story number {i}\n\nMore of {i}") for i in range(8)] + [(100 + i, "Same") for i in range(8)]
    assert got == expected + [(200, ""), (201, ""), (202, "alone"), (202, "alone")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_near_copies_of_an_article_are_not_template(spark):
    story = "<p>The ferry was late again.</p><p>Nobody at the pier knew why.</p>"
    rows = [(i, "http://adverts.example/", f'<article>{story}</article><div class="ad">Buy {i}</div>') for i in range(3)]
    rows += [(10 + i, "http://edits.example/", f"<div>{story}<p>Edit {i}</p></div>") for i in range(12)]
    rows += [(30 + i, "http://edits.example/", f"<div><p>Another story, number {i}</p></div>") for i in range(3)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "The ferry was late again.\n\nNobody at the pier knew why."
    expected = {i: text for i in range(3)} | {10 + i: f"{text}\n\nEdit {i}" for i in range(12)}
    assert got == expected | {30 + i: f"Another story, number {i}" for i in range(3)}


def main_texts(spark, pages):
    rows = [(i, f"http://site.example/{i}", p) for i, p in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


# Made-up recipe pages of one host; the headings recur on each.
def test_headings_that_recur_in_articles_stay(spark):
    pages = [
        f"<nav>Home</nav><article><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2><p>Boil {n} minutes</p></article>" for n in range(6)
    ]
    assert main_texts(spark, pages) == [f"Ingredients\n\n{n} eggs\n\nMethod\n\nBoil {n} minutes" for n in range(6)]


def test_ids_and_article_headers_keep_their_text(spark):
    page = (
        '<header>Site</header><article><header class="entry-header"><h1>Title</h1></header>'
        '<section id="social-policy"><h2 id="search-results">Results</h2><p>Text</p></section>'
        '<div id="cookie-banner">Cookies</div><div class="share-links">Share</div><section id="comments"><p>First!</p></section></article>'
    )
    assert main_texts(spark, [page]) == ["Title\n\nResults\n\nText"]


def test_deep_and_unclosed_html_takes_linear_time(spark):
    deep, started = 100_000, time.time()
    pages = ["<div>" * deep + "deep" + "</div>" * deep + "<p>after", "kept " + "<a " * deep, "kept " + "<! " * deep, "<li>" * deep + "x"]
    assert main_texts(spark, pages) == ["deep\n\nafter", "kept", "kept", "x"]
    assert time.time() - started < 60


# Made-up pages whose articles all end with the same notice.
def test_a_notice_after_every_article_is_template(spark):
    own = [f"Rain fell on day {n} from morning to night, and the river rose by {n} feet." for n in range(6)]
    pages = [f"<article><h2>Report</h2><p>{text}</p><p>Summary</p><p>Wet {text}</p><p>Write to our editors.</p></article>" for text in own]
    assert main_texts(spark, pages) == [f"Report\n\n{text}\n\nSummary\n\nWet {text}" for text in own]

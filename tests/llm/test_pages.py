"""Main text of made-up pages."""

import random

from shoplens.llm import pages

SHELL = ('<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{{}}</style><script>var t="</p>";</script></head>'
         '<body><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy</div>'
         '{}<footer>&copy; host</footer></body></html>')
CASES = [
    ("<article><h1>A  &lt;b&gt;</h1><p><b>One\n two&nbsp;<br><p>Three &#233;<p>4 < 5</article>", "A <b>\nOne two\nThree é\n4 < 5"),
    ("<article><header><h1>Title</h1></header><p>Body</p><aside>Side</aside><form>Mail?</form></article>"
     "<section id='comments'><p>First!</p></section>", "Title\nBody"),
    ("<div id=cookie-notice>We use</div><main><p class='notice'>Old<p>Text</main><div class=sidebar>x</div>", "Text"),
    ("<article></article>", ""),
    ("<article><p>cut off here <b>and", "cut off here and"),
]


def test_text_of_each_page(spark):
    rows = [(i, f"http://h{i % 2}.net/{i}", SHELL.format(body), "x") for i, (body, _) in enumerate(CASES[:4])]
    rows += [(4, "http://h4.net/4", SHELL.format("\0").split("\0")[0] + CASES[4][0], "x"),
             (5, None, "just text", "x"), (6, "http://h0.net/6", None, "x"), (7, "", "", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert got == {**{i: t for i, (_, t) in enumerate(CASES)}, 5: "just text", 6: "", 7: ""}
    assert pages.extract_text(table.limit(0)).count() == 0


def test_template_finds_an_unnamed_article(spark):
    html = ("<body><div class=top><div>Site of {0}</div></div>"
            "<div class=wrap><div class=text><p>{1}</p><p>{1}</p></div></div><div class=end>End</div></body>")
    rows = [(i, f"http://h.org/{i}", html.format(i, f"long words of page {i} " * 20)) for i in range(8)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in pages.extract_text(table).collect():
        line = " ".join([f"long words of page {r.page_id}"] * 20)
        assert r.text == f"{line}\n{line}"


def texts_of(spark, html, n=6):
    """Texts of ``n`` pages of one host; ``{0}`` is the page's number and ``{1}`` its own words."""
    own = [" ".join(f"{w}{chr(97 + i)}" for w in ("river", "stone", "cloud", "meadow")) for i in range(n)]
    rows = [(i, f"http://h.org/{i}", html.format(i, own[i])) for i in range(n)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return own, [r.text for r in pages.extract_text(table).orderBy("page_id").collect()]


def test_text_repeated_by_every_page_is_template(spark):
    own, got = texts_of(spark, "<body><article><h1>Part {0}</h1><p>{1}</p><div class=x7>Follow us in 2020</div>"
                               "<p>More {1} {1}</p><p>Sent from here</p></article></body>")
    assert got == [f"Part {i}\n{w}\nMore {w} {w}" for i, w in enumerate(own)]


def test_names_of_link_targets_stay(spark):
    own, got = texts_of(spark, "<article><h2 id='related-work'>On {1}</h2><section id=search><p>{1}</p></section>"
                               "<div class=related>See {1}</div></article>")
    assert got == [f"On {w}\n{w}" for w in own]


def test_text_beside_the_largest_container_stays(spark):
    own, got = texts_of(spark, "<body><div class=top>Site</div><div class=wrap><h1>Title {1}</h1><p>Intro {1}</p>"
                               "<div class=text><p>" + "{1} " * 30 + "</p></div></div><div class=end>End</div></body>")
    assert got == [f"Title {w}\nIntro {w}\n" + " ".join([w] * 30) for w in own]


def test_copies_of_one_article_stay(spark):
    _, got = texts_of(spark, "<body><article><h1>Same</h1><p>The same words on every page</p></article></body>")
    assert got == ["Same\nThe same words on every page"] * 6


def test_shared_headings_and_tables_stay(spark):
    """Every article has the same headings, and parts whose class names are words of their trade."""
    own, got = texts_of(spark, "<div class=x7><p>All pages say this</p></div><article><h2>History</h2><p>{1}</p>"
                               "<div class=search-results><p>Found {1}</p></div><table class=menu><tr><td>Soup {1}</table>"
                               "<h2>References</h2><p>By {1}</p><div class=x8><h3>Stay in touch</h3><p>Write</p></div></article>")
    assert got == [f"History\n{w}\nFound {w}\nSoup {w}\nReferences\nBy {w}" for w in own]


def test_template_equals_brute_force(spark):
    """Texts in the class of their container, found by comparing the sets of pages that hold each."""
    draw = random.Random(3)
    hosts = {}
    for host in range(4):
        for page in range(3 + 2 * host):
            body = "".join(f"<div class=box-{chr(97 + c)}>" + "".join(
                f"<p>{text}" for text in ["always", "often", "seldom"] if draw.random() < {"a": 1, "o": .8, "s": .3}[text[0]])
                + f"<p>own {chr(97 + page)} {chr(97 + c)}</div>" for c in range(6)
                if draw.random() < 0.7)
            hosts.setdefault(f"h{host}.org", []).append(
                f"<body>{body}<div class=text><p>{f'long words of page {chr(97 + page)} ' * 40}</div></body>")
    rows = [(i, f"http://{host}/{i}", html) for host, htmls in hosts.items() for i, html in enumerate(htmls)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for r in got.collect():
        htmls = hosts[r.url.split("/")[2]]
        blocks = [{(path, text) for path, text, _ in pages.page_blocks(h)} for h in htmls]
        holding = lambda path, text=None: {i for i, b in enumerate(blocks) for p, t in b if p == path and text in (None, t)}
        expected = [text for path, text, _ in pages.page_blocks(htmls[r.page_id])
                    if len(holding(path)) < 3 or holding(path, text) != holding(path)]
        assert r.text == "\n".join(expected)


def test_very_long_page(spark):
    html = "<article>" + "<p>word &amp; word</p>" * 100_000 + "<div>" * 3000 + "deep" + "</article>"
    table = spark.createDataFrame([(1, "http://h.org/1", html)], "page_id long, url string, html string")
    assert pages.extract_text(table).first().text == "word & word\n" * 100_000 + "deep"

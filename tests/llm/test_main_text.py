"""Main text of web pages made up for these tests, in designs that the labelled table doesn't hold."""

from tenantspark.llm.main_text import extract_main_text, text_blocks

LONG = "This paragraph tells the reader at some length what happened that day and why it mattered to them."
#: Made-up pages with the main text that belongs to them.
PAGES = [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("Just a line of text.", "Just a line of text."),
    (f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>The Site</h1></header>
     <nav><a href="/">Home</a></nav><main><article><header><h1>A &amp; B</h1></header><p>Yes.<p>{LONG}<br>More&nbsp;text.
     <div class="ad">Buy now</div><aside>See also</aside><section id="comments"><p>{LONG}</p></section></article></main>
     <div class="cookie-notice">We use cookies.</div><footer>&copy; us</footer>""",
     f"A & B\n\nYes.\n\n{LONG} More text."),
    (f"""<div id="header">The Site</div><ul class="menu"><li><a href=a>One</a><li><a href=b>Two</a></ul>
     <div id="content"><h2>Heading of the day</h2><p title="a > b">{LONG}</p><script>if (a < b) "</p>"</script><p>{LONG}</p>
     <form action="/send"><label>Your name</label><input name=n><button>Send</button></form></div>
     <div class="sidebar"><p>{LONG}</p></div><p class="notice">{LONG}</p><!-- <p>hidden</p> -->""",
     f"Heading of the day\n\n{LONG}\n\n{LONG}"),
    (f"""<table><tr><td><a href=1>News</a><td><a href=2>Sport</a><td><a href=3>Money</a></table><h1>What happened on that day</h1>
     <p>{LONG}</p><p>{LONG}</p><p><a href=4>Next</a></p><p><a href=5>Back</a></p>""",
     f"What happened on that day\n\n{LONG}\n\n{LONG}"),
    ("<article><p>1 &lt; 2 &#x1F600; &unknown; &amp</p><p>\t two \n words </p></article", "1 < 2 😀 &unknown; &\n\ntwo words"),
]


def test_main_text(spark):
    rows = [(i, "u", page, "extra") for i, (page, _) in enumerate(PAGES)] + [(None, None, PAGES[3][0], None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    for row in found:
        text = PAGES[3 if row["page_id"] is None else row["page_id"]][1]
        assert (row["text"], row["n_chars"]) == (text, len(text))
    assert extract_main_text(pages.limit(0)).count() == 0


def test_broken_markup():
    """Unclosed tags, quotes and comments keep the text before them."""
    assert [b[0] for b in text_blocks("<p>one<p class='x>two</p><p>three")][0] == "one"
    assert [b[0] for b in text_blocks("<p>one<!-- two")] == ["one"]
    assert [b[0] for b in text_blocks("<p>one<script>two")] == ["one"]
    assert len(text_blocks("<" * 20_000 + "<p>x" + "<a b='" * 2000)) >= 1

"""Main text of made-up web pages."""

import time

from medledger.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="layout"><div id="post-{n}" class="story"><h1>Boats &amp; nets {n}</h1>
<p>The  boats left <i>early</i> today<br>and came back late.<p>Nobody saw them go.</div>
<div class="comments"><p>A reader says far more than the article does, at great length and with no purpose.</p></div></div>
<form><p>Your name</p></form><div class="cookie-notice">We use cookies</div><footer>&copy; harbour</footer></body></html>"""


def test_article_without_furniture(spark):
    rows = [(n, f"https://news.example.org/{n}", PAGE.format(n=n), "x") for n in range(5)]
    rows += [(5, None, None, "x"), (6, "no host", "", "x"), (7, "https://other.example.org", "<p>Only <b>this", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in page_text.page_texts(pages).collect()}
    for n in range(5):
        text = f"Boats & nets {n}\nThe boats left early today and came back late.\nNobody saw them go."
        assert (got[n].text, got[n].n_chars) == (text, len(text))
    assert [got[n].text for n in (5, 6, 7)] == ["", "", "Only this"]


def test_unclosed_and_stray_tags():
    html = "<body></div><article><p>one<p>two</span><table><tr><td>cell<td>next</table><!-- gone --></article"
    assert page_text.main_text(html, None) == "one\ntwo\ncell\nnext"


def test_headline_and_lead_outside_the_body_container(spark):
    body = "<p>" + "The boats left early and came back late. " * 20
    layouts = ["<article><header><h1>Title {n}</h1></header><p>Lead {n}</p><div class='entry-content'>{body}</div></article>",
               "<div class='page'><h1><a href='/{n}'>Title {n}</a></h1><div>Lead {n}</div><div class='text'>{body}</div></div>",
               "<main><header><h1>Title {n}</h1></header><section>Lead {n}</section><section>{body}</section></main>"]
    site = "<body><div class='top'>Harbour news since 1900</div><div class='links'><a href='/'>Home</a></div>{}</body>"
    rows = [(n, f"https://{n % 3}.example.org/{n}", site.format(layouts[n % 3].format(n=n, body=body))) for n in range(60)]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for row in got:
        assert row.text == f"Title {row.page_id}\nLead {row.page_id}\n" + " ".join(body[3:].split())


def test_page_partly_outside_the_usual_container():
    usual, other = "<article><p>Short end.</article>", "<div class='special'><h1>Title</h1><p>Long part of the text.</div>"
    assert page_text.main_text(f"<body>{other}{usual}</body>", ["/body/aside"]) == "Title\nLong part of the text.\nShort end."


def test_names_of_article_parts_are_no_furniture():
    parts = ["<div class='article-header'><h1 id='search'>Nets</h1></div>", "<p class='alert'>Mind the tide.</p>",
             "<section id='discussion'><h2 id='related-work'>Others</h2><p>They fish <a href='/x'>too</a>.</p></section>",
             "<section id='comments'><p>What we think of it.</p></section>"]
    furniture = ("<div class='related'><h3>More</h3><ul><li><a href='/1'>Boats of the north</a><li><a href='/2'>Old ropes</a></ul>"
                 "</div><div class='share-buttons'>Tell a friend</div>")
    text = "Nets\nMind the tide.\nOthers\nThey fish too.\nWhat we think of it."
    assert page_text.main_text(f"<body><article>{''.join(parts)}{furniture}</article></body>", None) == text
    outside = text.removesuffix("\nWhat we think of it.")  # there, such an id names the readers' comments
    assert page_text.main_text(f"<body><div>{''.join(parts)}{furniture}</div></body>", None) == outside


def test_messages_replies_and_headers():
    page = ("<body><div class='notice'>This site moves on Friday.</div><div class='post'><header><h1>Headline</h1></header>"
            "<p>Text.</p><div class='share-price'><p>The share fell.</p></div></div><div class='replies'><p>I agree.</p></div>"
            "<div class='discussion'><p>I do not.</p></div></body>")
    assert page_text.main_text(page, None) == "Headline\nText.\nThe share fell."


def test_broken_tags_take_linear_time():
    began = time.monotonic()
    cut_off = "<p>Text.</p><a " + " ".join(f'data-{k}="{k}" title=\'x\'' for k in range(5000))
    assert page_text.main_text(cut_off, None) == "Text."
    for part in ("<b", '<b "', "<b ='", "<!", "<b a=\"' "):
        page_text.main_text("<p>Text.</p>" + part * 20_000, None)
    assert time.monotonic() - began < 10


def test_quotes_in_tags():
    assert page_text.main_text("<p title='a > b' lang=\"x\">It's <b title=5\">5\" long</b></p><p>\"Yes\"</p>", None) == (
        "It's 5\" long\n\"Yes\"")

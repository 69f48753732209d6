"""Main texts of pages that the tests write themselves."""

from shelfwise.llm.pages import extract_pages

CLUTTER = ('<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p><article>x";</script></head><body class="home page">'
           '<nav><ul><li><a href="/a">Menu<li><a href="/b">More</a></ul></nav><!-- <p>no</p> --><div class="ad top">Buy this now</div>'
           "<div id='cookie-notice'>We use cookies</div><aside>On the side</aside>{}<section class=comments><p>First! A long comment by a reader, longer "
           "than the text of some short article on the same host, which must not win.</section><form><p>Name</form><footer>&copy; us</footer></body></html>")


def page(body, name="post-17"):
    return CLUTTER.replace("{}", f'<div class="{name}">{body}</div>')


def test_main_text_by_the_path_that_a_host_agrees_on(spark):
    body = "<h1>A &amp; B</h1><p>One  <b>bold</b>\n word<br>next line<p>Un&eacute;<ul><li>first<li>second</ul><table><tr><td>x<td>y</table>"
    text = "A & B\nOne bold word\nnext line\nUné\nfirst\nsecond\nx\ny"
    links = '<div class="list">' + '<a href="/x">A very long link text that leads away from here</a> ' * 20 + "</div>"
    rows = [(i, f"https://Host.example/{i}", page(body, f"post-{i}") + links) for i in range(5)]
    rows += [(10, "https://host.example/short", page("<p>Short.", "post-3").replace("<aside>", "<div class=intro>Twenty words of an intro here</div><aside>")),
             (11, "https://other.example/", "<p>Only this, <i>no</i> container"), (12, "not an address %%", page("<p>lost")), (13, None, None),
             (14, "https://other.example/e", ""), (None, "https://other.example/n", "a < b <i>and</i> 1 > 0")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == [text] * 5
    assert got[10] == "Short." and got[11] == "Only this, no container" and got[12] == "lost"
    assert got[13] == got[14] == "" and got[None] == "a < b and 1 > 0"


def test_articles_keep_text_around_their_largest_part(spark):
    long = "Words of the story go on. " * 20
    lead = "<h1>Headline</h1><p>Lead</p>"
    bodies = {"nested": f"<article>{lead}<div class=content><p>{long}</div></article>",
              "sections": f"<article>{lead}" + f"<section class=part><p>{long}</section>" * 3 + "</article>",
              "table": f"<article>{lead}<table>" + f"<tr><td>{long}<td>{long}" * 3 + "</table><p>End</article>",
              "plain": f"<div class=post>{lead}<div class=content><p>{long}</div></div>",
              "parts": f"<div class=post><div class=a>Headline</div><div class=b>{long}</div><div class=c>{long}</div></div>"}
    frame = '<body><div class=frame>{}</div><div class=other>Made by us</div><div class=list><a href="/">Elsewhere</a></div></body>'
    rows = [(name, f"https://{name}.example/", frame.format(body)) for name, body in bodies.items()]
    got = {r.page_id: r.text.split("\n") for r in extract_pages(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    long = long.strip()
    assert got == {"nested": ["Headline", "Lead", long], "sections": ["Headline", "Lead"] + [long] * 3,
                   "table": ["Headline", "Lead"] + [long] * 6 + ["End"], "plain": ["Headline", "Lead", long], "parts": ["Headline", long, long]}


def test_a_few_words_at_the_path_of_the_host_do_not_replace_an_article(spark):
    long = "Words of the story go on. " * 20
    rows = [(i, f"https://host.example/{i}", f"<body><div class=post>{long * 2}</div></body>") for i in range(3)]
    rows.append((3, "https://host.example/3", f"<body><div class=post>Filed under news</div><article>{long}</article></body>"))
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == long.strip()


def test_wrappers_with_names_of_clutter_keep_the_article(spark):
    text = "Words of the story go on. " * 20
    aside = "<div class=sidebar>Beside the story</div><div class=comments><article class=comment-body>A reader writes</article></div>"
    article = f"<article><h1>Headline</h1><p>{text}</article>"
    # The last page has more text in comments than in its article.
    bodies = [f"<div class=has-sidebar><div class=post>Headline<p>{text}</div>{aside}</div>", f"<div class=content-sidebar-wrap>{article}{aside}</div>",
              f"<article class='post with-comments'>Headline<p>{text}</article>{aside}", f"<article class='post share'>Headline<p>{text}</article>{aside}",
              f"<form id=page><div class=post>Headline<p>{text}</div>{aside}</form>",
              f"{article}<div class=comments>" + f"<article class=comment-body>{text}</article>" * 5 + "</div>"]
    rows = [(i, f"https://{i}.example/", f"<html class='no-js banner'><body>{body}</body></html>") for i, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Headline\n" + text.strip() for i in range(len(bodies))}


def test_parts_with_names_of_clutter_that_are_most_of_an_article(spark):
    text = "Words of the story go on. " * 20
    bodies = [f'<main><h1>Headline</h1><div class="ad-free-story">{text}</div></main>',
              f'<article><h1>Headline</h1><p class="related-work">{text}<p class="related">More like this</article>',
              f'<article><h1>Headline</h1><p>{text}<div class="widget">Vote now</div><div class=comments>{text * 3}</div></article>']
    rows = [(i, f"https://{i}.example/", f"<body>{body}</body>") for i, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Headline\n" + text.strip() for i in range(len(bodies))}


def test_empty_tables(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string, path string")).count() == 0

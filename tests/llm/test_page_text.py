"""Main texts of made-up pages."""

import html
import random

from lodestat.llm import page_text

WORDS = ["river", "stone", "café", "AT&T", "a<b", "of", "the", "ten", "“quoted”"]


def article(draw):
    """Blocks of text, as written and as HTML."""
    blocks = [" ".join(draw.choices(WORDS, k=draw.randrange(4, 40))) for _ in range(draw.randrange(2, 7))]
    marked = [html.escape(b).replace("river", "<em>ri</em>ver").replace(" of ", "\n\t of&nbsp;") for b in blocks]
    return blocks, marked


def semantic(i, draw):
    blocks, (head, *rest) = article(draw)
    other = [" ".join(draw.choices(WORDS, k=30)) for _ in range(9)]
    return blocks, f"""<!DOCTYPE html><html><head><title>Page {i}</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Site {html.escape(other[0])}</h1></header><nav><ul><li><a href="/a?b>c">{html.escape(other[1])}</a></ul></nav>
    <div class="cookie-notice">{html.escape(other[2])}</div><!-- <article>no</article> -->
    <article class="post comments-open"><header><h1>{head}</h1></header><script>var x = "<p>no</p>"</script>
    <p>{'<p>'.join(rest)}<aside>{html.escape(other[3])}</aside><form><label>Name</label><input value="x"></form>
    <section id="comments"><article class="comment"><p>{html.escape(other[4])}</p></article></section></article>
    <div id="sidebar-1">{html.escape(other[5])}</div><footer>&copy; {html.escape(other[6])}</footer>"""


def plain(i, draw):
    """No element tells what the main text is; only the other pages do."""
    blocks, (head, *rest) = article(draw)
    return blocks, f"""<html><head><title>Page {i}</title></head><body><div id=top><a href=/>Home</a> <a href=/n>News {i}</a></div>
    <div id=text><h2>{head}</h2>{''.join(f'<div class="par">{p}<br></div>' for p in rest)}</div>
    <div id=end>All rights reserved by the same firm</div></body></html>"""


def test_main_text(spark, monkeypatch):
    draw = random.Random(8)
    made = [("one.example", *semantic(i, draw)) for i in range(40)] + [("two.example", *plain(i, draw)) for i in range(40)]
    rows = [(i, f"https://{host}/{i}", page, "old") for i, (host, _, page) in enumerate(made)]
    rows += [(100, None, "<p>alone</p>", ""), (101, "no url", None, ""), (102, "http://x/", "", None), (103, "http://x/", "bare &amp; text", None)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string").repartition(6)
    expected = {i: "\n\n".join(blocks) for i, (_, blocks, _) in enumerate(made)} | {100: "alone", 101: "", 102: "", 103: "bare & text"}
    for limit in (64 << 20, 0):
        monkeypatch.setattr(page_text, "BROADCAST_BYTES", limit)
        found = page_text.extract_main_text(pages)
        assert found.columns == ["page_id", "url", "text"]
        got = found.collect()
        assert len(got) == len(rows) + 1
        assert {r.page_id: r.text for r in got} == expected
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_wrapper_has_optional_and_repeated_groups():
    wrapper, other = page_text.Wrapper(), page_text.Wrapper()
    wrapper.align("<h1>a</h1><p>b<p>c")
    wrapper.align("<h1>a</h1><p>b</p><hr><div class=x2>e</div>")
    other.align("<h1>d</h1><h2>e</h2><p>f</p><h2>g</h2><ul><li>h</ul>")
    wrapper.merge(page_text.Wrapper(other.to_dict()))
    assert wrapper.expression() == "<h1>#</h1>((<h2>#</h2>)?<p>#</p>)+(<div.x>#</div>)?(<ul><li>#</li></ul>)?"


def test_deep_and_broken_pages():
    deep = "<div>" * 5000 + "far down" + "</div>" * 5000 + '<p title="open>after</p><a <b'
    wrapper = page_text.Wrapper()
    for page in (deep, "<" * 10000, "</p></div>", "<script>never closed", "&#0;&#xFFFFFFFF;&bogus;"):
        wrapper.align(page)
        page_text.main_text(page, dict(wrapper.places()))
    assert page_text.main_text(deep, dict(wrapper.places())).startswith("far down")

"""Test HTML layout on examples and text completeness against the standard library parser. All pages are synthetic."""

from collections import Counter
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm import queries
from cinefold.llm.html_text import render
from tests.llm.corpus import collect_multiset, read_table_rows

LAYOUT_CASES = {
    "<h1>A</h1>\n<p>b \n <i>c</i>d<p>e<br>f<div>g</div>h": "A\n\nb cd\n\ne\nf\n\ng\nh",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol></ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  2. f\n\ng"
    ),
    "<table><caption>T<tr><th>name<th>n<tr><td>x<td>100<td>!</table>": "T\nname  n\nx     100  !",
    "<table><td rowspan=2>a<td>bbb<td>c<tr><td>d<br>e<td>f<tr><td colspan=2>g<td>h": (
        "a  bbb  c\n   d    f\n   e\ng       h"
    ),
    "<table><tr><td><table><td>a<td>b</table><td>c</tr>stray</table>": "stray\na  b  c",
    "a<pre>\n b  <b>c</b>\n\n d</pre><blockquote>e<br>f</blockquote>": "a\n\n b  c\n\n d\n\n  e\n  f",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<script>x='</p>'</script>a<!-- <p>b -->c<style>p{}</style><noscript>d</noscript><template><p>e</template>f": "acf",
    "<p hidden>a<p style='DISPLAY: none'><b>b</b><p>c": "c",
    "<div style='visibility:hidden'>a<span style='visibility:visible'>b</span></div>": "b",
    "<p class='x ad'>a<p id=k class=ad>b<style>.ad{display:none}#k{display:block}</style>": "b",
    "<style>@media print{p{display:none}}</style><p>a": "a",
    "<details><summary>a</summary>b<p>c</details><details open>d</details><dialog>e</dialog>": "a\nd",
    "<a title='>'>a</a> &lt;&amp;&nbsp;&#233; 1 < 2 <b": "a <& é 1 < 2",
    "<b><p>a</b>b</p>c</p>d<svg><desc/><text>e</text></svg>": "ab\n\nc\n\nde",
    "&#" + "9" * 5000 + ";": "\ufffd",
}
TAGS = "p div b li ul ol table tr td tbody caption pre h1 dd br blockquote select option".split()


@pytest.mark.parametrize(
    ("html", "text"), LAYOUT_CASES.items(), ids=range(len(LAYOUT_CASES))
)
def test_layout(html, text):
    assert render(html) == (None, text)


def test_title_is_returned_separately():
    assert render("<head><title> A &amp;\n<b> </title><body>c") == ("A & <b>", "c")
    assert render(None) == render("") == (None, "")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    _, text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_html_is_fully_rendered(opening):
    assert render(f"{opening}x " * 2000 + "<i hidden><b>x")[1].count("x") == 2000


class VisibleLetterParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.seen, self._unseen = Counter(), False

    def handle_starttag(self, tag, attrs):
        self._unseen = tag in ("script", "style", "title")

    def handle_data(self, data):
        self.seen.update("" if self._unseen else filter(str.isalpha, data))


def test_extracts_all_visible_letters(spark, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages", "page_id", "html")
    expected = Counter((page_id, *render(html)) for page_id, html in pages)
    assert collect_multiset(queries.page_texts(spark, corpus_dir)) == expected
    for _, html in pages:
        parser = VisibleLetterParser()
        parser.feed(html or "")
        parser.close()
        assert Counter(filter(str.isalpha, render(html)[1])) == parser.seen


def test_svg_title_is_not_used_as_page_title():
    assert render("<svg><title>Icon</title></svg><p>Text") == (None, "Text")
    assert render("<svg><title>Icon</title></svg><title>Page</title>") == ("Page", "")

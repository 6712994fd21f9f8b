import html
import re

import pytest

from tests.llm.samples import prose, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.html_text import extract_main_text

# All pages and reader comments are synthetic test data.
ONE = prose(1, 70)
TWO = prose(2, 50)
THREE = prose(3, 90)
CHATTER = prose(4, 120)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
TEXT = f"{ONE} {TWO} {THREE}"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><div>kim{n}</div><div>{prose(n, 12)}</div></div>" for n in range(4)
)
THREAD = "".join(
    f"<div class=k><div class=w>kim{n}, 3 May</div><p>{prose(n, 90)}</p></div>"
    for n in range(30)
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}"
        f'<div class="ad-slot">{CHATTER}</div></article><section id="comments"><article><p>{CHATTER}</p></article>'
        f"</section></main><aside><p>{CHATTER}</p></aside><form><p>Sign up, now.</p></form><footer>Bye.</footer>",
        f"Title {TEXT}",
    ),
    "nothing but ratios to go by": (
        f'<div class="a">{MENU}</div><div class="b">We use biscuits. Accept?</div><div class="c"><h2>Title</h2>{BODY}'
        f'</div><div class="d">{COMMENTS}</div><div class="e"><p>All rights reserved.</p></div>',
        f"Title {TEXT}",
    ),
    "an unnamed thread that outweighs the article": (
        f"<div class=a>{BODY}</div><div class=b>{THREAD}</div>",
        TEXT,
    ),
    "an unnamed thread in the main element": (
        f"<main><article><p>{ONE}</article><div>{THREAD}</div></main>",
        ONE,
    ),
    "articles inside the article": (
        f"<article>{BODY}<article><p>{CHATTER}</p></article></article>",
        TEXT,
    ),
    "sections with headings are no thread": (
        f"<div>{f'<section><h2>Part</h2><p>{TWO}</section>' * 4}</div><div class=x>Weather: fine</div>",
        " ".join([f"Part {TWO}"] * 4),
    ),
    "an outline is no thread": (
        f"<div><p>{ONE}<ul>{'<li>fruit<ul><li>pear</ul>' * 3}</ul><ol>{'<li><p>stir</p>' * 3}</ol><p>{TWO}</div>",
        f"{ONE} {'fruit pear ' * 3}{'stir ' * 3}{TWO}",
    ),
    "names that only mention furniture": (
        f'<div class="page has-sidebar"><div class="post tag-cookies">{BODY}</div></div><div>Weather: fine</div>',
        TEXT,
    ),
    "generated names": (
        f'<div class="css-1ad3f">{BODY}</div><div class=ad2>{CHATTER}</div><div>Bye</div>',
        TEXT,
    ),
    "names in camel case": (
        f"<div>{BODY}<p id=sideBar>{CHATTER}<p class=userCommentText>{CHATTER}</div>",
        TEXT,
    ),
    "long comments in a form around everything": (
        f'<form><div>{BODY}</div><div class="comments">{f"<p>{CHATTER}" * 9}</div></form>',
        TEXT,
    ),
    "hidden and sponsored words inside a block": (
        '<p>One <span hidden>no <span>no</span> no</span>two <a class="ad" href=x>buy</a> <img hidden>three'
        ' <span class="comment">four</span><b style="DISPLAY: none">no<p>five',
        "One two three four five",
    ),
    "a table layout": (
        f"<table><tr><td>{MENU}<td class=x>{BODY}<td class=y>Weather: fine</table>",
        TEXT,
    ),
    "short blocks among paragraphs": (
        f"<div><p>{ONE}<h3>Steps</h3><ol>{'<li>stir' * 9}</ol><blockquote><p>Yes.</blockquote><p>{TWO}</div>",
        f"{ONE} Steps {'stir ' * 9}Yes. {TWO}",
    ),
    "a heading beside the body": (
        f"<article><h1>Title</h1><div class=body>{BODY}</div></article>",
        f"Title {TEXT}",
    ),
    "a tiny article": (
        f'<div class="ad">{CHATTER}</div><div>{ONE}</div><article><p>Hi</p></article>',
        "Hi",
    ),
    "an empty article": (
        f'<nav>{MENU}</nav><div class="ad">{ONE}</div><article></article><footer>Bye.</footer>',
        "",
    ),
    "a form around everything": (
        f"<form><nav>{MENU}</nav><div>{BODY}</div><footer>{ONE}</footer></form>",
        TEXT,
    ),
    "markup inside a block": (
        '<p title="a>b">caf&eacute;\n <b>bo</b>ld &amp;lt; 1 < 2<br>next&#x21;<!-- <p>no --></p>',
        "café bold &lt; 1 < 2 next!",
    ),
    "invisible text": (
        '<title>No</title><script>x = "</p><p>no"</script><style>p{}</style><p hidden>No, no.</p><P>Yes</P>',
        "Yes",
    ),
    "stray and missing end tags": (
        f"</div></p><div><p><b>{ONE}<p>{TWO}<a href='x",
        f"{ONE} {TWO}",
    ),
    "a reference beyond all numbers": (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
    "very deep": (f"{'<div>' * 50_000}deep", "deep"),
    "very long": (BODY * 2000, " ".join([TEXT] * 2000)),
    "no markup": ("just text", "just text"),
    "links only": (MENU, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = table(
        spark,
        [(name, page) for name, (page, _) in PAGES.items()] * 2,
        "name string, html string",
    )
    return (
        with_conflicting_columns(pages_df)
        .select("name", extract_main_text("html"))
        .collect()
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        table(spark, [], "html string").select(extract_main_text("html")).collect()
        == []
    )


def test_query_returns_article_text_for_each_page(spark, corpus):
    pages_df = queries.read_corpus_table(spark, corpus, "pages")
    for page in pages_df.join(
        queries.page_articles(spark, corpus), "page_id", "left"
    ).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
        assert page.n_chars == len(page.text)

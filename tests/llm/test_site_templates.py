"""Test main text extraction and site template removal. All pages and hosts here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm import jobs
from tagstream.llm.html_page import Page
from tagstream.llm.site_templates import extract_main_text
from tests.llm.corpora import collect_by_id, generate_text, table
from tests.support import stored

CASES = [
    ("", ""),
    ("plain  text\n only", "plain text only"),
    ("<P>a &amp; b&#33; &eacute;&nbsp;&lt;p&gt;<p>1 < 2", "a & b! é <p>\n1 < 2"),
    (
        "<p>in<b>li</b>ne<br>next<p><b>open<p>third</p>tail",
        "inline\nnext\nopen\nthird\ntail",
    ),
    ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->x", "x"),
    ("<p title='a > b' hidden>no</p><p data-x=\"hidden>\">yes", "yes"),
    ("<ul><li>one<li>two<ul><li>deep</ul><li>three</ul>", "one\ntwo\ndeep\nthree"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    (
        "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><footer>f</footer>",
        "text",
    ),
    (
        "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>see <a>it</a> here",
        "see it here",
    ),
    (
        "<p>out</p><main><p>a<span class=ad>buy</span>b<form><p>f</form><p><a>link</a>",
        "ab\nlink",
    ),
    (
        "<article><header><h1>T</h1><p>by</p></header>a<article>comment</article></article>",
        "T\na",
    ),
    (
        "<p>story</p><div id='reader-comments'><article>a long comment</article></div>",
        "story",
    ),
    (
        "<form><div class=has-sidebar><article>text</article><nav>n</nav></div></form>",
        "text",
    ),
    (
        "<div class='shadow header-less'></div><p class=download>kept</p><p role=alert>no",
        "kept",
    ),
    (
        "<div>teaser</div><div><h1><a>T</a></h1><p>the story</div><div>reply</div>",
        "T\nthe story",
    ),
    (
        "<div class='page has-sidebar'><p>story</p><div class=sidebar>side</div></div>",
        "story",
    ),
    (
        "<div id=layout-with-ads><p class=no-comments>story<p class='ad no-print'>buy",
        "story",
    ),
    (
        "<p>out</p><article class='post category-social tag-cookies'>recipe</article>",
        "recipe",
    ),
    (
        "<article>story<div class=category-menu>all</div><p class=casino-ad>bet</article>",
        "story",
    ),
    ("<article><p>cut off <a href='x", "cut off"),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
]


@pytest.mark.parametrize(("markup", "text"), CASES, ids=range(len(CASES)))
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup, site=0).main_text(set()) == (text, 0)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <b> </b> <div> </div> <td> <tr> <br> x".split())
    )
)
def test_preserves_text_in_malformed_html(fragments):
    text, _ = Page("".join(fragments), site=0).main_text(set())
    assert text.count("x") == fragments.count("x")


def test_extracts_articles_from_sample_pages(spark, corpus_dir, sample_dir):
    expected = {}
    for page in stored(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = page["url"], text, len(text)
    assert (
        collect_by_id(jobs.page_texts(spark, corpus_dir), "url", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_removes_unmarked_templates_only_on_host_where_they_recur(spark, max_broadcast):
    def build_article_blocks(n):
        return [generate_text(n, 30), *["Often quoted"] * (n < 3)]

    def build_page(n):
        paragraphs = "".join(
            f"<p>{block}" for block in [*build_article_blocks(n), "Follow us"]
        )
        cells = f"<table><td>Price<td>{n}</table>"
        return f"<div class=c{n}><p>Welcome<p>Motto</div><div>{paragraphs}{cells}</div>"

    urls = [f"https://user@News.example.org:80/{n}" for n in range(3)]
    urls += [f"http://news.example.org?{n}" for n in range(3)]
    urls += [
        "https://other.example.org/1",
        "https://other.example.org/2",
        None,
        None,
        "",
    ]
    pages_df = table(
        spark, "pages", [(n, url, build_page(n)) for n, url in enumerate(urls)]
    )
    extracted_df = extract_main_text(pages_df, max_broadcast=max_broadcast)
    actual = collect_by_id(extracted_df, "text", "n_template_blocks")
    for n in range(6):
        assert actual[n] == ("\n".join([*build_article_blocks(n), "Price", str(n)]), 3)
    for n in range(6, len(urls)):
        assert actual[n] == (
            f"Welcome\nMotto\n{generate_text(n, 30)}\nFollow us\nPrice\n{n}",
            0,
        )


def test_duplicate_articles_are_not_treated_as_templates(spark):
    rows = [(n, "http://a.example.org", "<p>copied page") for n in range(6)]
    rows += [
        (n, "http://b.example.org", f"{n}<article><p>copied page") for n in range(6, 12)
    ]
    rows += [(12, "http://a.example.org", None)]
    actual = collect_by_id(extract_main_text(table(spark, "pages", rows)), "text")
    assert actual == {n: ("copied page" if n < 12 else "",) for n in range(13)}


@pytest.mark.parametrize("tag", ["h1", "h2"])
def test_removes_unmarked_comments_that_differ_per_page(spark, tag):
    def build_page(n):
        article = f"<{tag}>Title {n}</{tag}><div><p>{generate_text(n, 40)}</div><div><p>End {n}</div>"
        return f"<div>{article}</div><div><h3>Readers say</h3><div><p>{generate_text(-n, 20)}</div></div>"

    pages_df = table(
        spark,
        "pages",
        [(n, "http://a.example.org", build_page(n)) for n in range(1, 4)],
    )
    expected = {
        n: (f"Title {n}\n{generate_text(n, 40)}\nEnd {n}",) for n in range(1, 4)
    }
    assert collect_by_id(extract_main_text(pages_df), "text") == expected


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_removes_layout_specific_boilerplate_from_articles(spark, max_broadcast):
    wrappers = ["<div class=news>", "<div class=blog>", "<section>"]

    def build_article_blocks(n):
        return [generate_text(n, 40), *["Often quoted"] * (n < 15)]

    def build_page(n):
        blocks = "".join(
            f"<p>{block}"
            for block in [*build_article_blocks(n), f"Follow desk {n % 3}"]
        )
        return f"{wrappers[n % 3]}<article id=post-{n}>{blocks}</article><footer>Imprint</footer>"

    pages_df = table(
        spark, "pages", [(n, "http://a.example.org", build_page(n)) for n in range(24)]
    )
    extracted_df = extract_main_text(pages_df, max_broadcast=max_broadcast)
    actual = collect_by_id(extracted_df, "text", "n_template_blocks")
    assert actual == {n: ("\n".join(build_article_blocks(n)), 1) for n in range(24)}


def test_layout_includes_wrapper_containing_only_the_article():
    wrappers = ["<div class=news>", "<div class=blog>", "<div class=blog>"]
    news_layouts, blog_layouts, longer_blog_layouts = (
        Page(f"{wrapper}<article>{'<p>text' * n}</article>", site=0).layouts()
        for n, wrapper in zip((1, 1, 2), wrappers)
    )
    assert news_layouts != blog_layouts == longer_blog_layouts


def test_preserves_article_revisions_with_dedicated_layout(spark):
    html_pages = [f"<main><p>{generate_text(0, 40)}<p>Update {n}" for n in range(6)]
    html_pages += [f"<article><p>{generate_text(n, 40)}" for n in range(6, 12)]
    pages_df = table(
        spark,
        "pages",
        [(n, "http://a.example.org", markup) for n, markup in enumerate(html_pages)],
    )
    actual = collect_by_id(extract_main_text(pages_df), "text")
    assert all(actual[n] == (f"{generate_text(0, 40)}\nUpdate {n}",) for n in range(6))


def test_blocks_removed_by_markup_rules_are_not_counted_as_templates():
    page, other_page = (
        Page(
            f"<nav>Menu</nav><p>Motto<article><p>{article_text}<p>Follow us<aside>Advert",
            site=0,
        )
        for article_text in ("one", "other")
    )
    assert page.main_text(other_page.subtrees()) == ("one", 1)

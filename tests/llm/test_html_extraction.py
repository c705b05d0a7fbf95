"""HTML extraction tests. All sites and pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclefloor.llm.html_extraction import extract_main_text, induce_wrappers
from cyclefloor.llm.html_tree import parse_html
from cyclefloor.llm.tables import SCHEMAS
from cyclefloor.llm.wrappers import (
    prune_to_template,
    main_text,
    match_trees,
    merge_wrappers,
    build_page_wrapper,
)
from tests.llm.sites import Site
from tests.llm.support import (
    make_df,
    kept_clashing_columns,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = st.lists(
    st.sampled_from(
        "< > / = \" ' & ; # x <p> </p> <div </div> <a </a> <!-- --> <script> <h1> <li>".split()
        + [" ", " class=ad", "<span", "</span>", "<article>", "<header>", "<nav>"]
    )
).map("".join)


def make_article(seed):
    return [prose(seed, 4), *(prose(1_000 * seed + i, 25) for i in range(1 + seed % 4))]


def make_page_without_template_hints(seed):
    """Build a page whose boilerplate is only detectable by comparing pages of the same site."""
    headline, *paragraphs = make_article(seed)
    optional_banner = "<div class=e><p>Spring sale</p></div>" * (seed % 2)
    return f"""
        <div class=a><div>Home</div><div>About us</div></div>{optional_banner}
        <div class=b><h2>{headline}</h2><div class=c>Buy product {seed % 3}</div>
        <p>{"<p>".join(paragraphs)}<p>Thanks for reading.</div>
        <div class=d>{prose(0, 150)}</div>"""


def extract_texts(spark, pages, wrappers_df=None):
    pages_df = make_df(
        spark, [(i, *page) for i, page in enumerate(pages)], SCHEMAS["pages"]
    )
    return [
        row.text
        for row in extract_main_text(pages_df, wrappers_df).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; &#233;&copy; b</p>", "a &lt; é© b"),
        ("<p> un<b>brok</b>en \n\t line<br>next<p>block", "unbroken line next block"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->text",
            "text",
        ),
        ('<P TITLE="a > b">1 < 2</P>', "1 < 2"),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one two a b"),
        ("<p>cut off <a href='x", "cut off"),
        (
            "<nav>menu</nav><p>text<span class='ad'>buy <span>it</span> now</span></p>",
            "text",
        ),
        ("<p hidden>no</p><p style='display: none'>no</p><form>no</form>yes", "yes"),
        ("<div class='has-sidebar'><p>text</p></div><aside>no</aside>", "text"),
        (
            "<form><h1>Title</h1><p>A page in a form</p></form>",
            "Title A page in a form",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header><p>Text"
            "</article><div id=comments><article><p>A long opinion of a reader</article></div>",
            "Title Text",
        ),
        (
            "<div><h1>Title</h1><p>The text itself</p></div><div><p>An undeclared remark</p></div>",
            "Title The text itself",
        ),
        (
            "<div><h2>Hi</h2><div><p>A far longer body</p></div></div>",
            "Hi A far longer body",
        ),
        (
            "<div><h1><a href='/'>Site</a></h1>motto</div><main><h1>Title</h1><p>The text</main>",
            "Title The text",
        ),
        (
            "<div class=a><p>The text itself</div><div class=b>"
            "<div><p>One remark</div><div><p>Another remark</div></div>",
            "The text itself",
        ),
        (
            "<section><div><p>First part</div></section><section><div><p>Next part</div></section>",
            "First part Next part",
        ),
        (
            "<div>A rather long paragraph</div><div>End</div>",
            "A rather long paragraph End",
        ),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
        pytest.param(
            "&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}", id="huge reference"
        ),
        ("<footer>only furniture</footer>", ""),
    ],
)
def test_extracts_main_text_without_a_wrapper(html, expected):
    assert main_text(parse_html(html), None) == expected


@settings(deadline=None)
@given(FRAGMENTS, FRAGMENTS)
def test_arbitrary_pages_merge_and_yield_whitespace_normalised_text(html, other_html):
    wrapper = build_page_wrapper(parse_html(html))
    merge_wrappers(wrapper, build_page_wrapper(parse_html(other_html)))
    prune_to_template(wrapper)
    text = main_text(parse_html(html), wrapper)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("n_sites", "n_pages", "least_exact"), [(100, 20, 0.97), (500, 1, 0.9)]
)
def test_extracts_articles_across_layouts(n_sites, n_pages, least_exact):
    results = []
    for seed in range(5_000, 5_000 + n_sites):
        pages = [Site.draw(seed).page(1_000 * seed + i + 1) for i in range(n_pages)]
        wrapper, *other_wrappers = (
            build_page_wrapper(parse_html(html)) for html, _ in pages
        )
        for other_wrapper in other_wrappers:
            merge_wrappers(wrapper, other_wrapper)
        prune_to_template(wrapper)
        results += [
            (text, main_text(parse_html(html), wrapper)) for html, text in pages
        ]
    assert sum(expected == actual for expected, actual in results) >= least_exact * len(
        results
    )
    assert sum(expected in actual for expected, actual in results) >= 0.99 * len(
        results
    )


def test_tree_matching_preserves_order_and_prefers_the_larger_match():
    left = build_page_wrapper(parse_html("<h1>a</h1><div><p>b</p><ul><li>c</ul></div>"))
    right = build_page_wrapper(parse_html("<div><ul><li>x</ul></div><h1>y</h1>"))
    assert match_trees(left, right) == (5, [(1, 0)])


def test_removes_static_and_rotating_boilerplate_and_keeps_content(spark):
    hosts = ["one.example", "WWW.One.example:443"]
    pages = [
        (f"https://{hosts[i % 2]}/{i}", make_page_without_template_hints(i))
        for i in range(1, 31)
    ]
    assert extract_texts(spark, pages) == [
        " ".join(make_article(i)) for i in range(1, 31)
    ]

    wrappers_df = induce_wrappers(make_df(spark, pages, "url string, html string"))
    unseen = [
        (f"http://{host}.example/new", make_page_without_template_hints(77))
        for host in ("one", "two")
    ]
    unseen.append(("http://one.example/blank", f"<div class=d>{prose(0, 150)}</div>"))
    same_host, other_host, only_template = extract_texts(spark, unseen, wrappers_df)
    assert only_template == ""
    assert (
        same_host == " ".join(make_article(77)) and "Thanks for reading." in other_host
    )


def test_removes_rotating_boilerplate_with_hundreds_of_variants(spark):
    def make_page(seed):
        return make_page_without_template_hints(seed).replace(
            f"product {seed % 3}", f"product {seed % 300}"
        )

    pages = [("https://large.example/", make_page(i)) for i in range(1, 3_001)]
    pages += [
        ("https://small.example/", make_page_without_template_hints(i))
        for i in range(1, 31)
    ]
    pages += [pages[0], (None, "<p>no address"), ("https://large.example/", None)]
    articles = [" ".join(make_article(i)) for i in (*range(1, 3_001), *range(1, 31), 1)]
    assert extract_texts(spark, pages) == [*articles, "no address", ""]

    wrappers_df = induce_wrappers(make_df(spark, pages, "url string, html string"))
    unseen = [("https://large.example/new", make_page(7_777))]
    assert extract_texts(spark, unseen, wrappers_df) == [" ".join(make_article(7_777))]


def test_removes_boilerplate_from_hundreds_of_rare_slots(spark):
    seeds = range(1, 1_801)
    pages = [
        make_page_without_template_hints(i).replace(
            "class=c", f"class=c{i % 25}x{i % 8}"
        )
        for i in seeds
    ]
    actual = extract_texts(spark, [("https://one.example/", html) for html in pages])
    assert actual == [" ".join(make_article(i)) for i in seeds]


def test_host_wrapper_locates_short_article_and_excludes_menus(spark):
    def make_page(seed, n_words):
        links = f"<ul><li><a href=/>{prose(-seed, 3)}</a> <a href=/>more</a></ul>"
        return (
            f"<div class=x><h1>Title {seed}</h1><p>{prose(seed, n_words)}</p>{links}</div>"
            f"<div class=y><p>{prose(100 + seed, 60)}</p></div>"
        )

    lengths = [2, 200, 300, 250]
    pages = [
        ("https://one.example/", make_page(i, n_words))
        for i, n_words in enumerate(lengths)
    ]
    assert extract_texts(spark, pages) == [
        f"Title {i} {prose(i, n)}" for i, n in enumerate(lengths)
    ]


def test_article_duplicated_on_most_host_pages_is_not_boilerplate(spark):
    seeds = [*range(1, 13), *[5] * 200]
    pages = [
        (f"https://one.example/{i}", make_page_without_template_hints(n))
        for i, n in enumerate(seeds)
    ]
    assert extract_texts(spark, pages) == [
        " ".join(make_article(seed)) for seed in seeds
    ]


def test_article_element_is_kept_when_identical_on_every_host_page(spark):
    copies = [
        f"<div><a href=/>link {i}</a></div><article><p>The story</article>"
        for i in range(9)
    ]
    assert (
        extract_texts(spark, [("https://one.example/", html) for html in copies])
        == ["The story"] * 9
    )


def test_preserves_all_edge_case_rows(spark):
    paragraphs = [prose(i, 30) for i in range(5_000)]
    rows = [
        (None, None, "<p>no address"),
        (1, "https://one.example/", None),
        (2, "not an address", ""),
        *[(3, "https://one.example/", "<p>twice")] * 2,
        (4, "https://one.example/long", "<p>".join(["", *paragraphs])),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 AS text")
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        "no address",
        "",
        "",
        "twice",
        "twice",
        " ".join(paragraphs),
    ]
    assert all(map(kept_clashing_columns, actual))


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []

"""Test main text extraction using HTML markup and per-host templates. All sites are synthetic."""

import html
import random
import re

from clicktrail.llm import plans
from clicktrail.llm.tree_matching import align, max_matching_size
from clicktrail.llm.wrappers import extract_main_text, induce_wrappers
from tests.helpers import NO_BROADCAST, create_df, settings
from tests.llm.corpus import (
    generate_text,
    records,
    read_table_records,
    with_conflicting_columns,
)

SINGLE_PAGE_CASES = {
    None: [],
    "": [],
    "plain 1 < 2 &amp; 3 &gt; 2 &#233;&#xE9; &unknown;": [
        "plain 1 < 2 & 3 > 2 éé &unknown;"
    ],
    "<P>un<b>bro</b>ken\n\t text<br>goes&nbsp;on<p>next": [
        "unbroken text goes on",
        "next",
    ],
    "<ul><li>a<li>b<ol><li>c</ul>d": ["a", "b", "c", "d"],
    '<title>no</title><script>a="</p><p>no"</script><style>no</style><!-- <p>no --><p title="a>b">yes': [
        "yes"
    ],
    "<header>no</header><nav>no</nav><p>yes<button>no</button></p><form>no</form><aside>no</aside><footer>no": [
        "yes"
    ],
    '<div class="has-sidebar"><p>yes<div id="user-comments"><article>no</article></div><p hidden>no': [
        "yes"
    ],
    "no<article><header><h1>Title</h1></header>one<div class=ad>no</div>two</article>": [
        "Title",
        "one",
        "two",
    ],
    "<div><a href=/>Home</a> | <a href=/x>About</a></div><p>See <a href=/y>this</a> too</p>": [
        "See this too"
    ],
    "<div class=c1><h1>Title</h1><p>The story</div><div class=c2><p>A reply</div>": [
        "Title",
        "The story",
    ],
    "<div><h1>Title</h1><p>The story</div><div><p>goes on</div>": [
        "Title",
        "The story",
        "goes on",
    ],
    "<div class=post-header><h1>A long title</h1></div><div class=body>Story</div>": [
        "A long title",
        "Story",
    ],
    "<p>cut<!-- off": ["cut"],
    '<p>cut<a href="off': ["cut"],
    "<div>" * 5000 + "deep" + "</span>" * 5000: ["deep"],
    "<p>long</p>" * 20_000: ["long"] * 20_000,
}


def extract_text_blocks(
    spark, pages: list[tuple[str | None, str | None]]
) -> list[list[str]]:
    pages_df = create_df(
        spark,
        "page_id long, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    return [
        row["blocks"]
        for row in records(
            extract_main_text(with_conflicting_columns(pages_df.coalesce(2))), "page_id"
        )
    ]


def test_tree_matching_preserves_order_and_ancestry():
    seed_tree = (
        "",
        [("nav", [("a", [])]), ("div", []), ("div", [("h1", []), ("p", [])])],
    )
    tree = ("", [("div", [("p", []), ("ul", [])]), ("a", [])])
    assert max_matching_size(tree, seed_tree) == 3
    assert align(tree, seed_tree) == {
        (): "",
        (0,): "/2",
        (0, 0): "/2/1",
        (0, 1): "/2/ul",
        (1,): "/a",
    }


def test_standalone_page_is_extracted_using_markup_only(spark):
    pages_with_url = [
        (f"http://{n}.example", page) for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    pages = pages_with_url * 2 + [(None, page) for page in SINGLE_PAGE_CASES]
    assert extract_text_blocks(spark, pages) == [
        SINGLE_PAGE_CASES[page] for _, page in pages
    ]
    assert extract_text_blocks(spark, []) == []


def test_removes_boilerplate_shared_by_pages_of_same_host(spark):
    rng, pages, expected = random.Random(0), [], []
    shared_text = generate_text(rng, 200)
    for n in range(20):
        story = [generate_text(rng, 15) for _ in range(1 + n % 4)] + [
            "A saying that a few stories quote."
        ] * (n % 4 == 0)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in story)
        teaser = "<table><tr><td>Sale today</table>" * (n % 2)
        plain_html = f"{teaser}<div>Welcome</div><h5>Offer {n % 3}</h5><div>{body}</div><div>Imprint</div>"
        pages += [
            (f"https://Plain.example/{n}", plain_html),
            (
                f"http://marked.example:80/{n}",
                f"<article>{body}<p>Subscribe now.</p></article>",
            ),
            (
                f"http://mirror.example/{n}",
                f"<article><p>{shared_text}<p>Copy {n}</article>",
            ),
        ]
        expected += [story, story, [shared_text, f"Copy {n}"]]
    with settings(spark, NO_BROADCAST):
        assert extract_text_blocks(
            spark, [*pages, ("http://other.example", "<div>Welcome</div>")]
        ) == [*expected, ["Welcome"]]


def test_small_sections_of_large_host_get_separate_templates(spark):
    rng = random.Random(2)
    layouts = ["<section><p>{story}</section>"] * 2500
    layouts += [
        "<div>Welcome</div><h5>Offer {offer}</h5><div><p>{story}</div><div>Imprint</div>"
    ] * 20
    layouts += ["<article><p>{story}<p>Subscribe now.</article>"] * 14
    layouts += [
        "<article><p>{story}<p>Subscribe now.<blockquote>A saying</blockquote></article>"
    ] * 6
    stories = [generate_text(rng, 12) for _ in layouts]
    pages = [
        ("http://large.example", layout.format(story=stories[n], offer=n % 3))
        for n, layout in enumerate(layouts)
    ]
    expected = [[story] for story in stories[:-6]] + [
        [story, "A saying"] for story in stories[-6:]
    ]
    assert extract_text_blocks(spark, pages) == expected
    with settings(spark, NO_BROADCAST):
        assert extract_text_blocks(spark, pages) == expected


def test_precomputed_wrappers_apply_to_new_pages_of_same_host(spark):
    pages = [("http://a.example", f"<div>Welcome</div><p>Story {n}") for n in range(7)]
    wrappers = induce_wrappers(create_df(spark, "url string, html string", pages[:6]))
    new_pages_df = create_df(
        spark, "url string, html string", [pages[6], ("http://b.example", pages[6][1])]
    )
    actual = records(extract_main_text(new_pages_df, wrappers=wrappers), "url")
    assert [(row["blocks"], row["n_template"]) for row in actual] == [
        (["Story 6"], 1),
        (["Welcome", "Story 6"], 0),
    ]


def test_induces_template_for_host_with_complex_pages(spark):
    rng = random.Random(1)
    grid = "".join(f"<div class={generate_text(rng, 1)}></div>" for _ in range(2000))
    stories = [generate_text(rng, 20) for _ in range(6)]
    pages = [
        ("http://grid.example", f"<div>Welcome</div>{grid}<p>{story}")
        for story in stories
    ]
    assert extract_text_blocks(spark, pages) == [[story] for story in stories]


def test_aligns_large_pages_to_remove_rotating_ads(spark):
    rng = random.Random(3)
    grid = "".join(f"<div class={generate_text(rng, 1)}></div>" for _ in range(2000))
    stories = [generate_text(rng, 20) for _ in range(10)]
    layout = "<div><p>Offer {}</p><ul></ul></div><div><p>{}</div>"
    pages = [
        ("http://grid.example", grid + layout.format(n % 2, story))
        for n, story in enumerate(stories)
    ]
    assert extract_text_blocks(spark, pages) == [[story] for story in stories]


def test_html_is_not_shuffled_when_wrappers_cannot_be_broadcast(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        texts_df = plans.main_texts(spark, sample_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            texts_df._jdf.queryExecution(), "formatted"
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )


def test_job_extracts_exact_article_text(spark, sample_dir):
    pages = [page["html"] for page in read_table_records(sample_dir, "pages")]
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    expected_texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    actual = records(plans.main_texts(spark, sample_dir), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]

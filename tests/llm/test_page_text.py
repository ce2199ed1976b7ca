import random
import time

from tonelex.llm.page_text import main_text, main_text_column

ARTICLE = ["A headline", "First &amp; longest paragraph of the article, which has a good number of words in it.", "Short.",
           "Another paragraph<br>with a break, a <a href='x'>link</a> and   spaces &ndash; it goes on for a while."]
TEXT = ("A headline\n\nFirst & longest paragraph of the article, which has a good number of words in it.\n\nShort.\n\n"
        "Another paragraph with a break, a link and spaces – it goes on for a while.")
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(8)) + "</ul>"


def test_keeps_the_article_and_drops_what_surrounds_it():
    blocks = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{p}" for p in ARTICLE[1:])
    around = (f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header><nav>{MENU}</nav>"
              "<div class='cookie-notice'>We use cookies, and this long sentence tells you all about why we use them.</div>{}"
              "<div id='comments'><p>A reader comment that is rather long and says many things about the article.</div>"
              "<aside>See also</aside><form>Mail <input></form><script>var a = '<p>no</p>';</script><footer>(c) us</footer>")
    for article in ("<article>{}</article>", "<main>{}</main>", "<div class='story'>{}</div>"):
        assert main_text(around.replace("{}", article.format(blocks))) == TEXT


def test_keeps_an_article_inside_a_layout_named_after_its_parts():
    blocks = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{p}</p>" for p in ARTICLE[1:])
    comment = "A made-up reader comment, which is rather long and says many things about what the article tells. " * 9
    after = (f"<div id='comments'><article class='comment'><p>{comment}</p></article></div>"
             f"<div class='sidebar'>{MENU}<p>Read our other pages as well, there are many of them.</p></div>")
    for wrapper in ("class='layout has-sidebar'", "id='content' class='with-comments'", "class='layout sidebar-right'",
                    "class='page header-fixed'", "class='social'><div class='widget'"):
        for article in ("<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>"):
            page = f"<body class='header-fixed'><nav>{MENU}</nav><div {wrapper}>{article.format(blocks)}{{}}</div><footer>(c) us</footer>"
            assert main_text(page.format("")) == TEXT
            if "<article>" in article:
                assert main_text(page.format(after)) == TEXT
        assert main_text(f"<main><div {wrapper}><article>{blocks}</article></div></main>") == TEXT
        assert main_text(f"<div {wrapper}>{blocks}</div>") == TEXT
        assert main_text(f"<article><div {wrapper}>{blocks}</div></article>") == TEXT
    assert main_text(f"<article>{blocks}</article>{after}") == TEXT
    assert main_text("<div class='banner'><h1>Site name</h1></div>") == ""


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text(f"<nav>{MENU}</nav>") == main_text("<!-- only -->") == ""
    assert main_text("just text, no tags") == "just text, no tags"
    long = "word " * 100_000
    assert main_text(f"<article><p>{long}<p>unclosed <b>tag") == f"{long.strip()}\n\nunclosed tag"
    pages = spark.createDataFrame([(None,), ("<p>a",), ("<p>a",)], "html string")
    assert sorted(r[0] for r in pages.select(main_text_column("html")).collect()) == ["", "a", "a"]


def test_malformed_pages_are_read_to_their_end():
    for odd in ("<![foo[x]]>", "<![ x ]>", "<![1]>", "<![CDATA[x]]>", "<!>", "<!-->", "</>", "<?x>", "<!doctype>", "<a b='", "&#xFFFFFFFF;"):
        assert main_text(f"<article><p>before</p>{odd}<p>after</p></article>").startswith("before")
    rng = random.Random(6)
    parts = ["<!", "[", "]", ">", "<", "/", "p", "div", " ", "=", '"', "'", "--", "&", "#", ";", "!", "?", "cdata", "if", "\x00", "é", "<p>", "</div>"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=rng.randrange(40))))


def test_unmatched_end_tags_cost_little():
    started = time.perf_counter()
    assert main_text("<div>" * 20_000 + "text" + "</section>" * 20_000) == "text"
    assert time.perf_counter() - started < 5


def test_paragraphs_stay_whatever_part_of_their_name_says():
    page = "<article><h1>Title</h1><p id='share-prices'>Prices rose.</p><p class='social-security'>Benefits too.</p><p class='ad'>Buy!</p></article>"
    assert main_text(page) == "Title\n\nPrices rose.\n\nBenefits too."


def test_comments_are_told_by_name_and_by_structure():
    blocks = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{p}</p>" for p in ARTICLE[1:])
    comment = "<p>A made-up reader comment that is rather long and says many things about the article.</p>"
    for comments in (f"<section id='responses'>{comment * 3}</section>", f"<article>{comment}</article>" * 2,
                     f"<div itemprop='comment'>{comment}</div>", f"<div itemscope itemtype='https://schema.org/Comment'>{comment}</div>"):
        assert main_text(f"<article>{blocks}{comments}</article>") == TEXT
    assert main_text(f"<article class='page'><article>{blocks}</article></article>") == TEXT

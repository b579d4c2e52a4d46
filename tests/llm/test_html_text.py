"""Pages in this file are made up for the tests."""

from cauce.llm.html_text import extract, main_text

PROSE = "This is the first part of the story and it was told by the fire in a hut."
MORE = "Then the rain came, and with it the end of the road to the sea."


def test_only_article_text_is_kept():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style>
      <script>var t="</p>";</script></head><body><header>Site name</header>
      <nav><ul><li><a href="/">Home</a></li><li><a href='/x>y'>More</a></li></ul></nav>
      <!-- <p>hidden {PROSE}</p> --><div class="cookie-notice">{PROSE}</div><aside>{PROSE}</aside>
      <article><h1>A short &amp; sweet title</h1><p><b>{PROSE}<br><p>Short one.</p>
      <div class="ad">{PROSE}</div><p>{MORE}</p><p>x | y | zz</p><p>3 &lt; 4 &#233;</p>
      <section id="comments"><p>{PROSE}</p></section></article>
      <form><label>Mail of the reader</label></form><footer>&copy; {PROSE}</footer>"""
    assert main_text(page) == f"A short & sweet title {PROSE} Short one. {MORE} x | y | zz 3 < 4 é"


def test_pages_without_an_article_element():
    page = (f"<body><div><a href=/>Home</a> <a href=/a>About</a></div><h2>Title here</h2><p>{PROSE}</p>"
            f"<p>Yes.</p><p>{MORE}</p><div><a href=/b>One more link to read</a></div></body>")
    assert main_text(page) == f"Title here {PROSE} Yes. {MORE}"


def test_marks_around_the_article_do_not_hide_it():
    beside = f'<div class="sidebar"><p>{MORE}</p></div><p hidden>{MORE}</p><p style="display: none">{MORE}</p>'
    for attributes in ('class="has-sidebar"', 'style="overflow:hidden"', 'class="overflow-hidden"',
                       'aria-hidden="false"', 'id=page-with-comments', 'data-role="banner"'):
        for name in ("body", "div", "main", "article"):
            assert main_text(f"<{name} {attributes}><p>{PROSE}</p>{beside}</{name}>") == PROSE, (name, attributes)
        page = f"<body><div {attributes}><article><p>{PROSE}</p></article>{beside}</div></body>"
        assert main_text(page) == PROSE, attributes


def test_pages_in_other_languages():
    polish = "Wczoraj wieczorem dzieci poszły nad rzekę, gdzie czekał stary rybak ze swoją łodzią."
    chinese = "昨天晚上孩子们走到河边那里有一位老渔夫带着他的小船等着他们" * 2 + "。"
    for prose in (polish, chinese):
        page = f"<body><nav><a href=/>Dom</a></nav><h1>Rzeka</h1><p>{prose}</p><footer>{prose}</footer></body>"
        assert main_text(page) == f"Rzeka {prose}"


def test_inline_tags_keep_words_whole():
    assert main_text(f"<article><p>{PROSE} un<b>brok</b>en\n\n  words</p></article>") == f"{PROSE} unbroken words"


def test_odd_pages(spark):
    rows = [(1, None, None, 5), (2, "u", "", 5), (3, "u", "<", 5), (4, "u", "<article>" + "<p>" * 50_000, 5),
            (5, "u", f"<article><p>{PROSE}</p>" * 2_000, 5), (5, "u", "<script>never closed " + PROSE, 5)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    out = extract(df).collect()
    assert sorted(r.page_id for r in out) == [1, 2, 3, 4, 5, 5]
    assert max(out, key=lambda r: r.n_chars).text == " ".join([PROSE] * 2_000)
    assert all(r.n_chars == len(r.text) for r in out) and extract(df.limit(0)).count() == 0


def test_a_teaser_in_an_article_element_does_not_hide_the_text():
    page = f"<body><div><p>{PROSE}</p><p>{MORE}</p></div><article><h3>Next time</h3><p><a href=/n>Read on</a></p></article></body>"
    assert main_text(page).startswith(f"{PROSE} {MORE}")


def test_titles_linked_paragraphs_and_short_items_of_an_article_stay():
    linked = "<a href=/x>This paragraph is one long link to the sources of the story</a>."
    text = "This paragraph is one long link to the sources of the story."
    assert main_text(f"<article><h1>My title</h1><p>{linked}</p><p>{PROSE}</p></article>") == f"My title {text} {PROSE}"
    items = "<ul><li>One</li><li><a href=/2>Two</a></li><li>Three</li></ul>"
    assert main_text(f"<article><p>{PROSE}</p>{items}<p>{MORE}</p></article>") == f"{PROSE} One Two Three {MORE}"
    assert main_text(f"<body><h1>Outside</h1><article><p>{PROSE}</p></article></body>") == f"Outside {PROSE}"
    assert main_text(f"<article><p>{PROSE}</p><ul>" + "<li><a href=/a>More to read</a></li>" * 4 + "</ul></article>") == PROSE


def test_a_long_paragraph_in_another_language_stays():
    polish = "Wczoraj wieczorem dzieci poszły nad rzekę, gdzie czekał stary rybak ze swoją łodzią."
    page = f"<body><p>{PROSE}</p><p><a href=/pl>Po polsku</a></p><p>{polish}</p></body>"
    assert main_text(page) == f"{PROSE} {polish}"


def test_formulas_and_marks_on_inline_elements():
    formula = "<math display=inline><mi>x</mi><mo>=</mo><mn>2</mn></math>"
    page = (f'<div class="header">Site {MORE}</div><div id=header>{MORE}</div><article><div class="header"><h1>Title</h1></div>'
            f'<p>{PROSE} Let {formula}.<span class="ad">Buy <span>now</span></span><span hidden>secret</span>'
            f'<span class="note">kept</span></p></article>')
    assert main_text(page) == f"Title {PROSE} Let x=2.kept"
    assert main_text(f"<p>{PROSE} " + '<span class="ad">' * 20_000 + "end</p>") == f"{PROSE} end"

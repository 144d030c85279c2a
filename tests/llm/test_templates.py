from tidemark.llm import templates

PAGES = "page_id long, url string, html string"


def texts(spark, pages):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], PAGES).selectExpr("*", "1 as text", "2 as host")
    return [r.text for r in sorted(templates.extract_main_text(rows).collect(), key=lambda r: r.page_id)]


def test_marked_article(spark):
    page = ("<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
            "<header>Site</header><!-- x --><div class='ad'>Buy</div><article><header><h1>A  &amp;\n B</h1></header><p><b>One</b>two"
            "<br>three<p>four<ul><li>five<li>six</ul><form>mail</form><div class='comments'>nice</div><aside>see</aside></article>"
            "<div id='cookie-notice'>ok</div><footer>&copy; me</footer></body></html>")
    assert texts(spark, [("http://a.org/1", page), ("http://a.org/2", None), (None, "<p>x &lt; y"), ("http://a.org/3", "")]) == [
        "A & B Onetwo three four five six", "", "x < y", ""]


def test_unmarked_pages_use_the_host_template(spark):
    page = "<body><div class=c1>Home News About</div><div class=c2><p>Story {0} begins.<p>It ends {0}.</div><div class=c3>All rights</div>"
    found = texts(spark, [(f"http://b.org/{i}", page.format(i)) for i in range(12)])
    assert found == [f"Story {i} begins. It ends {i}." for i in range(12)]


def test_class_names_alone_do_not_decide(spark):
    page = ("<body><div class=top>Home News</div><h1 class='entry-title'>Title {0}</h1><div class='post-meta'>Day {0}</div>"
            "<div><p>Story {0} begins.<p>It ends {0}.</div><div class='content-teaser'>Next {0}</div>")
    found = texts(spark, [(f"http://e.org/{i}", page.format(i)) for i in range(12)] + [("http://f.org/1", page.format(1))])
    assert found[:12] == [f"Title {i} Day {i} Story {i} begins. It ends {i}. Next {i}" for i in range(12)]
    assert found[12] == "Home News Title 1 Day 1 Story 1 begins. It ends 1. Next 1"


def test_roles_decide_and_hinted_copies_stay(spark):
    role = "<div>Home</div><div role='main'><header>Title</header>Body</div>"
    copy = "<div class=top>Home</div><div class='post'><header>Title</header><p>Same words</div>"
    found = texts(spark, [("http://g.org/1", role)] + [(f"http://h.org/{i}", copy) for i in range(12)])
    assert found == ["Title Body"] + ["Title Same words"] * 12


def test_only_whole_class_names_skip_and_never_a_page_or_article(spark):
    pages = ["<body class='single-post no-sidebar'><p>One</p><div class='site-footer'>Us</div><div id=comments>Hi</div>",
             "<body class='search'><article class='post tag-social-media related'>Two</article>",
             "<div class='layout no-sidebar'>Three<div class='wide sidebar'>Links</div></div>"]
    assert texts(spark, [(f"http://i{i}.org/", page) for i, page in enumerate(pages)]) == ["One", "Two", "Three"]


def test_copies_of_an_article_stay_whole(spark):
    page = "<nav>m</nav><article><p>Same words</p></article>"
    assert texts(spark, [(f"http://c.org/{i}", page) for i in range(12)]) == ["Same words"] * 12


def test_large_and_broken_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</span></div>" * 10
    found = texts(spark, [("http://d.org/1", deep), ("http://d.org/2", "<p>a</p>" * 20_000), ("http://d.org/3", "< <<p <b>x</b> &bogus; &#0;")])
    assert found[0] == "deep" and found[1] == " ".join(["a"] * 20_000)


def test_adverts_inside_a_line_go_and_images_split_no_word(spark):
    page = ("<article><p>One <ins class='adsbygoogle'>Buy <ins>it</ins> now</ins>two <span class='advert'>Buy</span>three wor<img src=a>ld"
            "<p>four<hr>five<span class='note'>!</span></article>")
    assert texts(spark, [("http://j.org/1", page)] * 2) == ["One two three world four five!"] * 2
    assert templates.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_repeated_parts_leave_marked_articles_but_headings_and_copies_stay(spark):
    page = ("<article><h1>Title {0}</h1><p class=lead>Lead {0}</p><div class='box'>Join our readers</div><h2>Background</h2>"
            "<p>{0} is where this story starts, and it goes on for a while.</p><table><tr><th>Name<td>Row {0}</table>"
            "<p class='tagline'>Made with care</p></article>")
    stories = [("http://k.org/%d" % i, page.format(i)) for i in range(12)]
    copies = [("http://l.org/%d" % i, page.format(1)) for i in range(12)]
    found = texts(spark, stories + copies + [("http://m.org/1", page.format(1))])
    whole = ("Title {0} Lead {0} Join our readers Background {0} is where this story starts, and it goes on for a while. "
             "Name Row {0} Made with care")
    short = whole.replace("Join our readers ", "").replace(" Made with care", "")
    assert found == [short.format(i) for i in range(12)] + [whole.format(1)] * 13


def test_near_copies_of_a_story_keep_their_lists(spark):
    page = "<article><p>The same story as told by everyone, number {0} of many.</p><ul><li>One point</ul></article>"
    assert texts(spark, [(f"http://n.org/{i}", page.format(i)) for i in range(12)]) == [
        f"The same story as told by everyone, number {i} of many. One point" for i in range(12)]


def test_marked_pages_match_a_plain_reading(spark):
    """Articles of headings and plain paragraphs come out as their tags' text, whatever the host repeats around them."""
    import html
    import random
    import re

    rng = random.Random(5)
    words = ["alpha", "&amp;", "&#233;t&eacute;", "beta", "  gamma\n", "<b>d</b>elta", "&lt;p&gt;"]
    articles = ["".join(f"<{t}>{' '.join(rng.choices(words, k=rng.randint(1, 30)))}</{t}>" for t in ("h1", "p", "p", "h2", "p"))
                for _ in range(40)]
    pages = [(f"http://o{i % 3}.org/{i}", f"<nav>Menu</nav><article>{a}</article><footer>Us</footer>") for i, a in enumerate(articles)]
    plain = [" ".join(html.unescape(re.sub("<[^>]+>", " ", re.sub("</?b>", "", a))).split()) for a in articles]
    assert texts(spark, pages) == plain

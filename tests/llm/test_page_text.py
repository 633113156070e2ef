import json

from workplan_analytics.llm.page_text import align, collapse, constant_texts, extract_text, read_page

# Pages made up for the tests.
PLAIN = ("<html><head><title>x</title><script>var t='</p>';</script></head><body><div class='top-menu'><a>Home</a></div>"
         "<div>Example site</div><h2>Title {0}</h2><p>Body  {0}<br>goes &lt;on&gt; &amp;\n on<p>More {0}"
         "<div id='comments'><div>nice</div> one</div></div><p>All about us</p><footer>f</footer></body></html>")
ARTICLE = ("<nav><ul><li>a<li>b</ul></nav><!-- <p>no --><article><header>by me</header><h1>Own <b>title</b></h1><p>Text"
           "<aside>see also</aside><form><p>mail</form><section class='comments'>hm</section><p>End</article><p>outside")


def test_article_and_wrapper(spark):
    rows = [(i, f"https://a.example/{i}", PLAIN.format(i), "old") for i in range(5)]
    rows += [(10, "https://b.example/x", ARTICLE, "old"), (11, None, None, None), (12, "x", "", None), (13, "https://c.example", "<p>a<p>b", "")]
    found = {r.page_id: r.text for r in extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {**{i: f"Title {i}\n\nBody {i} goes <on> & on\n\nMore {i}" for i in range(5)},
                     10: "Own title\n\nText\n\nEnd", 11: "", 12: "", 13: "a\n\nb"}


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "https://a.example/", "<p>same</p><div>again</div>") for i in range(4)]
    found = extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"same\n\nagain"} and len(found) == 4


def test_wrapper_groups():
    assert collapse(["ul", "li", "/li", "li", "/li", "li", "/li", "/ul"]) == ["ul", "li+", "/li+", "/ul"]
    assert align(["p", "#a1", "/p"], ["p", "#b2", "/p", "hr"]) == ["p", "#", "/p", "hr?"]
    assert read_page("<p>x")[0][0].text == "x"


def test_repetition_within_a_page_makes_no_text_constant():
    one, two = (read_page(f"<h1>Title</h1><p>a{i}</p><p>b{i}</p>")[1] for i in range(2))
    assert constant_texts(json.dumps(one)) == frozenset()
    assert len(constant_texts(json.dumps(align(one, two)))) == 1


def test_containers_named_after_noise_keep_their_text():
    for start in ("<div class='content no-sidebar'>", "<div id='page-with-nav'>", "<article class='post comments-open'>",
                  "<div class='right-sidebar'><article>", "<form><main class='menu'>"):
        assert [b.text for b in read_page(start + "<p>Text")[0]] == ["Text"]
    for start in ("<div class='top-menu'>", "<div id='comments-area'>", "<article>Text<div class='comments'><article>"):
        assert "more" not in [b.text for b in read_page(start + "<p>more")[0]]

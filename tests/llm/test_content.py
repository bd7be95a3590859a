"""Benchmark passages, licences, toxicity, languages, page texts and the pipeline on small made-up rows."""

import hashlib
import random
import time
from html.parser import HTMLParser

import pytest

import corpus_pipeline
from tests.llm.helpers import documents, prose, words_of
from turnstile.llm import language, toxicity
from turnstile.llm.decontaminate import benchmark_contamination, contamination, drop_contaminated
from turnstile.llm.html_text import extract_text, main_text
from turnstile.llm.licenses import evaluate, license_mentions


def _contamination(rows, items):
    """Per document the set of words in passages and the items found, by comparing every window."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        span = min(10, len(words))
        for k in range(len(words) - span + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + span]), set()).add(str(item))
    found = []
    for doc_id, text in rows:
        words, hit, names = words_of(text), set(), set()
        for span in {len(w) for w in windows}:
            for k in range(len(words) - span + 1):
                if own := windows.get(tuple(words[k:k + span])):
                    hit.update(range(k, k + span))
                    names |= own
        found.append((doc_id, len(words), len(hit), sorted(names)))
    return found


@pytest.mark.parametrize("broadcast_blocks", [7, 50_000])
def test_contamination_matches_every_window(spark, broadcast_blocks):
    items = [(k, prose(k, 40)) for k in range(5)] + [(5, "three Short words"), (6, "solo"), (7, None), (8, "- -"),
                                                    (9, prose(9, 9)), (10, prose(1, 40))]
    rows = [(k, prose(k + 50, 80)) for k in range(10)]
    for k in range(10):
        words = items[k % 5][1].split()
        start = k * 3 % 25
        rows.append((100 + k, " ".join([prose(k, k), ", ".join(words[start:start + 8 + k % 4]), prose(k + 70, 20)])))
    rows += [(200, None), (201, ""), (202, "SOLO"), (203, "three; short\nwords three short"), (204, prose(9, 9)), (204, prose(9, 9))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(documents(spark, rows), benchmark, broadcast_blocks=broadcast_blocks).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(_contamination(rows, items))
    assert all(sum(s.last - s.first for s in r.spans) == r.n_hit for r in found)


def test_benchmark_report_has_every_column(spark, tmp_path):
    items = [(10, prose(1, 30)), (9, prose(2, 12)), (8, prose(1, 15)), (7, None)]
    rows = [(1, prose(1, 30)), (2, "lead, " + prose(2, 12) + " " + prose(1, 14)), (3, prose(5, 40)), (4, None), (5, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = benchmark_contamination(spark, str(tmp_path)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, found)) == [
        (doc_id, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
        for doc_id, n, hit, names in _contamination(rows, items)]


def test_many_passages_in_one_document(spark):
    items = [(k, prose(k, 30)) for k in range(3000)]
    rows = [(1, " + ".join(f"own{k} {text}" for k, text in items)), (2, "clean")]
    found = contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.spans), r.n_hit, len(r["items"])) for r in found) == [(1, 3000, 90_000, 3000), (2, 0, 0, 0)]


def test_rows_are_dropped_not_ids(spark):
    passage = prose(1, 30)
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    docs = documents(spark, [(1, passage), (1, "clean"), (None, passage), (None, "clean too"), (None, None)])
    assert sorted(str(r.text) for r in drop_contaminated(docs, benchmark).collect()) == ["None", "clean", "clean too"]


def test_contaminated_documents_are_dropped(spark):
    docs = documents(spark, [(1, prose(1, 50)), (2, "lead " + prose(2, 30)), (3, None)])
    benchmark = spark.createDataFrame([(1, prose(2, 12))], "item_id long, text string")
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_license_places_and_tags(spark):
    rows = [(1, "The MIT, License and the mit license"), (2, "permit license"), (3, None),
            (4, "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) */"),
            (5, "GNU General Public License, version 3"), (6, "")]
    found = {r.doc_id: r for r in license_mentions(documents(spark, rows)).collect()}
    assert [(m.word, m.label) for m in found[1].mentions] == [(1, "mit"), (5, "mit")]
    assert not found[2].mentions and found[2].score == found[3].score == 0 and found[3].n_words == 0
    assert found[4].licenses == ["gpl-2.0-only", "mit"] and found[4].demand == 0
    assert found[5].licenses == ["gpl", "gpl-3.0"] and found[5].demand == 2


def test_long_license_expressions_are_read_to_their_end(spark):
    names = [f"own-terms-{k}" for k in range(500)] + ["gpl-3.0-only"]
    tag = "SPDX-License-Identifier: "
    rows = [(1, f"{tag}{' AND '.join(names)}\nMIT"), (2, f"{tag}MIT {'for all of it, ' * 200}{tag}MPL-2.0\r\n{tag}\n")]
    found = {r.doc_id: r for r in license_mentions(documents(spark, rows)).collect()}
    assert found[1].licenses == sorted(names)
    assert (found[2].licenses, found[2].demand) == (["mit", "mpl-2.0"], 1)


@pytest.mark.parametrize("text, licenses, demand", [
    ("MIT", {"mit"}, 0),
    ("MIT OR GPL-3.0 AND Apache-2.0", {"mit", "gpl-3.0", "apache-2.0"}, 0),
    ("(MIT OR GPL-3.0) AND GPL-2.0", {"mit", "gpl-3.0", "gpl-2.0"}, 2),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, 1),
    ("MIT. See below", {"mit"}, 0),
    ("own-terms OR own-other", {"own-terms", "own-other"}, None),
])
def test_license_expressions(text, licenses, demand):
    terms = evaluate(text)
    assert (terms.licenses, terms.demand) == (licenses, demand)


@pytest.mark.parametrize("text", ["", "(", ")", "or MIT", "()"])
def test_no_license_expression(text):
    assert evaluate(text) is None


@pytest.mark.parametrize("expression, names", [
    ("MIT and the above copyright notice", {"mit"}), ("MIT and (see below)", {"mit"}), ("MIT or apache-2.0 at your choice", {"mit", "apache-2.0"}),
    ("GPL-2.0 with Classpath-exception-2.0", {"gpl-2.0"}), ("Own-1.0 AND Other-2.0", {"own-1.0", "other-2.0"}), ("(MIT", {"mit"})])
def test_prose_after_a_licence_adds_no_label(expression, names):
    assert evaluate(expression).licenses == names


def test_a_text_full_of_licence_names(spark):
    start = time.perf_counter()
    found = license_mentions(documents(spark, [(1, "so the MIT license, " * 100_000)])).first()
    assert found.n_words == 400_000 and [m.word for m in found.mentions] == list(range(2, 400_000, 4))
    assert time.perf_counter() - start < 60


def test_toxicity_on_held_out_rows(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(1500):
        toxic = k % 4 == 0
        words = prose(k, 60).split()
        if toxic:
            words.insert(rng.randrange(60), rng.choice(["blarghead", "snotwit"]))
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic) if k % 50 else None))
    docs = documents(spark, rows)
    marked = spark.createDataFrame(labels, "id long, label int").where("id < 1000")
    model = toxicity.train(docs.selectExpr("doc_id id", "text"), marked)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model, "doc_id").collect()}
    held_out = range(1000, 1500)
    assert sum((scores[k] >= 0.5) == (k % 4 == 0) for k in held_out) >= 0.98 * len(held_out)
    odd = toxicity.score(documents(spark, [(1, None), (2, ""), (2, "")]), model, "doc_id").collect()
    assert len(odd) == 3 and len({r.score for r in odd}) == 1 and odd[0].score < 0.5
    with pytest.raises(ValueError, match="two columns"):
        toxicity.score(documents(spark, []), model, "doc_id", "score")
    assert toxicity.score(docs, toxicity.train(docs.selectExpr("doc_id id", "text"), marked.limit(0)), "doc_id").first().score == 0.5


#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ür", "en", "ß"]}


def _speech(seed, lang, count=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


def test_languages_on_held_out_rows(spark):
    rows = [(k, _speech(k, lang := "ab"[k % 2] * 2), lang if k < 200 else None) for k in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.train(docs)
    found = {r.id: r for r in language.predict(docs, model, "id").collect()}
    assert all(found[k].lang_pred == "ab"[k % 2] * 2 for k in range(200, 400))
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = documents(spark, [(1, None), (2, ""), (3, "12 .!"), (4, _speech(1, "bb", 60_000))])
    assert [r.lang_pred for r in sorted(language.predict(odd, model, "doc_id").collect())] == ["und", "und", "und", "bb"]
    assert language.train(docs.limit(0)) is None


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy <b>now</b></div>%s
<div id="comments"><p>First! A long comment that goes on and on about nothing at all.</p></div>
<form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""
STORY = "<h1>Title</h1><p>One &amp; <i>two</i>\n three.<p>Short.</p><script>x = '</p>';</script><p>%s</p>" % ("Long text. " * 20)
TEXT = "Title\nOne & two three.\nShort.\n" + ("Long text. " * 20).strip()


@pytest.mark.parametrize("body", [f"<article>{STORY}</article>", f"<div><div>{STORY}</div></div>", f"<main>{STORY}"])
def test_article_without_its_surroundings(body):
    assert main_text(PAGE % body).startswith(TEXT)
    assert "Home" not in main_text(PAGE % body) and "Buy" not in main_text(PAGE % body)


@pytest.mark.parametrize("page", ["<article>%s</article>", "<main>%s</main>", "<body><div class='page has-sidebar'>%s</div></body>"])
def test_names_made_from_headings_drop_nothing(page):
    body = """<h1 id="search">Search</h1><section id="search-and-replace"><h2 id="menu-configuration">Menu configuration</h2>
    <p class="social-history">Long text about menus.</p></section><div class="section" id="comments"><p>How to comment.</p></div>
    <div class="sidebar">Other pages</div><div class="wide ad">Buy</div><ul role="navigation"><li>Next</li></ul>"""
    assert main_text(page % body) == "Search\nMenu configuration\nLong text about menus.\nHow to comment."


@pytest.mark.parametrize("page, text", [
    ("<p class=ad>Buy<p>Real text one<p>Real text two", "Real text one\nReal text two"),
    ("<ul><li class=ad>Buy<li>One long item<li>Another long item</ul>", "One long item\nAnother long item"),
    ("<table><tr class=promo><td>Buy<tr><td>First cell<td>Second cell</table>", "First cell\nSecond cell"),
    ("<article><p class='ad'>Buy<div>Some text</div><dl><dt class=share>Share<dd>Meaning</dl></article>", "Some text\nMeaning"),
    ("<h1>Title</h1><div><p>Long text of the page.</p><p>More long text.</p></div>", "Title\nLong text of the page.\nMore long text."),
    ("<article><p>Text</p><div class='notice'>N</div><p class='cookie-notice'>C</p><div class='comment'>First!</div></article>", "Text"),
    ("<article><table><tr><td><p>In a cell<td>Next</table><p>After</article>", "In a cell\nNext\nAfter"),
])
def test_elements_left_open_hide_nothing(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<li>item one", "<div>part ", "<p>text", "<b class=x>bold ", "</i>word ", "<div><p>a</div></b>"])
def test_time_grows_with_the_page_only(piece):
    """Twenty times the page takes far less than four hundred times as long."""
    def seconds(count):
        start = time.process_time()
        text = main_text("<body>" + piece * count)
        assert len(text) >= count
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 80 * max(0.01, seconds(2000))


class Tree(HTMLParser):
    """A plain parser of well-formed pages into nested lists."""

    def __init__(self, page):
        super().__init__()
        self.path = [["root", {}]]
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.path[-1].append([tag, dict(attrs)])
        self.path.append(self.path[-1][-1])

    def handle_endtag(self, tag):
        self.path.pop()

    def handle_data(self, data):
        self.path[-1].append(data)


def _article_blocks(node, inside=False):
    tag, attrs, *children = node
    if tag in ("nav", "aside", "form") or attrs.get("class") == "ad":
        return
    if inside and tag in ("p", "h1", "li"):
        yield " ".join("".join(c if isinstance(c, str) else "".join(c[2:]) for c in children).split())
        return
    for child in children:
        if not isinstance(child, str):
            yield from _article_blocks(child, inside or tag == "article")


def test_articles_equal_a_tree_based_extraction():
    rng = random.Random(3)

    def block():
        kind = rng.choice(["p", "p", "p", "li", "ad", "nav", "div"])
        text = prose(rng.random(), rng.randrange(1, 40)) + f" <i>{rng.randrange(99)}</i>\n end"
        return {"li": f"<ul><li>{text}</li><li>{text}</li></ul>", "ad": f'<div class="ad"><p>{text}</p></div>',
                "nav": f"<nav><p>{text}</p></nav>", "div": f"<div><p>{text}</p></div>"}.get(kind, f"<p>{text}</p>")

    for _ in range(200):
        page = (f"<html><body><nav><p>Home</p></nav><div>{block()}</div><article><h1>Title</h1>"
                f"<p>{prose(rng.random(), 60)}</p>{''.join(block() for _ in range(rng.randrange(12)))}</article><aside><p>x</p></aside></body></html>")
        assert main_text(page) == "\n".join(_article_blocks(Tree(page).path[0]))


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "<nav>x</nav>"), (4, "plain"), (5, "<p")], "page int, html string")
    found = sorted((r[0], r[1], r[2]) for r in extract_text(pages, "html", "page").collect())
    assert found[:5] == [(1, "", 0), (1, "", 0), (2, "", 0), (3, "", 0), (4, "plain", 5)]


def test_only_texts_in_chosen_languages_stay(spark):
    rows = [(k, _speech(k, lang := "ab"[k % 2] * 2), lang) for k in range(300)]
    rows += [(300, "Ελληνικό κείμενο για τον καιρό", None), (301, _speech(301, "aa"), None), (302, _speech(302, "bb"), None), (303, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_languages(docs).collect()} == {*range(300), 301, 302}
    assert {r.doc_id for r in language.keep_languages(docs, ["bb"]).collect()} == {*range(1, 300, 2), 302}


def test_texts_without_any_language_label_stay(spark, sf_dir):
    docs = documents(spark, [(1, "one text"), (2, "語"), (3, None), (4, "12 .!"), (5, ""), (5, "ß")])
    left = corpus_pipeline.keep_known_languages(spark, docs, sf_dir)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "one text"), (2, "語"), (5, "ß")]


def test_pipeline_stages(spark, sf_dir):
    base = prose(1, 200)
    docs = spark.createDataFrame(
        [(1, base, "en"), (2, base.upper(), "en"), (3, base + " end", "en"), (4, "...", None), (5, prose(2, 90), None), (6, None, "fr")],
        "doc_id long, text string, lang string")
    expected = iter([[1, 2, 3, 5], [1, 3, 5], [1, 5], [1, 5]])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_dir)
        assert after.columns == docs.columns
        assert sorted(r.doc_id for r in after.collect()) == next(expected)
        docs = after
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()} == {1, 5}

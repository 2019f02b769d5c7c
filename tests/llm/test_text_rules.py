"""Surface rules, page text, benchmark lookup and the whole pipeline."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pandas as pd

import corpus_pipeline
from rowtrail.llm.decontamination import Benchmark, describe, leaked_items
from rowtrail.llm.html_text import main_texts, trained
from rowtrail.llm.target_ratio import apply_rules
from rowtrail.llm.words import WordTable


def counted(text):
    """The surface counts, worked out word by word."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            again.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_surface_counts(spark):
    rng = random.Random(1)
    rows = [None, "", " \n ", "a\x0bb c é😀 #", "x " * 3000, "same line\nsame line\n\n \nsame line"]
    rows += [" ".join(rng.choices("abc", k=n)) for n in range(5, 90, 4)]
    rows += ["\n".join([" ".join(f"w{i}" for i in range(n))] * 2) for n in (7, 8, 9, 40)]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(rows)], "doc_id long, text string, words string, score string")
    found = apply_rules(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        want = counted(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.row.text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.kept and r.base_failed)
    assert apply_rules(docs.where("false")).count() == 0


def test_page_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="home"><nav><ul><li><a href=/>Home</a></ul></nav>
    <script>document.write("<p>no</p>")</script><div class="cookie-notice">We use cookies on this page.</div>
    <article><h1>A &amp; B</h1><p>First   line<br>goes <b>on</b>,&nbsp;it <a href="x>y">links</a> out.</p><p>Ok.</p>
    <div class="ad">Buy this now</div><p>Last one<p>is here.</article>
    <section id="comments"><p>I liked reading this a lot, thank you for it.</p></section>
    <form><label>Name</label><input></form><footer>&copy; us</footer>"""
    assert main_texts([page], trained()) == ["A & B\n\nFirst line goes on, it links out.\n\nOk.\n\nLast one\n\nis here."]
    assert main_texts([None, "", "<nav>x</nav>", "<!-- open <p>x</p>"], trained()) == ["", "", "", ""]
    assert main_texts([], trained()) == []


def test_page_text_keeps_short_lines_next_to_links():
    menu = "<ul><li><a href=/>Home</a><li><a href=/n>All news</a></ul>"
    page = f"<nav>{menu}</nav><article><h1>Rain today</h1><p>{'It rains a lot. ' * 9}</p><p>Take care.</p></article><footer>{menu}</footer>"
    assert main_texts([page], trained()) == ["Rain today\n\n" + ("It rains a lot. " * 9).strip() + "\n\nTake care."]
    short = f"{menu}<article><h1>Rain</h1></article>{menu}"
    assert main_texts([short, f"<article><p>See</p>{menu}</article>"], trained()) == ["Rain", "See\n\nHome\n\nAll news"]


def test_page_text_is_not_lost_to_class_names():
    tale = "<p>" + "It rains a lot here. " * 9 + "</p>"
    told = ("It rains a lot here. " * 9).strip()
    cases = {
        f'<article>{tale}<p>Tell <span class="share">a friend</span> of <em class="notice">it</em>.</p>{tale}</article>':
            [told, "Tell a friend of it.", told],
        f'<div class="content with-sidebar"><h1>Rain</h1>{tale}{tale}<div class="sidebar"><p>Other news of the day</p></div></div>':
            ["Rain", told, told],
        "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> here.</p></article>": ["Let x=2 here."],
        '<div class="ad">Buy this now and be happy for ever</div><article><p>Shut.</p></article>': ["Shut."],
        "<html><body><p>Closed today.</p></body></html>": ["Closed today."],
        "<h1>Shop</h1><p>Closed today.": ["Shop", "Closed today."],
        f'<article>{tale}<p class="advert">Buy this now<p>Then it stops.</article>': [told, "Then it stops."],
        f'<article>{tale}</article><ul><li class="comment">So true, I saw it<li class="comment">Me too</ul>': [told],
        f'<article>{tale}</article><article class="comment"><p>So true, I saw it all</p></article>': [told],
        f'<article>{tale}<span style="display:none">secret</span><div hidden>more</div><p>End.</p></article>': [told, "End."],
    }
    for page, want in cases.items():
        assert main_texts([page], trained()) == ["\n\n".join(want)], page


def test_page_text_takes_time_in_proportion_to_the_page():
    for piece in ("<!", "<div>", "</p>", "<span hidden>", "<li>", "<a href='", "<div class=ad>", "<p>", "&", "<ul><li></b>"):
        start = time.process_time()
        main_texts([piece * (1_000_000 // len(piece))], trained())
        assert time.process_time() - start < 20, piece


def holds(item, *texts):
    index = Benchmark(pd.DataFrame({"item_id": ["a"], "text": [item]}))
    return [bool(f) for f in index.items_in(list(texts), WordTable(describe))]


def test_benchmark_names_at_the_start_of_sentences():
    item = "Tom has 5 red marbles. Ann has 7 blue marbles. Tom gives 2 to Ann. How many has Tom now?"
    again = "Eve has 8 red marbles. Bob has 9 blue marbles. Eve gives 3 to Bob. How many has Eve now?"
    assert holds(item, item, again, "So far. " + again, again.replace("marbles", "cups")) == [True, True, True, False]
    assert holds("Tom sold 5 red apples at the market today.", "Eve sold 7 red apples at the market today.") == [True]


def test_benchmark_copies_of_numbers_and_short_items():
    item = "Find the next number: 2, 4, 8, 16, 32, 64, 128"
    assert holds(item, item, f"Now: {item} and so on", item.replace("16", "17")) == [True, True, False]
    assert holds("What is 7 times 8?", "He asked: what is 7 times 8? Nobody knew.", "What is 7 times 9?", "What is 7") == [True, False, False]
    assert holds("...", "...", "a") == [False, False]


def test_benchmark_lookup(spark):
    item = ("A train leaves the old town at 9 km before noon and Mary pays 12 dollars for a ticket; "
            "later Mary sells the ticket for 15 dollars to her brother who waits at platform 9.")
    again = item.replace("Mary", "Olga").replace("12", "70").replace("15", "88").replace("9", "4")
    mixed = again.replace("later Olga", "later Igor")
    filler = "nothing of the kind is said in these words that go on for a while "
    rows = [filler + item + filler, filler + again, item.upper(), filler * 9, None, "", "1 2 3 4 5 6 7 8 9 " * 9, mixed]
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = [r.f for r in docs.select("doc_id", leaked_items(bench, "text").alias("f")).orderBy("doc_id").collect()]
    assert found[:7] == [["7"], ["7"], ["7"], [], [], [], []]
    assert docs.select(leaked_items(bench.where("false"), "text").alias("f")).where("size(f) > 0").count() == 0


def test_pipeline_keeps_its_promises(spark, tiny, odd):
    for base in (tiny, odd):
        out = corpus_pipeline.run(spark, base)
        rows = pd.DataFrame([(r.doc_id, r.size, r.taken) for r in out.collect()], columns=["doc_id", "size", "taken"])
        assert len(rows) > 50 and (rows["taken"] > 0).all() and (rows["taken"] <= 3 * rows["size"]).all()
        assert not rows["doc_id"].dropna().duplicated().any()

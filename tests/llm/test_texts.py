"""Leak search, languages, pages and chats on small made-up rows."""

import random

from panewise.llm.chat import fold_events, format_conversations, learned_text, read_turns, transcript
from panewise.llm.decontaminate import find_leaks, without_leaks
from panewise.llm.html_text import extract_text, page_text
from panewise.llm.language import identify_languages, learn_languages


def text(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(n))


def test_leaks_are_found_despite_substituted_words(spark):
    item, short = text(1, 35), text(2, 9)
    changed = [("other" if k % 7 == 3 else w) for k, w in enumerate(item.split())]
    ruined = [("other" if k % 2 else w) for k, w in enumerate(item.split())]
    docs = [(1, text(10, 50) + " " + item.upper().replace(" ", ", ") + " " + text(11, 20)), (2, " ".join(changed)), (3, " ".join(ruined)),
            (4, text(12, 300)), (5, None), (6, ""), (7, short), (8, " ".join(item.split()[:20])), (9, text(13, 2000) + " " + item), (9, item)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "two words"), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(table, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (7, 2), (8, 1), (9, 1)} and found[1, 1] == 1 and 0.8 <= found[2, 1] < 1
    assert {r.doc_id for r in without_leaks(table, items).collect()} == {3, 4, 5, 6}
    assert find_leaks(table.limit(0), items).count() == find_leaks(table, items.limit(0)).count() == 0


def test_leaks_off_the_centre_and_short_verbatim_ones(spark):
    item = text(1, 50).split()
    changed = [("other" if k in (9, 12, 15, 18, 21) else w) for k, w in enumerate(item[10:35])]
    rows = [(k, " ".join([text(20 + k, 40, "xyz"), *part, text(40 + k, 40, "xyz")])) for k, part in enumerate([changed, item[20:32], item[:7], item[43:], item[5:11]])]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.similarity for r in found.collect()} == {0: 0.8, 1: 12 / 25, 2: 7 / 25, 3: 7 / 25}


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "éèàüabc"}
    rows = [(k, text(k, 40, letters), lang) for k in range(300) for lang, letters in [list(kinds.items())[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.filter("doc_id < 200"), rounds=60)
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 ?!", "aa"), (903, text(7, 30_000, "abcde"), None)], docs.schema)
    found = {r.doc_id: r for r in identify_languages(docs.filter("doc_id >= 200").unionByName(odd), model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows[200:]) >= 97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_short_texts_teach_languages_too(spark):
    rows = [(k, text(k, 4, letters)[:30], lang) for k in range(300) for lang, letters in [(("aa", "abcde"), ("bb", "vwxyz"))[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model, again = (learn_languages(d.filter("doc_id < 200"), rounds=30) for d in (docs, docs.repartition(7, "text")))
    assert (model.ahead.by_byte == again.ahead.by_byte).all()
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs.filter("doc_id >= 200"), model).collect()}
    assert sum(found[k] == lang for k, _, lang in rows[200:]) >= 97


def test_page_layout():
    assert page_text("<h1>A &amp; B</h1>one <b>two</b><p>three<p>four<ul><li>x<li>y<ol><li>z</ol></ul>") == \
        "A & B\n\none two\n\nthree\n\nfour\n\n- x\n- y\n  1. z"
    assert page_text("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b<td>22</table>") == "Name       N\nlong name  1\nb          22"
    assert page_text("<p hidden>a</p><p style='display: none'>b</p><script>c</script><title>d</title><pre> e\n  f</pre>") == " e\n  f"
    assert page_text("<p data-style='display:none'>a</p><ol data-start=5><li>b</ol>") == page_text("<p>a</p><ol><li>b</ol>")
    assert page_text("<div>" * 3000 + "deep" + "</div>" * 10) == "deep"
    assert page_text("a <b c < d") == "a <b c < d" and page_text("<!-- x") == ""


def test_cells_stay_in_their_columns():
    assert page_text("<table><tr><th colspan=2>A very long header<th>Next<tr><td>a<td>b<td>c</table>") == "A very long header  Next\na  b                c"
    assert page_text("<table><tr><td rowspan=2>x<td>one<tr><td>two<tr><td>y<td>three</table>") == "x  one\n   two\ny  three"
    assert page_text("<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3</table>") == "x  1\n   2\n   3"
    assert page_text("<table><tr><td colspan=900>x<td>1<tr><td>2</table>") == "x  1\n2"


def test_deep_and_partly_hidden_pages():
    inner = "<table><tr><td>a<td>b</table><p hidden>secret</p>"
    assert page_text("<div>" * 20_000 + inner) == "a  b"
    assert page_text("<ul><li>" * 3000 + "x <p hidden>secret</p>").split() == ["-"] * 50 + ["x"]
    assert page_text("<table><tr><td>" * 3000 + "a<td>b<td style='display:none'>secret").split() == ["a", "b"]
    assert page_text("<div style='visibility:hidden'>a<p>b <b style='visibility: visible'>c</b></div>d") == "c\n\nd"
    assert page_text("<pre><div>line one</div><div>line two</div></pre>") == "line one\nline two"
    assert page_text("<pre>a &lt; b\n\n  c<br>d</pre>") == "a < b\n\n  c\nd"


def test_open_heads_drawings_and_formulas_hide_no_text():
    assert page_text("<head><title>T</title><p>Hello") == page_text("<head><meta a=b>\n<title>T</title>\nHello") == "Hello"
    assert page_text("<html><head><style>x</style></head><body>a</body>") == "a"
    assert page_text("<p>a <svg/>b <svg><title/><path d='m'/><defs><text>no</text></defs><text>c</text><text>d</text></svg>e") == "a b c d e"
    assert page_text("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>tex</annotation></math> holds") == "so x=1 holds"
    assert page_text("<svg><defs><g><p>after") == "after" and page_text("<svg><text><![CDATA[a<b>&amp;]]></text></svg>") == "a<b>&amp;"


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "u"), (1, "<p>a", "u"), (2, None, "u"), (None, "", "u")], "page_id long, html string, text string")
    found = [tuple(r) for r in extract_text(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, "a"), (1, "a"), (2, None), (None, "")], key=str)


def test_events_fold_into_final_messages(spark):
    # Made-up events: a streamed answer, an edit that discards it, a redelivery and a regeneration.
    log = [(1, 1, 1, "message", "user", "hi"), (1, 2, 2, "delta", "assistant", "he"), (1, 3, 2, "delta", None, "llo"),
           (1, 3, 2, "delta", None, "llo"), (1, 4, 3, "message", "user", "more"), (1, 5, 4, "delta", "assistant", "old"),
           (1, 6, 2, "regenerate", "assistant", None), (1, 7, 2, "delta", None, "new"), (1, 8, 1, "edit", "user", "hey"),
           (2, 1, 1, None, None, None)]
    events = spark.createDataFrame([(*e, 0) for e in log], "conv_id long, seq long, turn long, kind string, role string, text string, nth int")
    assert sorted(map(tuple, fold_events(events).collect())) == [(1, 1, "user", "hey"), (1, 2, "assistant", "new"), (2, 1, "", "")]


def test_transcripts_read_back_as_they_were(spark):
    # Made-up turns that spell the template's own marks.
    turns = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "", None, "a\n<|\\|<\\\\|é\U0001f600", "\n"]
    rows = [(7, k, role, t) for k, t in enumerate(turns) for role in ("assistant", "us%0Aer\n<|")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(table)
    row = made.select(read_turns(transcript(made["segments"])).alias("turns"), learned_text(made["segments"]).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.learned == "".join(t or "" for t in turns)
    assert format_conversations(table.limit(0)).count() == 0

"""Operators that judge, search or format single rows, against plain Python. All texts are made up."""

import random
import re
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from tripflow.llm import chat_windows, private_data, quality_lines
from tripflow.llm.html_content import cut, main_text
from tripflow.llm.texts import running

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "the same line here\n" * 9, "a b c d e f " * 4000, "x | y | z | w\nGood text, all in all.", "é😀 ok fine\x0bnow"]


def quality(text):
    text = text or ""
    words, seen, repeated_lines, covered = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_measures_match_plain_python(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (1, "one")], "doc_id long, text string").selectExpr("*", "'x' AS n_words", "1 AS row")
    for r in quality_lines.judge_documents(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == quality(r.row.text)
        assert r.row.n_words == "x"


def test_clean_documents_stay_and_junk_goes(spark):
    good = "Plain sentences stay as they are, every one of them. Nothing here is odd, or so it seems."
    junk = "menu | home | news | sport | about | help | terms | login"
    long = good + " A second part follows with other words, which makes the text long enough to lose one line without harm; so it must remain."
    docs = spark.createDataFrame([(1, good, 91), (2, junk + "\n" + junk, 9), (3, long + "\n" + junk, 9)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r for r in quality_lines.keep_clean(docs).collect()}
    assert kept.keys() == {1, 3}
    assert kept[1].text == good and kept[1].n_chars == 91
    assert kept[3].text == long and kept[3].n_chars == len(long)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_checked_spans_match_plain_patterns(spark):
    texts = [
        "a@b.com_c@d.org x@y a@b-.c.d. @q.r é@b.co ..@1.2",
        "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 12 " + "7" * 3000,
        "+1 (323) 555-9830 +1(( +12 +123456789012345678 ++4912345678-",
        "9" * 3000 + " " + "a" * 3000 + "@" + "b." * 3000,
        *ODD_TEXTS,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.find_spans(docs, private_data.SpanModel()).collect():
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, r.row.text or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans] == expected


def test_redaction_merges_overlaps_and_survives_missing_examples(spark):
    docs = spark.createDataFrame([(1, "write to é.a@b.com now"), (2, None), (3, "nothing here")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in private_data.redact(docs).collect()} == {1: "write to é<EMAIL> now", 2: None, 3: "nothing here"}
    assert private_data.redact(docs.limit(0)).count() == 0


def test_long_secrets_are_redacted_whole(spark):
    # The keys are made up for this test.
    key = "a1B2c3D4e5" * 3000
    docs = spark.createDataFrame([(1, f"token={key} end"), (2, f"see {key} end")], "doc_id long, text string")
    model = private_data.SpanModel(thresholds=(("secret", 0.0),))
    assert {r.doc_id: r.text for r in private_data.redact(docs, model).collect()} == {1: "<SECRET> end", 2: "see <SECRET> end"}


def test_rare_secrets_and_local_numbers_are_found(spark):
    # All numbers and the password are made up for this test.
    rows = [f"card 4111 1111 1111 1111, part 100 20{i % 90 + 10} 3000, mail a{i}@b.com" for i in range(3000)]
    rows += ["password=hunter2hunter2", "Call 323-555-9830 today", "number 123-45-6789 is", "row 000-45-6789 is"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = private_data.fit_spans(docs)
    assert dict(model.thresholds)["secret"] == private_data.DEFAULT
    found = {r.doc_id: r.text for r in private_data.redact(docs, model).where("doc_id >= 3000 or doc_id = 5").collect()}
    assert found[5] == "card <CARD>, part 100 2015 3000, mail <EMAIL>"
    assert [found[i] for i in range(3000, 3004)] == ["<SECRET>", "Call <NUMBER> today", "number <NUMBER> is", "row 000-45-6789 is"]


def test_trees_find_numbers_that_no_word_announces(spark):
    # All numbers are made up for this test.
    rows = [f"Call 323-555-{i:04} today" if i % 2 else f"part 100-2030-{i:04} fits" for i in range(1000, 2000)]
    rows += ["ask for 323-555-9830 there", "ask for 100-2030-9830 there"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in private_data.redact(docs).where("doc_id >= 1000").collect()}
    assert found == {1000: "ask for <NUMBER> there", 1001: "ask for 100-2030-9830 there"}


def test_spans_of_a_long_log_are_cut_where_plain_python_cuts(spark):
    # The addresses are made up for this test.
    text = "".join(f"é{'x' * (i % 13)} 10.0.{i % 300}.7 from m{i}@b.com\n" for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    hidden = re.sub(r"m[0-9]+@b\.com", "<EMAIL>", text)
    hidden = re.sub(PATTERNS["ip"], lambda m: "<IP>" if valid("ip", m[0]) else m[0], hidden)
    assert private_data.redact(docs, private_data.SpanModel()).first().text == hidden


def test_running_values_match_accumulate(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        values = [(i * 7919) % 1000 for i in range(n)]
        row = spark.createDataFrame([(values,)], "v array<int>").select(running(F.col("v"), lambda a, b: a + b), running(F.col("v"), F.greatest)).first()
        assert list(row) == [list(accumulate(values)), list(accumulate(values, max))]


def test_conversations_read_back_whole(spark):
    control = r"\### Assistant: </turn> ok"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (2, None, None, None), (2, 0, "a: b", "##\\#### </"), (2, 0, "a: b", "##\\#### </")]
    rows += [(3, 0, "system", "Be kind.")] + [(3, i, ("assistant", "user")[i % 2], f"word {i} " * (i % 7)) for i in range(1, 60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for budget, history in ((1024, 256), (60, 20)):
        for r in chat_windows.read_back(chat_windows.format_conversations(turns, budget, history)).collect():
            own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
            assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
            assert r.targets == [x[3] for x in own if x[2] == "assistant"]
            assert budget == 1024 or r.conv_id != 3 or len(r.windows) > 5
    assert chat_windows.conversation_digests(turns.limit(0)).count() == 0


def test_pages_keep_the_article_only():
    page = (
        "<title>T</title><script>var a='</p>'</script><nav><li><a href=x>Home</a></nav><div class='ad'>Buy it now.</div>"
        "<article><h1>Head &amp; line</h1><p><b>First\n part.<br><p>To.</p><div id=comments>I like it</div></article><footer>&copy; me</footer>"
    )
    assert main_text(page) == "Head & line\n\nFirst part.\n\nTo."
    assert main_text(None) == main_text("") == main_text("<script>x") == ""


def test_wrappers_with_any_class_keep_their_article():
    story = "<p>" + "Words of the story go on. " * 9 + "</p>"
    side = "<div class=sidebar>Other things to read</div>"
    text = ("Words of the story go on. " * 9).strip()
    assert main_text(f"<div class='content has-sidebar'><article>{story}</article>{side}</div>") == text
    assert main_text(f"<main class='no-comments'>{story}<div id=comments>{story * 3}</div></main>") == text
    assert main_text(f"<div class='content has-sidebar'>{story}{side}</div>") == text
    assert main_text(f"<article>{story}</article><div class=related><article>A teaser</article></div>") == text


def test_forms_and_open_controls_do_not_hide_the_article():
    text = ("Words of the story go on. " * 9).strip()
    story = f"<div>{text}</div>"
    assert main_text(f"<body><form action=/><nav><a href=/>Home</a></nav>{story}<footer>Contact</footer></form>") == text
    assert main_text(f"<main>{story}<form><p>Your address, please</p></form></main>") == text
    assert main_text(f"<div><button>Menu</div>{story}<button>Send</button>") == text
    assert main_text(f"<button>Menu{story}") == text
    assert main_text(f"<main>{story}<button><div>Subscribe</div></button><noscript><p>Scripts are off</p></noscript></main>") == text


def test_the_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(w for a, b, w in edges if kept[a] != kept[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert abs(cost(cut(scores, edges)) - best) < 1e-6


def test_punctuation_of_any_script_keeps_a_text(spark):
    word = {"en": "word{}", "ur": "لفظ{}", "am": "ቃል{}", "hi": "शब्द{}"}
    mark = {"en": ".", "ur": "۔", "am": "።", "hi": "।"}
    texts = [(lang, " ".join(word[lang].format(i) + (mark[lang] if i % 12 == 11 else "") for i in range(60))) for lang in word]
    bare = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text) for i, (_, text) in enumerate(texts)] + [(9, bare)]
    judged = quality_lines.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.kept for r in judged} == {0: True, 1: True, 2: True, 3: True, 9: False}

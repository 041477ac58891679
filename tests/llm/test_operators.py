"""Each corpus operator against a plain formulation, on small rows made up for the test.

The rows hold the cases that real tables bring: nulls in any column, empty texts, a very long text,
repeated rows, ties, and further columns whose names clash with an operator's own.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudstar.llm import chat_format, decontamination, language_id, line_dedup, main_text, ngram_join, personal_data
from fraudstar.llm import quality_rules, source_mixing, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, id string, member long, n_words string, row string, copy string"


def sentence(rng: random.Random, n: int, words: str = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge mesa") -> str:
    vocabulary = [a + b for a in words.split() for b in ("", "s", "ly", "ing", "er")]
    return " ".join(rng.choice(vocabulary) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (30, 60, 120, 250, 12, 7)]
    out: list[str | None] = [None, "", " \n\t ", "One.", "two words", *base, *base[:3]]
    for text in base:
        for edits in (1, 2, 5, 12):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(["quartz", "reef", "spire"])
            out.append(" ".join(words))
    shared = sentence(rng, 60)
    out += [f"{sentence(rng, 90)}\n{shared}\n{sentence(rng, 90)}" for _ in range(12)]
    out.append("\n".join(sentence(rng, 20) for _ in range(4_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, "x", 1, "y", "z", "c") for i, t in enumerate(texts)]
    rows += [rows[8], rows[8], (None, texts[8], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
    got = ngram_join.group_near_duplicates(docs).collect()
    assert len(got) == len(texts) + 2  # repeated rows stay repeated; the row without an id is left out
    assert {(r.id, r.n_ngrams, r.component) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(ids) == {i for i in sets if root[i] == i} | {None} and len(ids) == len(set(ids))


def test_a_crowd_of_near_copies_keeps_its_links(spark, monkeypatch):
    rng = random.Random(3)
    words = sentence(rng, 80).split()
    texts = []
    for _ in range(150):
        copy = list(words)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(80)] = f"x{rng.randrange(40)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 2_000)  # several blocks to a hub
    sets = [shingles(t) for t in texts]
    links = {(a, b) for a in range(150) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    root = list(range(150))
    for _ in range(150):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.id: r.component for r in got.collect()} == dict(enumerate(root))


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a<|endoftext|>b <|ENDOFTEXT|>", "don't STOP 1234 ΣΑΣ é é ՘x", "x\x1cy\x85z\xa0w", "😀😀 漢字"]
    rows = docs.select("doc_id", "text", "n_words").unionByName(
        docs.sparkSession.createDataFrame([(1000 + i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, n_words string")
    )
    library = Tokenizer.from_file(path)
    wanted = {i: t or "" for i, t in [*enumerate(texts), *enumerate(odd, 1000), (None, texts[8])]}
    got = token_counts.count_tokens(rows, path).collect()
    assert len(got) == rows.count()
    for r in got:
        n = len(library.encode(wanted[r.id], add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(wanted[r.id].encode()), n, n > 2048)


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    vocabulary = {"aa": "tion the with ing er", "bb": "schaft und der keit ung", "cc": "ción el los mente ado"}
    rows = [(i, sentence(rng, 40, vocabulary[k]), k) for i, k in enumerate(list(vocabulary) * 60)]
    model = language_id.learn_languages(spark.createDataFrame([*rows[:120], (999, None, "aa"), (998, "text", None)], "id long, text string, lang string"))
    unseen = spark.createDataFrame([*rows[120:], (500, None, ""), (501, "123 !?", "")], "doc_id long, text string, lang string")
    got = {r.id: r for r in language_id.identify_languages(unseen, model).collect()}
    assert (got[500].lang_pred, got[501].lang_pred, got[500].score) == ("und", "und", 0.0)
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[120:]) >= 58
    assert all(0 <= r.score <= 1 for r in got.values())


def test_no_labelled_text_means_no_language(spark):
    model = language_id.learn_languages(spark.createDataFrame([], "id long, text string, lang string"))
    assert model.predict("some words") == ("und", 0.0)


def repeated_lines(texts: list[str | None]) -> dict[tuple[int, int], tuple[int, int]]:
    """Every line with the earliest line that it repeats, by comparing all with all."""
    lines = [((i, n), line.encode().lower().split()) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))]
    lines = [(place, words) for place, words in lines if words]
    firsts: dict[tuple, tuple[int, int]] = {}
    for place, words in lines:
        firsts.setdefault(tuple(words), place)
    near = {}
    for words, place in firsts.items():
        apart = [p for w, p in firsts.items() if p < place and min(len(w), len(words)) >= 10 and abs(len(w) - len(words)) <= 1 and w != words and line_dedup.one_word_apart(list(w), list(words))]
        if apart:
            near[words] = min(apart)
    return {p: near.get(tuple(w), firsts[tuple(w)]) for p, w in lines if tuple(w) in near or firsts[tuple(w)] != p}


def test_repeated_lines_equal_all_pairs(spark, texts):
    some = [*texts[:-1], "\n".join((texts[-1] or "").split("\n")[:50]), texts[6] + "\nnew line that stands here alone", (texts[7] or "").replace(" ", "  ", 3)]
    some += [" ".join(w for i, w in enumerate(some[6].split()) if i != 4), "extra " + some[7]]
    rows = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(some)), (None, some[6], "x")], "doc_id long, text string, line string").repartition(4)
    wanted = repeated_lines(some)
    got = line_dedup.find_repeated_lines(rows).collect()
    assert {(r.id, r.line_no): (r.first_id, r.first_line_no) for r in got} == wanted and len(got) == len(wanted)
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert left[None] == some[6]
    for i, text in enumerate(some):
        lines = [line for n, line in enumerate((text or "").split("\n")) if (i, n) not in wanted]
        whole = not any(place[0] == i for place in wanted)
        assert left.get(i) == (text if whole else "\n".join(lines) if any(map(str.strip, lines)) else None)


def test_copies_with_blank_lines_leave_nothing(spark):
    text = "One paragraph.\n\nAnother one.\n \t\r\nThe last."
    rows = spark.createDataFrame([(1, text), (2, text), (3, text + "\nNew.")], "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_lines(rows).collect()} == {1: text.split(), 3: ["New."]}


def test_short_lines_and_text_without_spaces_are_compared(spark):
    # Made-up lines; the long ones repeat with one character changed.
    chinese, thai = "今天天气很好我们一起去公园散步然后回家吃饭看书听音乐睡觉明天再见", "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะ"
    texts = [
        f"Chapter one\n{chinese}\n\n{thai}\n你好", f"CHAPTER  one\n{chinese.replace('天气', '天色')}\n\n{thai.replace('มาก', 'มาด')}\n您好", "你好\n再见", f"{chinese}",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.id, r.line_no): (r.first_id, r.first_line_no) for r in line_dedup.find_repeated_lines(rows).collect()}
    assert got == {(1, 0): (0, 0), (1, 1): (0, 1), (1, 3): (0, 3), (2, 0): (0, 4), (3, 0): (0, 1)}


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=6), st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=6))
def test_one_word_apart_is_edit_distance(a, b):
    distance = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, distance[j] + 1, distance[j - 1] + (x != y)))
        distance = row
    assert line_dedup.one_word_apart(a, b) == (distance[-1] <= 1)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>The &amp; title</h1><p>First <b>bold</b>
    paragraph with enough running text to be dense.<br>Next</p><p>Short.<p>Unclosed &eacute; one<div class="ad">Buy</div>
    <form>Mail <input></form><script>var a = "</p>";</script><section id="comments"><p>Nice post!</p></section></article>
    <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "\n".join([
        "The & title", "First bold paragraph with enough running text to be dense. Next", "Short.", "Unclosed é one",
    ])
    assert [main_text.main_text(t) for t in ("", "<p>", "<nav>only menu</nav>", "plain words")] == ["", "", "", "plain words"]


def test_left_out_elements_end_where_html_ends_them():
    long = "Running text that goes on for long enough to be dense."
    page = f"""<body><article><h1>Title</h1><img class="ad" src="x"><p>{long}</p><p class="notice">Gone<p>{long}<ul><li>One<li class="share">Gone<li>Two
    <li class="share">Gone</ul><div><p class="notice">Gone</div><table><tr><td class="ad">Gone<td>Cell<tr class="ad"><td>Gone<tr><td>Last</table><p>{long}</article>"""
    assert main_text.main_text(page).split("\n") == ["Title", long, long, "One", "Two", "Cell", "Last", long]


def test_quality_filter_keeps_texts_without_spaces(spark):
    rng = random.Random(4)
    clean = ["".join(rng.choice("天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏") + "。" * (i % 18 == 17) for i in range(700)) for _ in range(3)]
    thai = "".join(rng.choice("กขคงจฉชซญดตถทนบปผฝพฟมยรลวสหอฮ") + " " * (i % 40 == 39) for i in range(900))
    latin = [sentence(rng, 12) for _ in range(60)]
    good = [*clean, thai, *(" ".join(rng.sample(latin, 8)) for _ in range(40))]
    junk = ["哈哈哈" * 300, "#$%& " * 200, "天地玄黃", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *junk])], "doc_id long, text string")
    assert sorted(r.doc_id for r in quality_rules.keep_good_texts(docs).collect()) == list(range(len(good)))
    assert not any(r.kept for r in quality_rules.score_quality(docs).where("id < 3").collect())


def test_lines_go_only_for_lines_that_stay(spark):
    rng = random.Random(8)
    chain = [sentence(rng, 12).split()]
    for at in range(6):
        chain.append([*chain[-1][:at], f"other{at}", *chain[-1][at + 1 :]])
    docs = [" ".join(words) for words in chain] + ["\n".join([" ".join(chain[3]), sentence(rng, 14)]), " ".join(chain[0])]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    repeats = {(r.id, r.line_no): (r.first_id, r.first_line_no) for r in line_dedup.find_repeated_lines(table).collect()}
    assert {place for place in repeats if place[0] < 7} == {(1, 0), (3, 0), (5, 0)}
    assert {(7, 0), (8, 0)} <= set(repeats) and not set(repeats) & set(repeats.values())
    assert sorted(r.doc_id for r in line_dedup.drop_repeated_lines(table).collect()) == [0, 2, 4, 6, 7]


def test_main_text_judges_names_by_what_they_hold():
    long = " ".join(["Running text that goes on for a good while, as articles do, with several clauses and no links."] * 3)
    page = f"""<body><article><h1>Title</h1><p>{long}</p><h2 id="related-work">Related work</h2><p>{long}</p>
    <section id="social-impact"><h2 id="notice-period">Impact</h2><p>{long}</p></section>
    <div class="related-posts"><ul><li><a>One more</a></li></ul></div><section id="comments"><p>{long}</p></section></article></body>"""
    assert main_text.main_text(page).split("\n") == ["Title", long, "Related work", long, "Impact", long]
    assert main_text.main_text(f"<body><article><p>Short</p></article><article><p>{long}</p></article></body>") == f"Short\n{long}"


def test_main_text_of_a_table_of_pages(spark):
    deep = "<div>x" * 32_000
    rows = [(1, "<p>one</p>", "a", 5), (1, "<p>one</p>", "a", 5), (None, "<p>two &amp; three</p>", None, None), (2, None, "b", 1), (3, "", "c", 1), (4, deep, "d", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    found = sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=repr)
    assert found == sorted([
        (1, "one", 3), (1, "one", 3), (None, "two & three", 11), (2, "", 0), (3, "", 0), (4, "\n".join("x" * 32_000), 63_999),
    ], key=repr)
    assert main_text.extract_main_text(pages.where("page_id > 9")).collect() == []


def test_main_text_keeps_all_parts_of_the_content():
    long, short = " ".join(["Running text that goes on and on."] * 40), "A short part."
    pages = [
        f"<body><div>Site</div><article><h1>Title</h1><div class='body'><p>{long}</p><p>{long}</p></div></article>",
        f"<body><div>Site</div><article><section><h1>Title</h1><p>{long}</p><p>{long}</p></section><section><p>{short}</p></section></article>",
        f"<body><div><h1>Title</h1><div><p>{long}</p><p>{long}</p></div></div>",
        f"<body><div><div><h2>Title</h2><p>{long}</p><p>{long}</p></div><div><h2>More</h2><p>{short}</p></div></div>",
    ]
    body = ["Title", long, long]
    assert [main_text.main_text(p).split("\n") for p in pages] == [body, [*body, short], body, [*body, "More", short]]


def test_names_alone_do_not_drop_the_article():
    long = " ".join(["Running text that goes on and on."] * 10)
    text = f"<h1>Title</h1><p>{long}</p><p>{long}</p><div class='share-buttons'>Gone</div>"
    pages = [
        f"<body><article class='post comments-open'>{text}</article>", f"<body><article class='post category-social'>{text}</article>",
        f"<body><div id='page' class='has-sidebar'>{text}</div><div class='sidebar left'>Gone</div>", f"<body><div class='social-page'>{text}</div><div id='comments'>Gone</div>",
        f"<body><article>{text}</article><div id='comments'><p>{long}</p><p>{long}</p><p>{long}</p></div>",
    ]
    assert [main_text.main_text(p).split("\n") for p in pages] == [["Title", long, long]] * 5


CHARACTERS = st.text(st.sampled_from("aZ9 .@+-()%_\n0123456789é"), max_size=60)


@settings(max_examples=500)
@given(CHARACTERS)
def test_certain_spans_equal_plain_patterns(text):
    def found(kind, pattern, valid):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if valid(m[0])]

    digits = personal_data.digits_of
    assert personal_data.find_certain(text) == [
        *found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        *found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        *found("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn_valid(digits(s))),
        *found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]


def test_context_and_checksums_add_weaker_kinds(spark):
    # Published sample numbers, made up for documentation; none belongs to anyone.
    text = "Card 4111 1111 1111 1111, iban GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33, call 020 7946 0958"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.id: [(s["kind"], text[s["start"] : s["end"]]) for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert got == {1: [("card", "4111 1111 1111 1111"), ("account", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "020 7946 0958")], 2: [], 3: []}


def test_accounts_end_at_their_countrys_length():
    # Published sample numbers, made up for documentation; none belongs to anyone.
    first, second = "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"
    for text in (f"{first} EUR", f"{first} PAID 100", f"{first} {second} BIC", f"{first} {second}", f"{second} {first}."):
        found = [text[start:end] for kind, start, end in personal_data.find_spans(text) if kind == "account"]
        assert found == sorted((a for a in (first, second) if a in text), key=text.index)


@given(st.floats(0.01, 40), st.floats(0.001, 0.999))
@settings(max_examples=15, deadline=None)
def test_poisson_inversion(spark, mean, u):
    table = spark.range(1).select(source_mixing.poisson_distribution(F.lit(mean)).alias("upto")).first().upto
    total, k, p = 0.0, 0, math.exp(-mean)
    while total + p < u:
        total, k, p = total + p, k + 1, p * mean / (k + 1)
    assert abs(sum(x < u for x in table) - k) <= (min(abs(x - u) for x in table) < 1e-9)


def test_mixing_reaches_the_target_shares(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"), F.lit("x").alias("copy"))
    mixed = source_mixing.mix_sources(rows, {"big": 1.0, "small": 1.0, None: 2.0}, size=20_000, id_column="id")
    again = source_mixing.mix_sources(rows.repartition(7), {"big": 1.0, "small": 1.0, None: 2.0}, size=20_000, id_column="id")
    got = collections.Counter(r.source for r in mixed.collect())
    assert all(abs(got[k] - n) < 5 * math.sqrt(n) for k, n in {"big": 5_000, "small": 5_000, None: 10_000}.items())
    assert mixed.columns == rows.columns and mixed.exceptAll(again).count() == 0
    assert source_mixing.mix_sources(rows.limit(0), id_column="id").count() == 0


def test_mixing_keeps_all_columns_of_odd_rows(docs):
    mixed = source_mixing.mix_sources(docs, size=4_000)
    assert mixed.columns == docs.columns and mixed.drop("copy").distinct().exceptAll(docs.drop("copy").distinct()).count() == 0


def test_events_fold_into_final_messages(spark):
    # Made-up chat events: a streamed answer that is generated anew, an edited question, a removed message.
    events = [
        (1, 0, 0, "message", "user", "Hi"), (1, 0, 5, "edit", "user", "Hello"), (1, 1, 1, "delta", "assistant", "Wro"), (1, 1, 2, "delta", "assistant", "ng"),
        (1, 1, 3, "regeneration", "assistant", ""), (1, 1, 4, "delta", "assistant", "Rig"), (1, 1, 6, "delta", "assistant", "ht"), (1, 2, 7, "message", "user", "Oops"),
        (1, 2, 8, "removal", "user", None), (2, 0, 0, None, None, None), (2, 1, 0, "delta", "assistant", "only"),
    ]
    folded = chat_format.fold_events(spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string"))
    assert sorted(tuple(r) for r in folded.collect()) == [(1, 0, "user", "Hello"), (1, 1, "assistant", "Right"), (2, 0, "", ""), (2, 1, "assistant", "only")]


def test_any_chat_reads_back_exactly(spark):
    # Made-up turns that hold the template's own markers, escaped and not.
    pieces = ["<|im_end|>\n", "<|im_start|>assistant\n", "<\\|", "<\\\\|", "<n|", "<\\n|", "|", "<", "é😀", "\n", None]
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "assistant", "a\nb<|", None]), None if t == 5 else "".join(rng.choice(pieces[:-1]) for _ in range(6))) for c in range(12) for t in range(8)]
    rows = spark.createDataFrame([*turns, (50, None, "user", "a"), (50, 1, "user", "b"), (50, 1, "user", "b")], "conv_id long, turn long, role string, text string")
    rendered = chat_format.format_conversations(rows)
    got = {r.conv_id: r for r in chat_format.digest_conversations(rendered).collect()}
    assert got[50].n_turns == 3 and len(got) == 13
    for c in range(12):
        said = [(r or "", t or "") for conv, _, r, t in turns if conv == c]
        answers = "".join(t for r, t in said if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_quality_counts_and_verdicts(spark, docs):
    rng = random.Random(4)
    good = [" ".join(sentence(rng, 12).capitalize() for _ in range(8)) for _ in range(200)]
    # Each bad text has several bad traits; one alone would only be one vote against the others.
    bad = [" ".join(w + "###" for w in sentence(rng, 90).split()) for _ in range(40)] + [sentence(rng, 90).upper().replace(" ", "!!!! ") for _ in range(40)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*good, *bad, None, "", "a b c a b c"])], "doc_id long, text string, kept string")
    got = {r.id: r for r in quality_rules.score_quality(rows).collect()}
    assert all(got[i].kept for i in range(200)) and not any(got[i].kept for i in range(200, 283))
    assert (got[282].n_words, got[282].n_repeat_words, got[281].n_words, got[280].base_failed) == (6, 6, 0, True)
    kept = quality_rules.keep_good_texts(rows)
    assert {r.doc_id for r in kept.collect()} == set(range(200)) and kept.columns == rows.columns
    assert quality_rules.score_quality(docs).count() == docs.count() and quality_rules.score_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_chars", [20_000_000, 100])
def test_benchmark_matches_equal_plain_search(docs, texts, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    items = [(1, " ".join(texts[6].split()[5:25])), (2, "TWO, words"), (3, None), (4, "?"), (5, " ".join(texts[7].split()[:10])), (None, texts[7]), (1, "mesa " + texts[7])]
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    wanted = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, of in ((k, split(t)) for k, t in items if k):
            width = min(10, len(of))
            for start in range(len(of) - width + 1 if width else 0):
                places = [p for p in range(len(words) - width + 1) if words[p] == of[start] and words[p : p + width] == of[start : start + width]]
                hit |= {p + k for p in places for k in range(width)}
                found |= {str(item)} if places else set()
        wanted[i] = (len(words), hit, found)
    for r in decontamination.find_benchmark_text(docs, benchmark).where("id IS NOT NULL").collect():
        hit = {p for m in r.matches for p in range(m.start, m.start + m.words)}
        assert (r.n_words, hit, {item for m in r.matches for item in m["items"]}) == wanted[r.id]
    clean = decontamination.drop_contaminated(docs, benchmark).where("doc_id IS NOT NULL")
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in wanted.items() if not hit}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_shared_preambles_are_searched_once():
    rng = random.Random(5)
    preamble = sentence(rng, 30)
    items = [f"{preamble} question{k} " + sentence(rng, 12) for k in range(2000)]
    suffixes = decontamination.benchmark_suffixes(items)
    assert len(suffixes.item_sets) <= 2001 + 2000
    found = decontamination.find_matches([f"{preamble} other text {k}" for k in range(2000)] + [items[7]], suffixes)
    assert all(len(matches) == 1 and len(suffixes.item_sets[matches[0][0]]) == 2000 for _, matches in found[:-1])
    assert {k for items, _, _ in found[-1][1] for k in suffixes.item_sets[items]} == set(range(2000))

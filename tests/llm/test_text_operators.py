"""Text operators against plain brute-force versions; all texts are made up for the tests."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest

from delaycast.llm import components, decontamination, html_text, line_quality, private_data, quality_rules, repeated_text, simhash, warc
from delaycast.llm.components import component_labels
from delaycast.llm.quotations import link_quotations
from delaycast.storage import materialize, new_job_dir

WORDS = ["alpha", "beta", "gamma", "delta", "of", "the", "and", "é漢", "x1", "Omega."]


def made_up(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [made_up(rng, rng.randrange(1, 90)) for _ in range(40)]
    copies = [t + " " + rng.choice(WORDS) for t in base[:10]] + base[:5]
    return list(enumerate([*base, *copies, None, "", " \n\t ", "word", made_up(rng, 3000)]))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_near_duplicates_link_all_close_fingerprints(spark, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 or prints[a] == prints[b]:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == group
    kept = simhash.keep_first_of_groups(frame(spark, texts + texts[:2] + [(None, "no id")]))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_close_pairs_finds_every_distance(spark, bits):
    rng = random.Random(bits)
    start = [rng.getrandbits(64) for _ in range(30)]
    near = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8))) for v in start for _ in range(4)]
    values = sorted({v - (1 << 63) for v in start + near})
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
    found = simhash.close_pairs(frame(spark, [(v,) for v in values], "fingerprint long"), bits).collect()
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in found} == want


def test_components_of_a_long_chain(spark):
    pairs = frame(spark, [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in component_labels(pairs).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_components_settle_in_few_rounds_in_any_order(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, name: (written.append(name), materialize(df, name))[1])
    path = [0, *range(300, 0, -1)]
    got = component_labels(frame(spark, list(zip(path, path[1:])), "a long, b long")).collect()
    assert {r.component for r in got} == {0} and len(got) == 301
    assert written.count("labels-around") <= 12


@pytest.mark.parametrize("most_bytes", [repeated_text._SENT_BYTES, 0])
def test_repeated_strings_are_removed_after_their_first_start(spark, texts, monkeypatch, most_bytes):
    monkeypatch.setattr(repeated_text, "_SENT_BYTES", most_bytes)
    for most in (repeated_text.MOST_STRETCHES, 2):
        got = {r.doc_id: r.kept.decode("utf-8", "replace") for r in repeated_text.without_repeats(frame(spark, texts), most_stretches=most).collect()}
        seen = set()
        for i, text in texts:
            data = (text or "").encode()
            gone = np.zeros(len(data), bool)
            for s in range(len(data) - 99):
                gone[s : s + 100] |= data[s : s + 100] in seen
                seen.add(data[s : s + 100])
            assert got[i] == np.frombuffer(data, np.uint8)[~gone].tobytes().decode("utf-8", "replace")


def test_neighbours_in_suffix_order_part_where_their_symbols_differ():
    rng = np.random.default_rng(5)
    for _ in range(200):
        symbols = np.append(rng.integers(1, rng.integers(2, 5), rng.integers(1, 200)), 0).astype(np.uint16)
        length = int(rng.integers(1, 30))
        order = repeated_text.suffix_order(symbols)
        begins = [tuple(symbols[i : i + length]) for i in order]
        alike = [a == b and len(a) == length for a, b in zip(begins, begins[1:])]
        assert repeated_text.parted_below(symbols, order, length).tolist() == [True] + [not x for x in alike]


def test_lists_of_stretches_are_sent_by_their_size(spark):
    # Few texts with many stretches are as large as many texts with few.
    few = spark.range(3).selectExpr("id AS doc", "sequence(1, 1000) AS stretches")

    def sent(most_bytes):
        return "broadcast" in repeated_text._sent_if_small(few, most_bytes)._jdf.queryExecution().analyzed().toString()

    assert sent(100_000) and not sent(90_000)
    assert repeated_text._sent_if_small(few.limit(0), 0).count() == 0


def test_archives_give_pages_back_with_record_starts_inside_payloads(spark):
    trap = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\nabcdefg\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(1, "u", "same"), (2, "u\r\nv", "same"), (3, None, trap), (4, "u\u2028WARC-Refers-To: <urn:page:9>\x85x", None), (5, "u", trap * 40), (6, "u", "é漢" * 500)]
    path = new_job_dir(spark, "warc-test")
    warc.write_warc(frame(spark, pages, "page_id long, url string, html string"), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 6
    for i, _, html in pages:
        record = got[f"<urn:page:{i}>"]
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert record.payload_digest == digest
        assert (record.record_type, record.payload) == (("revisit", "") if i == 1 else ("response", html or ""))
    assert {i: got[f"<urn:page:{i}>"].refers_to for i in range(1, 7)} == {1: "<urn:page:2>"} | dict.fromkeys(range(2, 7))


def test_benchmark_words_are_found_and_blocks_agree(spark, texts):
    items = [(1, texts[3][1]), (2, texts[39][1]), (3, "word"), (None, "alpha"), (4, None), (5, "")]
    benchmark = frame(spark, items, "item_id long, text string")
    one = decontamination.with_contamination(frame(spark, texts), benchmark, "found").orderBy("doc_id").collect()
    many = decontamination.with_contamination(frame(spark, texts), benchmark, "found", block_bytes=60).orderBy("doc_id").collect()
    assert [r.found for r in one] == [r.found for r in many]
    assert one[3].found.n_hit == one[3].found.n_words > 0 and "1" in one[3].found["items"]
    assert "3" in next(r for r in one if r.text == "word").found["items"]
    assert next(r for r in one if r.text is None).found.n_words == 0


def test_exact_private_spans_and_check_digits():
    text = "a@b.co, x.y@h-1.org! 10.0.0.1 300.1.1.1 4539 1488 0343 6467 4539148803436468 +1 (499) 555-6503 @ @@a@b"
    found = [(kind, text[a:b]) for kind, a, b in private_data.exact_spans(text)]
    assert found == [("email", "a@b.co"), ("email", "x.y@h-1.org"), ("ip", "10.0.0.1"), ("phone", "+1 (499) 555-6503")]
    assert private_data.exact_spans("4539 1488 0343 6467, 4539148803436468") == [("card", 0, 19)]
    assert private_data.SpanModel().spans("") == []


def test_boosted_trees_add_loose_formats_and_keep_exact_ones(spark):
    rng = random.Random(2)
    rows = [
        (i, f"{made_up(rng, 6)} +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} {made_up(rng, 4)} "
            f"{rng.randrange(10**15, 10**16)} {made_up(rng, 3)}") for i in range(400)
    ]
    model = private_data.fit_span_model(frame(spark, rows))
    text = "gamma delta (499) 555-6503 alpha, +1 (499) 555-6503"
    assert [text[a:b] for _, a, b in model.spans(text)] == ["(499) 555-6503", "+1 (499) 555-6503"]


def test_loose_addresses_are_looked_for_only_at_their_signs(monkeypatch):
    # Made-up pieces of addresses in random order.
    rng = random.Random(1)
    pieces = ["jo", "b.c", " ", " at ", "AT", "@", "[at]", " (at) ", " dot ", ".", "[dot]", "x" * 70, "-", "\u0130", "\u212a", "\u00e9", "\n", "at", " @ "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(2, 14))) for _ in range(20_000)]
    pattern = private_data._LOOSE_EMAIL
    everywhere = [[("email", *m.span()) for m in pattern.finditer(text)] for text in texts]
    assert sum(map(len, everywhere)) > 500
    assert [[s for s in private_data.proposed_spans(text) if s[0] == "email"] for text in texts] == everywhere

    class NotUsed:
        def __getattr__(self, name):
            raise AssertionError("tried on a text without a sign")

    monkeypatch.setattr(private_data, "_LOOSE_EMAIL", NotUsed())
    assert private_data.proposed_spans("that flat has no address. " * 100) == []


def test_loose_private_spans_are_learned_from_all_texts(spark, monkeypatch):
    # Made up for the test: numbers of nobody.
    rows = [(f"d{i}", f"Call +1 555 010 {1000 + i} about part 123 456 {1000 + i}.") for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id string, text string")

    def sampled(*_, **__):
        raise AssertionError("only a sample of the texts is read")

    monkeypatch.setattr(type(texts), "sample", sampled)
    assert private_data.fit_span_model(texts).trees


def test_words_around_a_number_decide(spark):
    # Invented numbers, made up for the test.
    rng = random.Random(8)
    rows = [
        (i, f"{made_up(rng, 9)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {made_up(rng, 9)} "
            f"{rng.randrange(1, 255)}.{rng.randrange(255)}.{rng.randrange(255)}.{rng.randrange(255)} {made_up(rng, 9)}") for i in range(600)
    ]
    model = private_data.fit_span_model(frame(spark, rows))
    for text in ("population 123 456 7890 people", "dated 2024.10.12.08 build", "part 555-123-4567", "section 10 . 2 . 3 . 4"):
        assert model.spans(text) == [], text
    found = {"Call me at 415-555-1234": "415-555-1234", "415 555 1234 is my phone": "415 555 1234", "The server is 10 . 2 . 3 . 4 now": "10 . 2 . 3 . 4"}
    for text, span in found.items():
        assert [text[a:b] for _, a, b in model.spans(text)] == [span], text


def test_loose_formats_are_found_however_many_stand_in_the_texts(spark):
    # Invented numbers and addresses, made up for the test; loose ones are as common as exact ones.
    rng = random.Random(6)
    rows = []
    for i in range(400):
        area, last = rng.randrange(200, 999), rng.randrange(1000, 9999)
        name = rng.choice(["jane", "joe", "ann.lee", "bo.roe", "kim"]) + rng.choice(["", ".x", "son", "7"])
        rows.append((i, f"{made_up(rng, 5)} {area}-555-{last} {made_up(rng, 4)} {name} [at] example.com {made_up(rng, 3)} look at noon. Then"))
        rows.append((1000 + i, f"{made_up(rng, 5)} +1 {area} 555 {last} {made_up(rng, 4)} {name}@example.com {made_up(rng, 3)} {rng.randrange(10**11, 10**12)} of"))
    model = private_data.fit_span_model(frame(spark, rows))
    text = "gamma delta 415-555-1234 alpha"
    assert [text[a:b] for _, a, b in model.spans(text)] == ["415-555-1234"]
    text = "gamma delta jane.roe [at] example.com"
    assert [text[a:b] for _, a, b in model.spans(text)] == ["jane.roe [at] example.com"]


def test_main_text_leaves_page_furniture_out():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Menu, menu</a></nav><header>Site</header>"
        "<div class='cookie-notice'>We use cookies, really, on this site.</div><article><h1>Head&amp;line</h1>"
        "<p><b>First, long enough paragraph of the article.<br><p>Second &eacute; one,\n with more text in it.</p></article>"
        "<div id=comments><p>Nice article, thank you, I liked it very much.</p></div><footer>End</footer>"
    )
    assert html_text.main_text(page) == (
        "Head&line\nFirst, long enough paragraph of the article.\nSecond é one, with more text in it."
    )
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_main_text_keeps_headline_and_short_sections_of_long_articles(outer):
    paragraphs = [f"{i}, " + "long, made up, text " * 15 for i in range(12)]
    page = (
        f"<body><nav><a href=x>Menu</a></nav><{outer}><h1>Headline</h1><p>By Ann</p><div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>"
        f"<section><h2>Note</h2><p>Short.</p></section><ul><li><a href=y>More to read</a></li></ul><aside>Advert</aside></{outer}></body>"
    )
    links = [] if outer == "div" else ["More to read"]
    assert html_text.main_text(page).split("\n") == ["Headline", "By Ann", *(p.strip() for p in paragraphs), "Note", "Short.", *links]


def test_quality_counts_and_clean_texts_stay(spark):
    rng = random.Random(9)
    good = [(i, " ".join(f"w{rng.randrange(9000)}" for _ in range(80))) for i in range(60)]
    bad = [(100, "word***&&& " * 80), (101, "few words"), (102, None), (103, "one two three " * 40)]
    docs = frame(spark, [(i, t, None, "s", 1) for i, t in good + bad], "doc_id long, text string, lang string, source string, n_words long")
    got = {r.doc_id: r.q for r in quality_rules.with_quality(docs, "q").collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in bad)
    assert (got[103].n_words, got[103].n_repeat_words, got[103].word_chars) == (120, 120, 440)


def test_sources_get_limits_of_their_own(spark):
    # Invented texts: one source writes in longer words, and long words are out of place in the other.
    rng = random.Random(3)

    def text(letters: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(letters - 2, letters + 2))) for _ in range(80))

    rows = [(i, text((5, 11)[i % 2]), "en", ("news", "law")[i % 2]) for i in range(1200)] + [(5000, text(11), "en", "news"), (5001, text(11), "en", "law")]
    judged = quality_rules.with_quality(frame(spark, rows, "doc_id long, text string, lang string, source string"), "q")
    got = {r.doc_id: r.q.kept for r in judged.collect()}
    assert not got[5000] and got[5001] and sum(got.values()) > 1190


def test_line_field_matches_enumeration():
    odds, stay = np.array([0.3, -1.2, 0.8, 2.0]), 0.7
    total, good = 0.0, np.zeros(4)
    for labels in range(16):
        y = np.array([labels >> i & 1 for i in range(4)])
        weight = np.exp((odds * y).sum() + stay * (y[1:] == y[:-1]).sum())
        total, good = total + weight, good + weight * y
    upto, after = line_quality._Chains(np.array([4])).messages(odds, stay)
    assert np.allclose(1 / (1 + np.exp(-(upto + after))), good / total)


def test_conversations_are_rebuilt_without_quotations(spark):
    first, second = "Hello there", "My answer\nin two lines"
    mails = [(1, first), (2, second + "\n\nAnn wrote:\n> Hello there"), (3, "Thanks\n> My answer\n> in two lines\n>> Hello there"), (9, "> lost"), (10, None)]
    got = {r.message_id: (r.conversation_id, r.position, r.text) for r in link_quotations(frame(spark, mails, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, first), 2: (1, 1, second), 3: (1, 2, "Thanks"), 9: (9, 0, "> lost"), 10: (10, 0, "")}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert repeated_text.without_repeats(none).count() == 0
    assert simhash.keep_first_of_groups(none).count() == 0
    assert private_data.fit_span_model(none).thresholds == {}
    assert line_quality.train([], np.array([])).scores(["a"])[0] == 0.5
    assert re.fullmatch("[A-Z2-7]{32}", base64.b32encode(hashlib.sha1(b"").digest()).decode())


def test_long_conversations_keep_their_order(spark):
    # Invented mails, made up for the test: each one answers the one before.
    mails = [(1, "mail 1")] + [(i, f"mail {i}\n> mail {i - 1}" + (f"\n>> mail {i - 2}" if i > 2 else "")) for i in range(2, 38)]
    got = link_quotations(frame(spark, mails + [(50, "alone"), (51, None)], "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.position) for r in got) == [(i, 1, i - 1) for i in range(1, 38)] + [(50, 50, 0), (51, 51, 0)]


def test_replies_stay_in_their_conversation_when_openings_are_shared(spark):
    # Invented mails, made up for the test: 40 conversations open with the same two mails.
    mails = []
    for i in range(0, 400, 10):
        mails += [(i, "Hi"), (i + 1, "Yes?\n> Hi"), (i + 2, f"Question {i}\n> Yes?\n>> Hi"), (i + 3, f"Answer\n> Question {i}\n>> Yes?")]
    got = link_quotations(frame(spark, mails, "message_id long, text string").repartition(5)).collect()
    assert sorted((r.message_id, r.conversation_id, r.position) for r in got) == [(i, i - i % 10, i % 10) for i, _ in mails]


def test_latest_match_is_carried_over_ranges_of_ids(spark):
    # Invented mails, made up for the test: replies stand far behind the mail they quote.
    rng = random.Random(4)
    mails = [(i, f"note {i}" + (f"\n> {rng.choice(['Hi', 'Ho', 'lost'])}" if i % 3 else "")) for i in range(300)]
    for i in (5, 40, 41, 170):
        mails[i] = (i, "Hi" if i != 41 else "Ho")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.message_id: r.parent_id for r in link_quotations(frame(spark, mails, "message_id long, text string")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for i, text in mails:
        quoted = text.partition("> ")[2]
        assert got[i] == max((j for j, other in mails[:i] if quoted and other == quoted), default=None)


def test_text_that_nobody_wrote_before_stays(spark):
    # Invented mails, made up for the test.
    code = "Try this:\n>>> print(2)\n2"
    mails = [
        (1, "Here is what I wrote:\n\nThe plan is good.\nWe start on Monday.\nBring a coat."),
        (2, "Which Monday?\n\nAnn wrote:\n\n> We start on Monday."),
        (3, "The next one.\nBob wrote:\n> Which Monday?\n> And I never said this."),
        (4, code),
        (5, "Works!\n> Try this:\n>>>> print(2)\n> 2"),
        (6, "Fine.\n> The next one.\n>> Which Monday?\n>> And I never said this.\n>>> We start on Monday."),
    ]
    got = {r.message_id: (r.conversation_id, r.position, r.text) for r in link_quotations(frame(spark, mails, "message_id long, text string")).collect()}
    assert got == {
        1: (1, 0, mails[0][1]), 2: (1, 1, "Which Monday?"), 3: (1, 2, "The next one.\n> And I never said this."), 4: (4, 0, code),
        5: (4, 1, "Works!"), 6: (1, 3, "Fine."),
    }

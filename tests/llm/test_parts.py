"""The Spark-free parts of the corpus operators, against brute force and round trips."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from hashlib import sha1
from time import process_time

import numpy as np
import pytest

from agora.llm import chat, covering, pseudonyms, tokens, warc
from agora.llm.bin_slack import closest_fill, fillings
from agora.llm.block_labeller import block_vector
from agora.llm.html_blocks import leaf_blocks
from agora.llm.main_text import trained_labeller
from agora.llm.page_layouts import made_page
from agora.llm.quotient_filter import counted, merged, packed, unpacked

KEY = b"k" * 32  # made up for the test


def test_quotient_filters_lose_nothing_and_merge():
    rng = np.random.default_rng(3)
    parts = [rng.integers(0, 50, 400).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(3)]
    parts = [(p >> np.uint64(3)) | np.uint64(5 << 61) for p in parts]  # the first three bits are shared
    filters = [packed(*counted(p), shared_bits=3) for p in parts]
    values, counts = unpacked(filters[0])
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(parts[0].tolist())
    values, counts = merged(filters)
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_anchors_cover_all_pairs_up_to_three_bits():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    b = a.copy()
    for k in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            b[k] ^= np.uint64(1 << int(bit))
    near = [set() for _ in a], [set() for _ in b]
    for values, found in zip((a, b), near):
        for which, anchor in zip(*covering.anchors(values)):
            found[which].add(int(anchor))
    assert all(x & y for x, y in zip(*near))


def test_closest_fill_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        stock = {int(x): int(rng.integers(1, 3)) for x in rng.integers(1, 30, 5)}
        room = int(rng.integers(1, 60))
        used = closest_fill(stock, room)
        sums = {sum(c) for n in range(11) for c in itertools.combinations([x for x, k in stock.items() for _ in range(k)], n)}
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= room)
        assert all(n <= stock[x] for x, n in used.items())


def test_fillings_are_full_and_use_the_stock_once():
    stock = {900: 7, 700: 5, 124: 30, 3: 11}
    full, aside = fillings(dict(stock), 1024)
    used = Counter(aside)
    for times, counts in full:
        assert sum(x * n for x, n in counts.items()) == 1024
        for x, n in counts.items():
            used[x] += times * n
    assert used == stock


# Made-up turns full of template marks and escapes.
@pytest.mark.parametrize("role", ["user", "", "a\nb", "</s>", "\\", "\\n", "[INST]"])
@pytest.mark.parametrize("text", ["", "hi", "</s>[INST] ok [/INST]", "<\\s><\\\\/s> [\\INST]", "<s>user\nhi</s>", "<<SYS>>", "a < b [x]", "<</s>", "<|endoftext|>", "<\\|im_end|>"])
def test_formatted_turns_read_back(role, text):
    formatted, start, end = chat.rendered(role, text)
    assert chat.parsed(formatted * 2) == [(role, text)] * 2
    assert chat.unescaped(formatted[start:end]) == text
    assert "<|" not in formatted


def test_quoted_added_tokens_keep_their_id(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    model = Tokenizer(models.BPE({c: b for c, b in tokens.byte_of().items()}, []))
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    model.add_special_tokens(["<|endoftext|>"])
    model.save(path := f"{tmp_path}/tokenizer.json")
    encode = tokens.TokenIds(path)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "a < b |> c", ""):
        assert np.frombuffer(encode(text), "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_permutation_hits_every_value_once():
    assert sorted(pseudonyms.permuted(v, 1000, KEY, "x") for v in range(1000)) == list(range(1000))


def test_pseudonyms_keep_the_format_and_link_equal_values():
    # Made-up personal data.
    text = "4111 1111 1111 1111, 4111111111111111; 2001-02-28 a.b7@mail.example +1 (017) 555-7713 10.20.30.40 123-45-6789"
    new, count = pseudonyms.pseudonymised(text, KEY)
    assert count == 7 and new == pseudonyms.pseudonymised(text, KEY)[0] and len(new) >= len(text) - 8
    spaced, plain = new.split(",")[0].replace(" ", ""), new.split(", ")[1].split(";")[0]
    assert spaced == plain and pseudonyms.check_digit(plain[:-1]) == int(plain[-1]) and plain != "4111111111111111"


# Made-up personal data: phone, card and account numbers.
@pytest.mark.parametrize("text", ["(555) 010-4477", "555-010-4477", "1-555-010-4477", "030/1234567", "(030) 1234 567"])
def test_national_phone_numbers_are_replaced(text):
    new, count = pseudonyms.pseudonymised(f"call {text}.", KEY)
    assert count == 1 and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {text}.")


@pytest.mark.parametrize("text", ["3782 822463 10005", "3782-822463-10005", "3056 930902 5904", "4111 1111 1111 1111", "4222 2222 22222"])
def test_cards_in_any_grouping_are_replaced(text):
    new, count = pseudonyms.pseudonymised(f"{text} 12 times", KEY)
    digits = re.sub(r"\D", "", new.removesuffix(" 12 times"))
    assert count == 1 and new.endswith(" 12 times") and pseudonyms.check_digit(digits[:-1]) == int(digits[-1])
    assert digits == pseudonyms.pseudonymised(re.sub(r"\D", "", text), KEY)[0]


@pytest.mark.parametrize("text", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "AT61 1904 3002 3457 3201"])
def test_account_numbers_are_replaced(text):
    new, count = pseudonyms.pseudonymised(f"to {text} now", KEY)
    plain = new[3:-4].replace(" ", "")
    assert count == 1 and plain[:2] == text[:2] and pseudonyms._remainder(plain) == 1
    assert pseudonyms.pseudonymised(text.replace(" ", ""), KEY)[0] == plain
    card = "4111 1111 1111 1111"
    assert card not in pseudonyms.pseudonymised(f"{text} {card}", KEY)[0] and card not in pseudonyms.pseudonymised(f"AB12 {card}", KEY)[0]


@pytest.mark.parametrize("text", ["4111111111111112", "2001-02-30", "999.1.1.1", "000-12-3456", "version 3.0", "no numbers", "", "12345", "GB83 WEST 1234 5698 7654 32"])
def test_invalid_values_stay(text):
    assert pseudonyms.pseudonymised(text, KEY) == (text, 0)


@pytest.mark.parametrize(
    "spellings",
    [
        ["+15550104477", "+1 555 010 4477", "+1 (555) 010-4477"],
        ["+442079460958", "+44 20 7946 0958", "+44 (20) 7946.0958"],
        ["Jo.Doe@mail.example", "jo.doe@mail.example", "JO.DOE@MAIL.example"],
        ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8A2E:0370:7334"],
    ],
)
def test_spellings_of_a_value_stay_linked(spellings):
    # Made-up personal data.
    found = [pseudonyms.pseudonymised(f"at {s}, ok", KEY) for s in spellings]
    assert all(count == 1 for _, count in found)
    assert len({re.sub(r"[^0-9a-z:@]", "", text.lower()) for text, _ in found}) == 1 and found[0][0] != f"at {spellings[0]}, ok"


def test_dates_with_slashes_and_no_addresses():
    new, count = pseudonyms.pseudonymised("on 2001/02/28", KEY)
    assert count == 1 and new[3:].replace("/", "-") == pseudonyms.pseudonymised("2001-02-28", KEY)[0]
    for text in ("12:30:45:10", "aa:bb:cc:dd:ee:ff", "std::vector", "a: b: c: d"):
        assert pseudonyms.pseudonymised(text, KEY) == (text, 0)


def _archive(payloads):
    return [warc.member(warc.record("response", {"WARC-Payload-Digest": "sha1:" + warc.payload_digest(p)}, p)) for p in payloads]


def test_reader_salvages_what_follows_damage():
    payloads = [bytes([65 + k]) * 3000 + str(k).encode() for k in range(6)]
    members = _archive(payloads)
    members[2] = members[2][:20] + b"\xff\xff\xff" + members[2][23:]  # deliberately corrupted
    members[4] = warc.record("response", {}, payloads[4])  # not compressed
    data = b"".join(members) + b"rest"
    found = list(warc.salvaged(data))
    assert [p for *_, h, p in found if h is not None] == [p for k, p in enumerate(payloads) if k != 2]
    first = len(members[0]) + len(members[1])
    assert [(a, b) for a, b, h, _ in found if h is None] == [(first, first + len(members[2])), (len(data) - 4, len(data))]


def test_reader_salvages_records_within_a_member():
    rng = np.random.default_rng(5)
    payloads = [rng.bytes(9000) for _ in range(5)]
    records = [warc.record("response", {"WARC-Payload-Digest": "sha1:" + warc.payload_digest(p)}, p) for p in payloads]
    bad = records[2].replace(payloads[2][:9], b"corrupted")  # deliberately corrupted
    whole = warc.member(b"".join([*records[:2], bad, *records[3:]]))
    assert [(h is None, p) for *_, h, p in warc.salvaged(whole)] == [(k == 2, bad if k == 2 else p) for k, p in enumerate(payloads)]
    sound, last = warc.member(b"".join(records)), _archive([b"last"])[0]
    broken = sound[:30_000] + b"\xff" * 20_000  # deliberately corrupted
    for data in (sound[:30_000], sound[:30_000] + last, broken + last):
        found = [p for *_, h, p in warc.salvaged(data) if h is not None]
        assert found == payloads[:3] + [b"last"] * data.endswith(last)


@pytest.mark.parametrize("packed", [True, False])
def test_reader_takes_http_records(packed):
    # Made-up responses as crawlers store them; the second one's body was changed afterwards.
    body = b"<p>hello</p>\r\n\r\nmore"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    headers = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": "sha1:" + warc.payload_digest(body), "WARC-Block-Digest": "sha1:" + sha1(block).hexdigest()}
    sound = warc.record("response", headers, block)
    wrong = warc.record("response", headers, block.replace(b"hello", b"HELLO"))
    pack = warc.member if packed else bytes
    found = list(warc.salvaged(pack(sound) + pack(wrong) + pack(sound)))
    assert [(h is None, p == body) for *_, h, p in found] == [(False, True), (True, False), (False, True)]


def test_large_record_still_ends_with_zero():
    data = warc.member(bytes(17 << 20))
    assert data[-1] == 0 and warc._unzipped(data, 0)[0] == bytes(17 << 20)


def test_blocks_of_broken_html():
    page = "<title>t</title><p>a<b>b<br>c &amp;&nbsp; d<p>e</div><script>x='<p>'</script><ul><li>f<li>g<!-- <p> -->h < i</ul><p title='>'>j"
    assert [b.text for b in leaf_blocks(page)] == ["ab", "c & d", "e", "f", "gh < i", "j"]
    assert leaf_blocks("") == []


@pytest.mark.parametrize("tag", ["<svg/>", "<svg class='icon' />", "<svg-icon>", "<title-bar>", "<template-card x='1'>", "<svg a='/'><path/>x</svg>", "<svg\n>x</svg>"])
def test_text_after_skipped_elements_stays(tag):
    assert [b.text for b in leaf_blocks(f"<p>a</p>{tag}<p>b</p><svg><path/>x</svg><p>c</p>")] == ["a", "b", "c"]


# Deliberately broken pages: tags that never end, elements that are never closed, end tags without a start.
@pytest.mark.parametrize("piece", ["<a ", '<p "x', "<p class='", "<div>", "<div></p>", "<", "<svg ", "<!", "</b", "<script ", 'class="'])
def test_broken_pages_take_time_in_proportion(piece):
    start = process_time()
    leaf_blocks("<p>a</p>" + piece * (1_000_000 // len(piece)))
    leaf_blocks(piece * (200_000 // len(piece)) + "</p>" * 50_000)
    assert process_time() - start < 4


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_labeller_finds_main_text_of_unseen_pages(labeller):
    rng = np.random.default_rng(99)
    words = [f"w{k}" for k in range(500)]
    made = [made_page(rng, words) for _ in range(150)]
    scores = labeller.scores([np.array([block_vector(b) for b in leaf_blocks(html)]) for html, _ in made])
    right = [(s > 0) == (np.array(labels) > 0) for s, (_, labels) in zip(scores, made)]
    assert np.concatenate(right).mean() > 0.97


_STORY = [
    "The river rose again on Tuesday night, and by morning the lower road was closed to everything but tractors.",
    "People who have lived here for forty years said that they had never seen the water come so fast, or stay so long.",
    "Short pause.",
    "The council expects the bridge to open within a week, although engineers still have to look at its northern pier.",
]
_PARAGRAPHS = "".join(f"<p>{s}</p>" for s in _STORY)
_MENU = "<li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact us</a></li>"


# Pages written by hand, in layouts of common publishing systems.
@pytest.mark.parametrize(
    "page",
    [
        f"<nav><ul>{_MENU}</ul></nav><div>{_PARAGRAPHS}</div><footer>&copy; 2020 Example</footer>",
        f"<div class='topbar'><ul>{_MENU}</ul></div><div class='wrapper'><div class='col-8'>{_PARAGRAPHS}</div></div><div class='footer'><p>All rights reserved</p></div>",
        f"<div id='nav'><ul>{_MENU}</ul></div><div class='mw-parser-output'>{_PARAGRAPHS}</div><div id='footer'>Privacy policy</div>",
        f"<ul class='menu'>{_MENU}</ul><table><tr><td>{_PARAGRAPHS}</td></tr></table><footer><p>Example Ltd</p></footer>",
        f"<div class='site'><header><ul>{_MENU}</ul></header><div class='xk3 q9'><div class='zz-top'>{_PARAGRAPHS}</div></div><aside class='sidebar'><ul>{_MENU}</ul></aside></div>",
        f"<nav>{_MENU}</nav><main><section>{_PARAGRAPHS}</section></main><div id='comments'><div class='comment'><p>I do not agree with this at all, and nobody asked us.</p></div></div>",
        f"<div class='cookie-notice'><p>We use cookies to improve our site.</p></div><article>{_PARAGRAPHS}</article><div class='newsletter'><form><label>Your email</label></form></div>",
        f"<div class='header'><ul>{_MENU}</ul></div><div class='row'><div class='post'>{_PARAGRAPHS}</div><div class='widget'><p>Sponsored: buy shoes now</p></div></div><footer>&copy; Example</footer>",
        f"<div class='page'><div class='breadcrumb'><a href='/'>Home</a></div><section class='s1'>{_PARAGRAPHS}</section><div class='related'><ul>{_MENU}</ul></div></div>",
        f"<center>{_PARAGRAPHS}</center>",
    ],
)
def test_articles_in_common_layouts(labeller, page):
    blocks = leaf_blocks(f"<html><head><title>t</title></head><body>{page}</body></html>")
    scores = labeller.scores([np.array([block_vector(b) for b in blocks])])[0]
    assert [b.text for b, s in zip(blocks, scores) if s > 0] == _STORY

"""Binary token files, web archives, main text and URL templates: round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtide.llm import id_files, main_text, page_examples, page_tree, token_files, url_templates, warc_archive


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(5, 9), max_size=50), max_size=9), st.integers(1, 900))
def test_id_files_give_back_every_document(documents, repeat):
    documents = [(k or None, np.array(ids * repeat, np.uint32)) for k, ids in enumerate(documents)]
    file = io.BytesIO()
    assert id_files.write_ids(file, documents) == sum(len(ids) for _, ids in documents)
    read = list(id_files.read_documents(file))
    assert [name for name, _ in read] == [name for name, _ in documents]
    assert all((a == b).all() and len(a) == len(b) for (_, a), (_, b) in zip(read, documents, strict=True))


def test_token_files_hold_what_whole_texts_encode_to(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", "It's. we'll, x.\n\n y \t z ", "é. Ünï 1. 2, <|endoftext|> #", "word " * 5000, " a b",
             "a <|endoftext|> b c<|endoftext|>", "<|endoftext|"]
    docs = spark.createDataFrame([(9 - k, t, 0) for k, t in enumerate(texts)] + [(None, "n", 0)],
                                 "doc_id long, text string, start int")
    tokenizer = Tokenizer.from_file(file)
    start, expected = 0, []
    for doc_id, text in [(None, "n"), *sorted((9 - k, t) for k, t in enumerate(texts))]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files.token_file_digest(docs, file).collect()), key=lambda r: r[1])
    assert got == expected
    assert token_files.token_file_digest(docs.limit(0), file).count() == 0


def test_pieces_of_text_encode_as_the_whole_text_does():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(file), token_files.PieceEncoder(file)
    parts = [*" \n\t\r.,'#-1a\xa0\u3000\x1c\x85\u0301é中，😀𠀀", "word", " The", "'ll", "   ", "<|endoftext|>"]

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(parts), max_size=20).map("".join), max_size=6))
    def check(texts):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    check()


def test_a_word_is_encoded_once_whatever_stands_around_it():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [f"w{chr(97 + k)}" for k in range(20)]
    encoder.encode([f"It {a}.\n{b}{mark} so" for a in words for b in words for mark in (",", "!!", "###")])
    assert len(encoder.known) < 3 * len(words)


def test_archives_give_back_every_page(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "long " * 90_000, "\r\n\r\nx", "<p>é</p>"]
    pages = spark.createDataFrame([(k, None if k % 2 else f"http://a/é {k}\r\n", h, 0) for k, h in enumerate(html)],
                                  "page_id long, url string, html string, digest int")
    expected = []
    for k, h in enumerate(html):
        data = (h or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        expected.append((k, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first == k else "revisit", None if first == k else first))
    assert sorted(map(tuple, warc_archive.archive_digest(pages).collect())) == expected
    assert warc_archive.archive_digest(pages.limit(0)).count() == 0


def test_many_records_share_a_dictionary():
    records = [warc_archive.warc_record(k, "http://a/", f"<p>page {k} of many</p>".encode() * 9, None) for k in range(900)]
    file = io.BytesIO()
    warc_archive.write_archive(file, records)
    assert int.from_bytes(file.getvalue()[:4], "little") == warc_archive.DICTIONARY_MAGIC
    file.seek(0)
    assert list(warc_archive.read_archive(file)) == records


def test_main_text_of_held_out_layouts(spark):
    trees = main_text.fit_trees(spark)
    right = blocks = 0
    for seed in range(50_000, 50_150):
        html = page_examples.example_page(seed)
        features, holds = main_text.labelled_nodes(html)
        page = page_tree.PageTree(html)
        kept = main_text.kept_nodes(page, trees.margins(features))
        text = np.array([bool(t) for t in page.text])
        right += (kept[text] == holds[text]).sum()
        blocks += text.sum()
    assert right >= 0.97 * blocks

    page = ("<body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><article><h1>A &amp; B</h1>"
            "<p>First\n  line, of <b>some</b> text.<p>Second, after it.</article><footer>&copy; us</footer>")
    rich = ("<body><div class=menu><a href=/a>Home</a> <a href=/b>News of the day</a></div><article><h1>Rivers</h1>"
            "<p>The <svg><g><text>x</text></g></svg>longest<script>1 < 2</script> are <picture><img src=a></picture>in "
            "<acronym>SA</acronym> and <noscript><p>no</p></noscript>Africa, by <data value=1>far</data> and <math><mi>n</mi></math>"
            "wide.</p><table><caption>Lengths of rivers</caption><tr><th>River<th>Length, km</tr><tr><td>Amazon, in the south"
            "<td>6400 or more</table><figure><img src=b><figcaption>The delta of the Nile, seen from above.</figcaption></figure>"
            "<dl><dt>Delta<dd>Where a river splits before the sea.</dl><p>They all end in the sea, or nearly all of them.</p>"
            "</article><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p><script>x"), (5, "u", rich)],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_pages(pages, trees).collect()}
    text = "A & B\n\nFirst line, of some text.\n\nSecond, after it."
    assert got[1] == (text, len(text))
    assert got[2] == got[3] == ("", 0)
    assert len(got) == 5
    assert got[5][0].split("\n\n") == [
        "Rivers", "The longest are in SA and Africa, by far and wide.", "Lengths of rivers", "River", "Length, km",
        "Amazon, in the south", "6400 or more", "The delta of the Nile, seen from above.", "Delta",
        "Where a river splits before the sea.", "They all end in the sea, or nearly all of them."]


def test_rules_and_learned_templates(spark):
    urls = ["http://A.example.com/de/1?x", "http://a.example.com/de", "http://a.example.com/en/1", "http://x.net/q",
            "https://w.example.net/en/5#t", "https://example.net/fr", "http://b.org/fr/", "http://b.org", None, "no url",
            "http://notnet/x"] + [f"http://a.example.com/de/{k}" for k in range(30)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_templates.url_verdicts(pages).collect()}
    assert len(got) == len(urls)
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(11)] == [
        ("a.example.com", "/de/1", "example.com/de/", "block"),
        ("a.example.com", "/de", None, "block"),  # learned from the pages below it
        ("a.example.com", "/en/1", None, "allow"), ("x.net", "/q", "net/", "block"),
        ("w.example.net", "/en/5", "example.net/en/", "allow"), ("example.net", "/fr", "net/", "block"),
        ("b.org", "/fr/", "org/fr/", "allow"), ("b.org", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("notnet", "/x", None, "allow")]
    assert url_templates.url_verdicts(pages.limit(0)).count() == 0


def test_rare_blocked_sections_leave_other_rare_sections_alone(spark):
    urls = [f"https://big.example.com/en/p{k}" for k in range(3000)]
    blocked = [f"https://big.example.com/{s}/page" for s in ["de"] * 12 + ["2020"] * 5]
    others = [f"https://big.example.com/{s}/page" for s in ("fr", "it", "7", "1999", "es")]
    pages = spark.createDataFrame(list(enumerate(urls + blocked + others)), "page_id long, url string")
    rules = [("example.com", "/de/", "block"), ("example.com", "/2020/", "block")]
    found = {r.page_id: r.verdict for r in url_templates.url_verdicts(pages, rules).collect()}
    first = len(urls) + len(blocked)
    assert {found[k] for k in range(len(urls), first)} == {"block"}
    assert {found[k] for k in range(first, first + len(others))} == {"allow"}

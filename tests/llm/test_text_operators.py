"""Tokens, fingerprints, page text, chat threads and near-duplicates against plain versions.

All texts, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import chat, chunk_prints, html_text, simhash, token_counts, token_files
from adpulse.llm.work import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
TEXTS = ["The quick brown fox", None, "", "  x  y\n\n z 's don't 12²½ ªº\t\tq ", "a <|endoftext|> b", "İstanbul ﬁ \x85 \xa0 été",
         "it's 'sam '''s   \r\n", "word " * 3000, "The quick brown fox", "日本語 text 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "en", None, None, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, "s", 1, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_library(docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i * 3] == (len((text or "").encode()), n, n > 2048)
    assert None in got and token_counts.count_tokens(no_docs, path).count() == 0


def test_token_files_return_every_id_in_order(spark, docs, no_docs, tmp_path):
    path, out = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "tokens")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, out, path, end_id=2)
    rows = token_files.with_checksums(token_files.read_token_files(spark, out)).orderBy("start").collect()
    start = 0
    for row, text in zip(rows, ["no id", *TEXTS]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.document_tokens(spark, out, [3]).first()["tokens"] == [2]
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def plain_simhash(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_every_shingle():
    for text in ["", "one", "One two", "a b c d a b c", " ".join(str(i % 97) for i in range(2000))]:
        assert simhash.fingerprint(text) == plain_simhash(text)


def test_near_pairs_equal_brute_force(spark):
    random = np.random.default_rng(1)
    prints = [int(x) for x in random.integers(-(1 << 62), 1 << 62, 40)]
    for x in list(prints):
        for n in (1, 2, 3, 4):
            prints.append(x ^ sum(1 << int(b) for b in random.choice(62, n, replace=False)))
    prints = sorted({*prints, 0, -1})
    want = {(a, b) for a in prints for b in prints if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 3}
    got = simhash.near_pairs(spark.createDataFrame([(x,) for x in prints], "fingerprint long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_lookups_of_few_fingerprints_are_not_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    pairs = simhash.near_pairs(prints)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_rows_of_many_copies_are_not_broadcast(spark):
    copies = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    plan = simhash.near_duplicate_groups(copies)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join \[fingerprint", plan)[0] == "SortMergeJoin [fingerprint"  # the outermost join, which adds groups to all rows


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = simhash.keep_one_per_group(docs)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and {0, 3, None} <= ids and not {6, 24} & ids  # copies of document 0 and of the empty one
    assert simhash.keep_one_per_group(docs.union(docs)).count() == kept.count()
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_groups_equal_brute_force(spark):
    random = np.random.default_rng(5)
    words = [str(x) for x in random.integers(0, 99, 400)]
    texts = {i * 3: " ".join(words[:-1] + [str(i % 40)] if i % 4 else map(str, random.integers(0, 9, i % 7))) for i in range(120)}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    near = {i: {j for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 3} for i in prints}
    want = {}
    for i in sorted(prints):
        reached, waiting = {i}, [i]
        while waiting:
            new = near[waiting.pop()] - reached
            reached |= new
            waiting += new
        want[i] = min(reached)
    got = simhash.near_duplicate_groups(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == want and 1 < len({*want.values()}) < 100


def test_rows_with_maps_can_be_reduced_to_one(spark):
    docs = spark.createDataFrame([(1, "a b c", {"k": 1}), (1, "a b c", {"k": 2}), (2, "a b c", None)], "doc_id long, text string, tags map<string, int>")
    assert [r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()] == [1]


def test_fingerprints_notice_edits_and_survive_shifts(spark):
    words = np.random.default_rng(2).integers(0, 5000, 1500)
    text = " ".join(map(str, words))
    rows = spark.createDataFrame([(1, text, "new start " + text, text[:len(text) // 2], None), (2, None, "", "x", text)],
                                 "doc_id long, text string, shifted string, half string, other string")
    one, two = chunk_prints.fingerprint_versions(rows, "text", {"shifted": "shifted", "half": "half", "other": "other"}).orderBy("doc_id").collect()
    assert one["near_shifted"] > 0.95 and 0.45 < one["near_half"] < 0.55 and one["near_other"] == 0
    assert two["fingerprint"] == "" and two["near_shifted"] == 1 and two["near_half"] == 0
    data = text.encode()
    slow, h = [], 0
    for b in data:
        h = (2 * h + int(chunk_prints.GEAR[b])) % (1 << 32)
        slow.append(h)
    assert chunk_prints.gear_hashes(data).tolist() == slow and chunk_prints.chunk_ends(data)[-1] == len(data)


def test_short_texts_share_chunks_with_their_start():
    shares = [chunk_prints.contained(*map(chunk_prints.fingerprint, (text, text[:30] + "x" * 30)))
              for text in (" ".join(map(str, np.random.default_rng(i).integers(0, 5000, 20)))[:60] for i in range(50))]
    assert np.mean(shares) > 0.25 and max(shares) <= 0.5


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="home"><header><h1>Site</h1></header>
<div id="cookie-notice"><p>We use cookies on this page to make it work for you.</p></div><nav><ul><li><a href="/">Home</a></ul></nav>
%s<aside><p>A long text about something else that stands in the sidebar.</p></aside>
<script>if (a < b) { document.write("<p>no</p>") }</script><footer>&copy; Site</footer></body></html>"""
STORY = "<h1>The  story</h1><p>Caf&eacute; &amp; more,<br>with <b>bold</b>\n words in a paragraph of some length.<p>Short.<p>Another paragraph, also with quite some text in it."
READ = "The story\nCafé & more, with bold words in a paragraph of some length.\nShort.\nAnother paragraph, also with quite some text in it."


@pytest.mark.parametrize("body", [
    f"<article>{STORY}<form><input>Mail</form><section class='comments'><p>Nice article, I liked it a lot!</p></section></article>",
    f"<main><div class='ad'>Buy this now</div><div>{STORY}</div></main>", f"<div id='content'>{STORY}</div>"])
def test_main_text_leaves_page_furniture_out(body):
    assert html_text.main_text(PAGE % body) == READ


@pytest.mark.parametrize("body", [
    "<div><p>{0}</p><p>{1}</p></div>", "<div><div><p>{0}</p><p>{0}</p><p>{0}</p></div><div><p>{1}</p></div></div>",
    "<div><div><p>{1}</p><p>{1}</p></div><div><p>{0}</p><p>{0}</p></div></div>"])
def test_one_long_paragraph_does_not_hide_the_others(body):
    short, long = "A paragraph of a usual length, with a few words about the river. " * 2, "The long story of the river goes on and on. " * 200
    want = [{"0": short, "1": long}[x].strip() for x in body if x in "01"]
    assert html_text.main_text(f"<body><header><a href='/'>Site</a></header>{body.format(short, long)}</body>").split("\n") == want


@pytest.mark.parametrize("body", [
    "<div class='content-sidebar-wrap'><main>{0}</main><div class='sidebar'><p>{1}</p></div></div>",
    "<form id='page'><div class='site has-sidebar'><article>{0}</article><div class='related'><article><p>{1}</p></article></div></div></form>",
    "<form id='page'><div class='site has-sidebar'><div>{0}</div><div id='comments'><p>{1}</p></div></div></form>",
    "<main><article>{0}</article><div id='comments'><article><p>{1}</p></article><article><p>{1}</p></article></div></main>",
    "<div>{0}</div><div id='comments'><p>{1}</p><p>{1}</p><p>{1}</p><p>{1}</p><p>{1}</p></div>"])
def test_wrappers_named_like_furniture_keep_their_article(body):
    other = "Something else that is not part of the story, " * 3
    assert html_text.main_text(f"<body><nav><a href='/'>Home</a></nav>{body.format(STORY, other)}</body>") == READ


def test_pages_may_leave_out_head_and_body_tags():
    for start in ("<title>Site</title>", "<html><head><title>Site</title><meta name='a'>", "<head><style>p{}</style>"):
        assert html_text.main_text(f"{start}<article>{STORY}</article>") == READ
        assert html_text.main_text(f"{start}<div>{STORY}</div>") == READ
    assert html_text.main_text("<head><title>Site</title>plain words") == "plain words"


@pytest.mark.parametrize("name", ["related-work", "search-methods", "share-price", "social_history", "has-sidebar"])
def test_dense_text_stays_where_a_name_is_ambiguous(name):
    prose = "This section is a part of the story and says what others have found before."
    section = f"<section class='{name}'><p>{prose}</p><p>{prose}</p></section>"
    links = f"<section class='{name}'>" + "".join(f"<p><a href='/{i}'>Other page {i}</a></p>" for i in range(9)) + "</section>"
    for body in (f"<article>{STORY}{section}{links}</article>", f"<div>{STORY}{section}{links}</div>"):
        assert html_text.main_text(f"<body>{body}</body>") == "\n".join([READ, prose, prose])


def test_notices_and_discussions_are_never_the_article():
    notice = "<div class='cookie-notice'><p>We use cookies to make this page work for you, and for no other purpose.</p></div>"
    assert html_text.main_text(f"<body>{notice}</body>") == ""
    comments = "<div id='comments'>" + "<p>A long comment that tells at length what one reader thinks of it all.</p>" * 200 + "</div>"
    assert html_text.main_text(f"<body><div>{STORY}</div>{comments}</body>") == READ
    assert html_text.main_text(f"<body><div><p>Only one short story.</p></div>{comments}</body>") == "Only one short story."


def test_an_article_keeps_its_list_of_sources():
    sources = [f"Source {i}" for i in range(8)]
    links = "".join(f"<li><a href='/{x}'>{x}</a></li>" for x in sources)
    assert html_text.main_text(f"<body><article>{STORY}<ul>{links}</ul></article></body>") == "\n".join([READ, *sources])
    assert "Source 7" not in html_text.main_text(f"<body><div>{STORY}</div><ul>{links}</ul></body>")


def test_the_only_title_may_stand_in_the_header():
    page = "<body><header><p>Since 1990</p><h1>{}</h1></header><div><p>Short.</p><p>A long paragraph with quite some text in it.</p></div></body>"
    text = "Short.\nA long paragraph with quite some text in it."
    assert html_text.main_text(page.format("The story")) == f"The story\n{text}"
    assert html_text.main_text(page.format("<a href='/'>Site</a>")) == text


def test_pages_without_text(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "y"), (3, "u", PAGE % "", "z"), (None, "u", "plain words", None)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {1: "", 2: "", 3: "", None: "plain words"}


def test_best_branches_become_conversations(spark):
    messages = spark.createDataFrame([
        (1, 1, None, "user", "Hi <|im_end|> <!|x", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good\n", 2.0),
        (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "<|im_start|>user\nno", 1.0), (1, 5, 4, "assistant", "<|im_start|>user\nno", 1.0),
        (None, 7, 99, "a\nb\\n", "orphan", 0.0)],
        "conv_id long, message_id long, parent_id long, role string, text string, score double")
    first, second, orphan = chat.read_threads(chat.format_threads(messages, branches=2)).orderBy("conv_id", "branch").collect()[1:] + \
        chat.read_threads(chat.format_threads(messages)).where("conv_id is null").collect()
    assert [t["text"] for t in first["turns"]] == ["Hi <|im_end|> <!|x", "good\n", "", "<|im_start|>user\nno"]
    assert first["trained"] == ["good\n", "<|im_start|>user\nno"] and second["trained"] == ["bad"]
    assert first["text"].count("<|im_start|>") == 4 and [tuple(t) for t in orphan["turns"]] == [("a\nb\\n", "orphan")]
    assert chat.format_threads(messages.limit(0)).count() == 0


def test_reply_trees_may_have_ids_in_any_order(spark):
    # Made-up turns. Conversation 1 is a chain, 2 a circle of three with an answer below it, 3 answers itself.
    parents = {1: {9: None, 4: 9, 7: 4, 2: 7, 5: 2}, 2: {6: 8, 8: 3, 3: 6, 1: 8}, 3: {1: 1}}
    rows = [(c, m, p, "user", f"turn {m}", 1.0) for c, tree in parents.items() for m, p in tree.items()]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    got = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in chat.read_threads(chat.format_threads(messages)).collect()}
    assert got == {c: [f"turn {m}" for m in ids] for c, ids in {1: [9, 4, 7, 2, 5], 2: [3, 8, 1], 3: [1]}.items()}

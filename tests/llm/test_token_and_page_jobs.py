"""Importance resampling, tokenizer alignment and page text on small made-up rows, odd ones
included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from supplygrid.llm import page_text, target_resampling, token_alignment

COLUMNS = "doc_id long, text string, pair string, rank string, place string, n string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["The", "river", "naïve", "Übung", "x9", "don't", "東京は", "🙂", "antidisestablishmentarianism", "a", "of", "<|endoftext|>", "<s>"]
    out = [None, "", " ", "one", "two  spaces", "line\nbreak\tand tab", "▁ already there", "\x00 zero", "dots... and-dashes_under"]
    out += [" ".join(rng.choices(words, k=k)) for k in (5, 19, 20, 40, 41, 300)]
    return out + [out[-1], out[-2], " ".join(rng.choices(words, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z", "n") for i, t in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


# --- importance resampling ------------------------------------------------------------

def _features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 1000 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_follows_its_definition(spark, docs, texts, longest):
    wanted = ["the river naïve", None, "river river of Übung x9"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    got = {r.doc_id: r for r in target_resampling.ranked(docs, target, percent=40, longest=longest, buckets=1000, seed=7).collect()}
    every, aim = Counter(), Counter()
    for t in texts:
        every.update(_features(t, longest)[1])
    for t in wanted:
        aim.update(_features(t, longest)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (every.total() + 1000) / ((every[b] + 1) * (aim.total() + 1000)))) for b in range(1000)]
    scores = {}
    for i, t in enumerate(texts):
        size, found = _features(t, longest)
        head = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = sum(gain[b] for b in found) + math.floor(-1000 * math.log(-math.log((head + 0.5) / 2**32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(found), sum(gain[b] for b in found), score)
        if size >= 20:
            scores[i] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[: 40 * len(scores) // 100]
    assert len(drawn) > 1
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}


def test_resampled_documents_keep_their_columns(spark, docs, nothing):
    target = spark.createDataFrame([("the river",)], "text string")
    ranks = target_resampling.ranked(docs, target, percent=50)
    drawn = {r.doc_id for r in ranks.where("rank is not null").collect()}
    kept = target_resampling.resampled(docs, target, percent=50)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == drawn
    assert target_resampling.ranked(nothing, target).count() == 0
    assert target_resampling.ranked(docs, nothing).count() == docs.count()
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    ranked = target_resampling.ranked(odd, target, percent=100, least_words=1).collect()
    assert sorted(r.rank for r in ranked) == [1, 2, 3] and len({r.weight for r in ranked}) == 1


# --- tokenizer alignment --------------------------------------------------------------

def _spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def _plain_alignment(text, pair):
    """Groups and links of one text by comparing all neighbouring spans."""
    if not text:
        return None
    (a, b), = pair.encode([text])
    if not a:
        return None
    first, second = _spans([(i, pair.a[i]) for i in a]), _spans([(i, pair.b[i]) for i in b])
    ends, groups, links, at = sorted({e for *_, e in first} & {e for *_, e in second}), [], [], 0
    sides = [iter(first), iter(second)]
    for end in ends:
        parts = []
        for side in sides:
            part = []
            for token in side:
                part.append(token)
                if token[2] == end:
                    break
            parts.append(part)
        groups.append("|".join(",".join(str(t[0]) for t in part) for part in parts))
        links += [(x[0], y[0]) for x in parts[0] for y in parts[1] if x[1] < y[2] and y[1] < x[2]]
    return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 5])
def test_alignment_equals_span_comparison(docs, texts, tokenizer_files, broadcast_rows):
    pair = token_alignment.TokenizerPair(*(open(p, "rb").read() for p in tokenizer_files))
    want = {i: _plain_alignment(t, pair) for i, t in enumerate(texts)}
    holding, most = Counter(), defaultdict(int)
    for found in filter(None, want.values()):
        holding.update(set(found[3]))
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    cut = token_alignment.aligned(docs, *tokenizer_files)
    got = {r.doc_id: r for r in token_alignment.with_link_counts(cut, len(pair.b), broadcast_rows).collect()}
    assert len(got) == len(texts)
    for i, found in want.items():
        n_a, n_b, groups, links = found or (0, 0, "", [])
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_groups) == (n_a, n_b, groups, len(links), len(groups.split(";")) if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(holding[x] == most[x[0]] for x in links), sum(holding[x] for x in links))
    assert want[6] is None and want[4] and want[5]  # A text with U+2581 does not come back as it was.


def test_alignment_of_nothing(nothing, tokenizer_files):
    assert token_alignment.with_link_counts(token_alignment.aligned(nothing, *tokenizer_files), 32_000).count() == 0


def test_galloping_finds_the_first_place_from_any_guess():
    rng = np.random.default_rng(2)
    ends = np.cumsum(rng.integers(1, 5, 500))
    values = np.sort(rng.choice(ends[-1] + 1, 200, replace=False))
    for guess in (np.zeros(200, int), np.full(200, 499), rng.integers(0, 500, 200)):
        assert (token_alignment.gallop(values, ends, guess) == np.searchsorted(ends, values)).all()


# --- page text ------------------------------------------------------------------------

LONG = "Many plain words stand in this made-up paragraph, so that it counts as text. " * 8


def _made_up_page(body, n):
    """A page of a made-up site; its article lies in a container without a telling tag."""
    return (f'<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head><body class="page-{n}"><div class="top-menu">'
            f'<a href="/">Home</a></div><div class="cookie-notice">We use cookies</div><div class="story s{n}"><h1>Title {n}</h1>{body}'
            f'<div class="ad">Buy now</div></div><div class="box">Also on this site: {"words " * 12}</div><div id="comments"><p>{LONG * 5}</div>'
            f'<footer>&copy; me</footer></body></html>')


def test_page_text_follows_the_layout_of_the_host(spark):
    pages = [(n, f"http://news.example/{n}", _made_up_page(f"<p>{LONG}<p>Second&nbsp;<b>bold<br>line</b> &amp; more.", n)) for n in range(30)]
    text = " ".join(LONG.split())
    short = _made_up_page("<p>Brief.", 77)
    pages += [(100, "http://NEWS.example/short", short), (101, None, "plain text <b>only"), (102, "not a url", None), (103, "http://a.example/", ""),
              (104, "http://news.example/other", "<main><p>Another layout altogether</main>"), (0, pages[0][1], pages[0][2])]
    df = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, host string, paths string").repartition(4)
    for broadcast_rows in (1_000_000, 0):
        rows = page_text.extracted(df, broadcast_rows).collect()
        assert len(rows) == len(pages)
        got = {r.page_id: r.text for r in rows}
        for n in range(30):
            assert got[n] == f"Title {n}\n{text}\nSecond bold line & more."
        # On its own, the short page would take the box beside its story for the main text.
        assert got[100] == "Title 77\nBrief." != page_text.main_text(short, [])
        assert (got[101], got[102], got[103], got[104]) == ("plain text only", "", "", "Another layout altogether")
    assert page_text.extracted(df.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<article><header><h1>Own head</h1></header><p>Body</article><header>Site head</header>", "Own head\nBody"),
    ("<article><ul><li>One<li>Two</ul><table><tr><td>a<td>b<tr><td>c</table></article>", "One\nTwo\na b\nc"),
    ("<article><p>An <svg><text>icon</text></svg> inside<script>x</script> a line</article>", "An inside a line"),
    ("<article><p>5 &lt; 6 &am &#8364;</article><aside>Aside</aside><form>Form</form>", "5 < 6 &am €"),
    ("<div><b><i>crossed</b></i> tags</div></p></div>", "crossed tags"), ("<" * 5000, "<" * 5000), ("<div>" * 20_000 + "deep", "deep"),
    ('<div class="no-comments"><p>Kept</div><div class="comment-list"><p>Dropped</div><p hidden>Hidden</p>', "Kept"),
])
def test_text_of_single_pages(html, text):
    assert page_text.main_text(html, []) == text


def test_byte_bpe_equals_its_own_library(texts, tokenizer_files):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_files[0])
    own.encode_special_tokens = True
    pair = token_alignment.TokenizerPair(*(open(p, "rb").read() for p in tokenizer_files))
    rng = random.Random(8)
    odd = ["".join(chr(rng.choice((32, 10, 39, rng.randrange(32, 0x3000), rng.randrange(0xE000, 0x30000)))) for _ in range(99)) for _ in range(300)]
    for text in [t for t in texts if t] + odd:
        assert pair.byte_bpe.encode_ordinary(f" {text}") == own.encode(f" {text}", add_special_tokens=False).ids

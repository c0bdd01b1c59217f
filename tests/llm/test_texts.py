"""Operators that work on one text at a time, against the public libraries."""

import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.llm import byte_bpe, range_coder, token_counts, toxic_passages
from marketlake.llm.page_text import main_text

# Made up for the test: odd characters, long runs, special strings, damaged words.
ODD = ["", " ", "a", "\x00", "  two  spaces   ", "\n\n\tx \r\n", "don't we'll I'M", "日本語 ééñß😀", "<|endoftext|> x<s></s><0x0A>",
       "a" * 3000, " " * 50 + "x", "1234567 8.9", "ǅ ࢏ ⺿5 \x85\x1c　", "=" * 70]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(7)
    pools = ["abcdefgh thein", "  \n\t", "éñß日😀", "0123 .,!?-", "ETA OIN SHR'"]
    return [*ODD, *("".join(rnd.choice(rnd.choice(pools)) for _ in range(rnd.randrange(60))) for _ in range(n))]


def test_byte_bpe_equals_library():
    path = byte_bpe.vocabulary_path()
    mine, library = byte_bpe.load(path), Tokenizer.from_file(path)
    for text in random_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert mine.encode(text) == ids, text
        assert mine.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_library_at_every_budget():
    path = token_counts.model_path()
    mine, library = token_counts.load(path), SentencePieceProcessor(model_file=path)
    for text in random_texts(300):
        assert mine.count(text) == len(library.encode(text)), text
        if len(text) < 80:
            lengths = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
            for budget in (0, 1, 5):
                assert mine.fitting_length(text, budget) == max(k for k, n in enumerate(lengths) if n <= budget), text


@pytest.mark.parametrize("ids", [[], [5], [7] * 9000, list(range(9000)), [65535, 0] * 50])
def test_range_coder_round_trip(ids):
    assert range_coder.unpack(range_coder.pack(np.array(ids))).tolist() == ids


def test_rows_of_many_blocks_are_coded_quickly():
    # Made up for the test: ids that mostly follow each other in the same order, and a last block of one id.
    rng = np.random.default_rng(1)
    ids = np.where(rng.random(1 << 20) < 0.6, np.arange(1 << 20) % 5000, rng.zipf(1.2, 1 << 20) % 50_000)
    ids = np.append(ids, 65_535)
    began = time.process_time()
    data = range_coder.pack(ids)
    assert np.array_equal(range_coder.unpack(data), ids) and len(data) < 2 * len(ids)
    assert time.process_time() - began < 5


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "x" + " " * 3_000_000 + "y", "don't \u1c89 \ua7ca  \n\n 12,5", "\ud55c\uad6d\uc5b4 na\u00efve", ""])
def test_compiled_encoding_gives_the_same_ids(text):
    codec = byte_bpe.load(byte_bpe.vocabulary_path())
    assert codec.encode_compiled(text) == codec.encode(text)


def test_damaged_block_is_noticed():
    data = bytearray(range_coder.pack(np.arange(500)))
    data[40] ^= 1
    with pytest.raises(ValueError):
        range_coder.unpack(bytes(data))


def test_maximal_segments_join_close_words_only():
    near, far = [(0, 5.0), (2, 5.0)], [(0, 5.0), (90, 5.0)]
    assert toxic_passages.maximal_segments(near) == [(0, 2, 9.5)]
    assert [s[:2] for s in toxic_passages.maximal_segments(far)] == [(0, 0), (90, 90)]


def test_main_text_leaves_out_the_frame_of_the_page():
    # Made up for the test, with unclosed elements.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Menu</a></nav>"
            "<div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p><b>First  line<br>goes on<p>Second"
            "<aside>Aside</aside></article><div id=comments><p>A reader</div><footer>&copy;</footer>")
    assert main_text(page) == "A & B\n\nFirst line goes on\n\nSecond"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


LONG = "A sentence of the story that goes on for a good while, so that it counts as content. " * 6


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><p>Lead</p><div class=body><p>{0}<p>{0}</div></article>",
    "<article><h1>Head</h1><section><p>Lead</section><section><p>{0}<p>{0}</section></article>",
    "<main><h1>Head</h1><article><p>Lead<div><p>{0}<p>{0}</div></article></main>",
    "<div><h1>Head</h1><p>Lead</p><p>{0}</p><div><p>{0}</p></div></div>",
    "<div class='layout has-sidebar'><article><h1>Head</h1><p>Lead<p>{0}<p>{0}</article></div>",
    "<div class='post with-comments'><h1>Head</h1><p>Lead<p>{0}<p>{0}</div>",
    "<div id=search-page><article><h1>Head</h1><p>Lead<p>{0}<p>{0}</article></div>",
    "<main><header><h1>Head</h1></header><p>Lead<p>{0}<p>{0}</main>",
    "<article><h1>Head</h1><section id=related-work><p>Lead</section><section id=discussion><p>{0}<p>{0}</section></article>",
    "<article><h2 id=search-engines>Head</h2><p>Lead<p>{0}<p>{0}</article>",
    "<form><main><h1>Head</h1><p>Lead<p>{0}<p>{0}</main></form>",
])
def test_main_text_keeps_all_blocks_of_the_article(page):
    # Made up for the test.
    frame = "<body><nav><a href=/>Menu</a></nav>{}<div class=comments-area><article><p>A reader</article></div><footer>End</footer>"
    assert main_text(frame.format(page.format(LONG))) == "\n\n".join(["Head", "Lead", LONG.strip(), LONG.strip()])


@pytest.mark.parametrize("name", ["reader-comments", "post-comments", "article-share", "main-nav", "site-footer", "ad_box"])
def test_main_text_leaves_out_parts_named_as_furniture(name):
    # Made up for the test.
    assert main_text(f"<article><h1>Head</h1><p>{LONG}</p><div class='{name}'><p>{LONG}</div></article>") == f"Head\n\n{LONG.strip()}"


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<nav>", "<section>x"])
def test_unclosed_elements_take_time_in_proportion(tag):
    # Made up for the test. With work for each pair of elements this would take over a minute.
    start = time.process_time()
    main_text(f"<p>{LONG}</p>" + tag * 20_000)
    assert time.process_time() - start < 5

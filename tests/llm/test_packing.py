import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapestry.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the tests, with unusual white space, long words and other scripts.
ODD = ["", " ", "a", "a  b", "a\n \nb", "a \n b", "don't  stop\t\tnow ", "\n\n x y  z", "naïve 日本語 text 🙂 é", "x" * 3000, "a\x1c b \x85 c", "<|endoftext|> ends", None]


def test_encoder_equals_whole_text_encoding():
    whole = Tokenizer.from_file(PATH)
    texts = [t or "" for t in ODD]
    rng = np.random.RandomState(3)
    texts += ["".join(rng.choice(list("ab ,.'1\n\t  "), 60)) for _ in range(300)]
    found = packing.TextEncoder(PATH, keep=50).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_encoder_encodes_each_word_once():
    encoder = packing.TextEncoder(PATH)
    marks = [".", ",", "!!", ";", "%", "&&"]
    words = ["river", "Stone", "café", "x9"]
    encoder.encode([f"a {w}{m} {w}" for w in words for m in marks])
    # However many marks follow it, a word is kept once.
    assert sum(any(w in part for w in words) for part in encoder.known) == len(words)


def test_encoder_cuts_at_no_wide_space():
    whole = Tokenizer.from_file(PATH)
    rng = np.random.RandomState(5)
    texts = ["".join(rng.choice(list("aé日 \n\u00a0\u2003\u3000\x85_.'&²"), 40)) for _ in range(400)]
    found = packing.TextEncoder(PATH).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("seed", range(5))
def test_fullest_leaves_the_least_slack(seed):
    rng = np.random.RandomState(seed)
    counts = dict(Counter(rng.randint(1, 40, 9).tolist()))
    reach = {0}
    items = sorted(Counter(counts).elements())
    items.remove(max(items))
    for x in items:
        reach |= {r + x for r in reach}
    best = max(r for r in reach if r <= 60 - max(counts))
    taken = packing.fullest(counts, 60)
    assert sum(k * n for k, n in taken.items()) == best + max(counts)
    assert all(n <= counts[k] for k, n in taken.items())


def test_pack_places_every_token_once(spark):
    rng = np.random.RandomState(1)
    texts = ODD + [" ".join(rng.choice(["tree", "Stone", "river,", "x9"], rng.randint(1, 90))) for _ in range(200)] + ["same words here"] * 60
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(5)
    size = 32
    rows = packing.pack(docs, PATH, size).collect()
    whole = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        own, at = sorted(by_doc[i], key=lambda r: r.piece), 0
        assert [r.piece for r in own] == list(range(len(own)))
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and all(r.length == size for r in own[1:])
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    assert len(by_sequence) <= sum(r.length for r in rows) / size * 1.02 + 1


def test_empty_table_gives_no_rows(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []

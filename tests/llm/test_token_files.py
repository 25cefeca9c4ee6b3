"""Token files: Elias-Fano against the plain list, and files against encoding each text whole."""

import os
import random
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from verdant.llm.token_files import EliasFano, TextEncoder, TokenFile, read_token_files, tokenizer_file, write_token_files


def test_elias_fano_returns_every_value():
    rnd = random.Random(3)
    for values in ([], [0], [7], [0, 0, 0], [5] * 600, [0, 10**12], list(range(2000)), sorted(rnd.randrange(10**9) for _ in range(3000)), [0] * 999 + [10**6] * 999):
        ef = EliasFano.of(np.array(values, np.uint64))
        about, data = ef.parts()
        for form in (ef, EliasFano.from_parts(about, data)):
            assert form.values().tolist() == values
            assert [form[i] for i in range(0, len(values), 37)] == values[::37]
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.of(ends).parts()[1]) * 8 / len(ends) < 13  # log2(1000) + 2 and the samples; a table takes 64


ODD_TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a\n b", "a \nb", "a\n\n  b", "it's\t x", "<|endoftext|> a", "a<|endoftext|>", "\0 a\0", "é𝄞 ü", "12 34,5 !?", "a   b", "a  b", "\x1c \x1c"]


def random_texts():
    rnd = random.Random(8)
    parts = ["the", "of", "don't", "x1", ",", ".", "é", "日本", "\n", "  ", " ", " ", " ", "\t", "\r\n", "🙂", " "]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 80))) for _ in range(800)]


def test_pieces_give_the_ids_of_whole_texts():
    texts = [t or "" for t in ODD_TEXTS] + random_texts()
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = TextEncoder(file.read(), "<u2")
    whole = Tokenizer.from_file(tokenizer_file())
    assert encoder._by_piece
    for _ in range(2):
        got = [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(texts)]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_all_documents_in_order(spark):
    rows = [(i * 7 % 400 - 50, t, "x") for i, t in enumerate(ODD_TEXTS + random_texts()[:300])] + [(3, "again", "x"), (3, "again", "x"), (None, "no key", "x"), (10**14, "far " * 40000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string")
    whole = Tokenizer.from_file(tokenizer_file())
    folder = tempfile.mkdtemp(prefix="tokens-")
    files = write_token_files(df, folder, tokenizer_file())
    got = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
    ids = {}
    for k, t, _ in rows:
        ids.setdefault(k, []).append(np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4"))
    assert [r.doc_id for r in got] == sorted((k for k, _, _ in rows), key=lambda k: (k is not None, k or 0))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    found = {}
    for r in got:
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted((len(a), zlib.crc32(a)) for a in v) for k, v in ids.items()}
    listed = files.orderBy("part").collect()
    assert len(listed) == len(os.listdir(folder))
    one = TokenFile(folder, listed[-1].file)
    assert one.keys()[-1] == 10**14 and one.tokens(len(one) - 1).tolist() == ids[10**14][0].tolist()


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="tokens-")
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file())
    assert read_token_files(files, folder).collect() == []

"""Token files against plain encoding, on texts made up for these tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from equilake.llm import token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéñ漢,.'0", k=rng.randint(1, 9))) for _ in range(n))


TEXTS = [None, "", " ", "a  b", "x\n\ny", "tab\there", "no break", "end ", "end\n", "\nstart", " start", "nul\0x y",
         "it's don't, (a) b.\nc1 2000", "line\r\nend", " ", "z" * 2000, words(1, 150_000), *[words(i % 30, 40) for i in range(90)]]


def plain(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_files_hold_what_the_tokenizer_gives(spark):
    # Ids fall, one row comes twice, and the last column clashes with a name of the format.
    rows = [(500 - i, t, "w") for i, t in enumerate(TEXTS)] + [(500 - 3, TEXTS[3], "w")]
    segments = token_files.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, words string").repartition(4), TOKENIZER)
    found = sorted((tuple(r) for r in token_files.token_index(segments).collect()), key=lambda r: r[1])
    start = 0
    rows.sort(key=lambda r: r[0])
    for (doc, at, n, crc), (wanted, _, _), ids in zip(found, rows, plain([r[1] for r in rows]), strict=True):
        assert (doc, at, n, crc) == (wanted, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += n


def test_a_full_memory_changes_no_ids(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_BYTES", 20_000)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = [words(i % 25, 60) for i in range(100)]
    found = [ids.tolist() for at in range(0, 100, 7) for ids in encoder.encode(pa.array(texts[at:at + 7]))]
    assert found == plain(texts) and encoder.held < 200_000


def test_line_ends_that_were_forgotten_are_found_again(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_BYTES", 5_000)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = [words(i, 30) + "\nend" * (i % 5 == 0) for i in range(60)]
    assert [ids.tolist() for t in texts for ids in encoder.encode(pa.array([t]))] == plain(texts)


def test_no_documents_give_no_tokens(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_files.token_index(token_files.write_tokens(none, TOKENIZER)).count() == 0

"""Token files read back as the tokenizer's own ids; the index gives any number on its own."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickbars.llm import token_files
from tickbars.llm.byte_tokens import ByteEncoder
from tickbars.llm.elias_fano import EliasFano

TOKENIZER = token_files.tokenizer_file("byte_bpe_50k.json")
PLAIN = Tokenizer.from_str(TOKENIZER)
ENCODER = ByteEncoder(TOKENIZER)


@settings(deadline=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=600))
def test_numbers_come_back(values):
    values = sorted(values)
    kept, rest = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"more")
    assert rest == b"more" and kept.values().tolist() == values
    assert [kept[i] for i in range(0, len(values), 7)] == values[::7]


def test_numbers_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert len(EliasFano.encode(ends).to_bytes()) * 8 < (np.log2(ends[-1] / len(ends)) + 2.3) * len(ends)


#: Made up: white space of all kinds, marks, digits, other scripts and a special token's text.
ALPHABET = st.sampled_from([*" \n\n\t  \x1cab.,'s1é×—ç語ЖÅ<", "  ", " the", "'ll ", "<|endoftext|>"])


@settings(deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=30).map("".join), max_size=20))
def test_pieces_give_the_ids_of_whole_texts(texts):
    ids, bounds = ENCODER.ids(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("rows", [[], [(3, "b c"), (None, "no id"), (-5, None), (9, ""), (3, "b c"), (3, "other"), (7, "word " * 40_000), (1 << 62, "é\n\nx")]])
def test_files_hold_every_document_in_order(spark, work_dir, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, start int, ids string").repartition(3)
    token_files.write_token_files(docs, f"{work_dir}/tokens", TOKENIZER, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{work_dir}/tokens").collect(), key=lambda r: r.start)
    expected = {(i, np.array([*PLAIN.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows}
    assert {(r.doc_id, bytes(r.ids)) for r in found} == expected and len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[: len(rows)].tolist()
    for part in spark.read.parquet(f"{work_dir}/tokens/parts").collect() if rows else []:
        file = token_files.TokenFile.open(f"{work_dir}/tokens", part.name, part.width)
        own = [r for r in found if part.start <= r.start < part.start + part.tokens]
        assert [file.document(i).astype("<u4").tobytes() for i in range(part.documents)] == [bytes(r.ids) for r in own]


def test_report_over_a_folder_of_tables(spark, work_dir):
    texts = {4: "One text. ", 2: None, 11: "é" * 9}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{work_dir}/documents.parquet")
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*PLAIN.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_report(spark, work_dir).collect())) == expected

"""The reports over whole tables, every column against a plain version, and the corpus pipeline."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickbars.llm import language, line_dedup, packing, quality, sharding, substring_dedup, token_files, toxicity

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghé", k=RNG.randint(2, 8))) for _ in range(400)]
SHARED = " ".join(RNG.choices(WORDS, k=60))


def made_up(i):
    """Text of document ``i``: lines of invented words, some with a common line, a long shared passage, symbols or repeats."""
    lines = [" ".join(RNG.choices(WORDS, k=RNG.randint(5, 30))) for _ in range(4)]
    if i % 5 == 0:
        lines.insert(2, "  All Rights reserved \t")
    if i % 7 == 0:
        lines.append(f"{i} {SHARED} {i}")
    if i % 11 == 0:
        lines += ["# one | two & three", lines[0], "same three words " * 30]
    return "\n".join(lines)


#: Made up, with odd rows: null, empty and blank texts, and one that is too long for a sequence.
TEXTS = {i: made_up(i) for i in range(120)} | {200: None, 201: "", 202: " \n\n\t", 203: "word " * 9000}
BYTES = {i: (text or "").encode() for i, text in TEXTS.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, ["en", "fr", None][i % 3], "web", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 3)) for i in range(100)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "How many apples does the farmer have after he sold 12 of his 40 apples to Ann?")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_line_report(spark, folder):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = {i: (text or "").split("\n") for i, text in TEXTS.items()}
    found = Counter(k for own in lines.values() for k in set(map(key, own)))
    for i, row in by_id(line_dedup.line_dedup_report(spark, folder)).items():
        kept = [line for line in lines[i] if not key(line) or found[key(line)] < 10]
        assert (row.n_lines, row.n_dropped) == (len(lines[i]), len(lines[i]) - len(kept))
        assert row.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_substring_report(spark, folder):
    windows = lambda data: (data[i : i + 200] for i in range(len(data) - 199))
    times = Counter(w for data in BYTES.values() for w in windows(data))
    for i, row in by_id(substring_dedup.substring_dedup_report(spark, folder)).items():
        gone = np.zeros(len(BYTES[i]), bool)
        for at, w in enumerate(windows(BYTES[i])):
            if times[w] > 1:
                gone[at : at + 200] = True
        kept = np.frombuffer(BYTES[i], np.uint8)[~gone].tobytes()
        spans = sum(value for value, _ in groupby(gone.tolist()))
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(gone), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_packing_report(spark, folder):
    plain = Tokenizer.from_str(token_files.tokenizer_file("word_bpe_49k.json"))
    pieces, places = {}, {}
    for r in packing.packed_sequences(spark, folder).collect():
        pieces[r.doc_id, r.piece] = (r.start, r.length, r.ids_crc32)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    expected = {}
    for i, text in TEXTS.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for number, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            expected[i, number] = (at, len(part), zlib.crc32(part.tobytes()))
    assert pieces == expected
    for own in places.values():
        starts = np.cumsum([0, *[length for _, length in sorted(own)]])
        assert [offset for offset, _ in sorted(own)] == starts[:-1].tolist() and starts[-1] <= 4096
    assert len(places) <= -(-sum(length for _, length, _ in expected.values()) // 4096) + 1


def test_shard_report(spark, folder):
    slots = {}
    for i, row in by_id(sharding.shard_plan(spark, folder)).items():
        assert (row.size, row.text_crc32, row.law) == (len(BYTES[i]) + 8, zlib.crc32(BYTES[i]), "key")
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_quality_report(spark, folder):
    for i, row in by_id(quality.quality_report(spark, folder)).items():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = text.split("\n")
        copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:n] for n, line in enumerate(lines))
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (copies, len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_scores_of_toxicity_and_language(spark, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    for i, row in by_id(toxicity.toxicity_report(spark, folder)).items():
        assert row.held_out == held_out[i] and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for i, row in by_id(language.language_report(spark, folder)).items():
        assert row.held_out == held_out[i] and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not re.search(r"\w", TEXTS[i] or "")) and row.lang_pred in ("en", "fr", "und")


def test_pipeline_packs_what_its_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.collect()}
    assert packed.columns[:6] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id"] and kept <= set(TEXTS)
    assert len(kept) > 0.7 * len(TEXTS)

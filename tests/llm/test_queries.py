"""The jobs with production settings, over small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from storelens.llm import language, queries, search
from storelens.llm.common import documents
from storelens.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _ids(spark, root, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = sorted((r.doc_id, r.text) for r in documents(spark, root).select("doc_id", "text").collect())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in rows}


def test_pieces_and_their_checksums(spark, root):
    ids, seen, ends = _ids(spark, root, "word_bpe_49k.json", 1), defaultdict(int), defaultdict(list)
    for r in queries.pack_sequences(spark, root).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in ends.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *(b for _, b in parts[:-1])] and parts[-1][1] <= 2048


def test_digests_of_token_files(spark, root):
    start, expected = 0, []
    for doc_id, ids in _ids(spark, root, "byte_bpe_50k.json", 2).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_id_files(spark, root).collect())) == expected


def test_targets_of_the_mix(spark, root):
    rows = queries.mix_sources(spark, root).collect()
    source = {r.doc_id: r.source for r in documents(spark, root).select("doc_id", "source").collect()}
    sizes = {source[r.doc_id]: r.source_size for r in rows}
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, left, targets = dict(zip(names, [3, 1, 2] * len(names))), 1.5 * sum(sizes.values()), {}
    while True:
        total = sum(w for n, w in weights.items() if n not in targets)
        full = [n for n in names if n not in targets and left * weights[n] / total > 2 * sizes[n]]
        if not full:
            break
        targets |= {n: 2 * sizes[n] for n in full}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {n: left * weights[n] / total for n in names if n not in targets}
    assert {source[r.doc_id]: r.target for r in rows} == pytest.approx(targets)


def test_languages_and_quality_have_a_row_for_each_document(spark, root):
    n = documents(spark, root).count()
    scores = queries.quality_scores(spark, root).collect()
    assert len(scores) == queries.document_languages(spark, root).count() == n
    assert all(r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)


def test_dictionaries_learn_from_whole_texts(spark):
    """Made-up words: the languages differ only late in their texts."""
    def text(word: str) -> str:
        return "same start " * 100 + " ".join(f"{word}{i % 50}" for i in range(2000))

    docs = spark.createDataFrame([(1, text("alpha"), "a"), (2, text("omega"), "o"), (2, text("omega"), "o"), (None, None, "o")],
                                 "doc_id long, text string, lang string")
    learnt = language.learn(docs)
    assert all(len(x) > 10_000 for x in learnt.values()) and b"alpha7 " in learnt["a"] and b"omega7 " in learnt["o"]
    small = language.learn(docs, dictionary_bytes=600)
    assert all(len(x) == 600 for x in small.values())


def test_words_of_repeated_query_rows_count_once(spark):
    docs = spark.createDataFrame([(0, "red blue"), (1, "red green"), (2, "black white")], "doc_id long, text string")
    again = docs.union(docs.filter("doc_id = 0"))
    once = spark.createDataFrame([(0, "red blue"), (1, "red green"), (2, "black white"), (3, "red blue")], docs.schema)
    found = {r.doc_id: r.score for r in search.search(again, again.doc_id == 0).collect()}
    assert found == pytest.approx({r.doc_id: r.score for r in search.search(once, once.doc_id == 0).collect() if r.doc_id != 3})


def test_pipeline_packs_what_the_stages_keep(spark, root):
    docs = documents(spark, root)
    kept = corpus_pipeline.identify_language(spark, docs, root)
    assert kept.columns == docs.columns and 0.9 * docs.count() < kept.count() <= docs.count()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids
    assert packed.count() > 0

"""The corpus operators on small tables with odd rows, against plain versions."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyedflow.llm import (bpe, idcoder, idfiles, language, mixing, nearest, ordered, phrases,
                           ppm, quality, repeats, simhash)
from keyedflow.llm.jobs import word_tokenizer
from keyedflow.session import work_folder
from tests.llm.brute import without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk int, key string"


def made_up_rows():
    """Invented texts: copies, shared passages, null, empty, and long ones."""
    rnd = random.Random(3)
    syllables = "tha ing er on re st ed an ou ti".split()
    word = lambda: "".join(rnd.choices(syllables, k=rnd.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(20)
    texts = [text(rnd.randint(1, 80)) for _ in range(30)]
    texts += [texts[0], texts[1], texts[1] + " end", text(9) + passage + text(5), passage,
              "été " + passage[3:70] + "é", None, "", "...", "a" * 300, text(3000), None]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", len(t or ""), 1, "k")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 3000])
def test_repeats_match_a_plain_scan(spark, rows, docs, nothing, chunk_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_CHUNK", chunk_bytes)
    found = repeats.remove_repeats(docs).collect()
    want = without_repeats([r[:2] for r in rows])
    assert {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.spans)) for r in found} == {
        i: w[:3] for i, w in want.items()}
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 50])
def test_passages_whose_hashes_are_nearly_equal_stay(spark, chunk_bytes, monkeypatch):
    """The hashes of these two made-up texts agree in their upper 40 bits, and
    the texts share their anchor."""
    monkeypatch.setattr(repeats, "BYTES_PER_CHUNK", chunk_bytes)
    texts = ["the river runs past the old mill and on to02868164",
             "the river runs past the old mill and on to03316074"]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept).decode() for r in found.collect()} == dict(enumerate(texts))


def test_equal_keys_with_other_bytes_are_not_known():
    text = np.frombuffer(b"one passage, another one", np.uint8)
    row = lambda chunk, start: {"chunk": chunk, "keys": np.array([7], np.uint64).tobytes(), "suffixes": pa.compress(
        repeats.suffixes(text, np.array([start]), np.array([3]), 6).tobytes(), "zstd", asbytes=True)}
    found = repeats.merge_batches(pa.Table.from_pylist([row(2, 21), row(0, 0), row(1, 4)]), 6)
    assert [len(k) for k in found.column("known").to_pylist()] == [0, 0, 8]


def test_suffixes_are_found_by_common_prefix():
    text = np.frombuffer(b"abcabd\0\0abc", np.uint8)
    level = np.sort(repeats.suffixes(text, np.array([0, 3, 8]), np.array([5, 4, 3]), 6))
    asked = repeats.suffixes(text, np.array([0, 0, 3, 3, 3, 1]), np.array([3, 6, 3, 4, 5, 2]), 6)
    assert repeats.begins_in(asked, level).tolist() == [True, False, True, True, False, False]


def test_near_duplicates_link_all_close_prints(spark, rows, docs, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        parts = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_covering_masks_miss_no_pair_within_the_radius():
    masks, rnd = simhash.covering_masks(3), random.Random(1)
    for _ in range(5000):
        apart = sum({1 << rnd.randrange(64) for _ in range(3)})
        assert any(not apart & m for m in masks)


def test_mix_reaches_targets_and_reruns_agree(spark, docs, nothing):
    first, again = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()
    mix = mixing.mix_sources(docs)
    assert mix.filter("taken > 3 * size OR taken <> copies * size").count() == 0
    total = mix.agg(F.sum("size"), F.sum("taken")).first()
    by_source = mix.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"),
                                          F.sum("size").alias("n")).collect()
    assert total[1] <= total[0] and all(r.s == r.n and r.t <= 3 * r.s for r in by_source)
    assert sum(r.t for r in by_source) == pytest.approx(total[0])
    assert mixing.mix_sources(nothing).count() == mixing.take_mix(nothing).count() == 0
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == mix.agg(F.sum("copies")).first()[0]


def test_language_of_unseen_texts(spark, docs, nothing):
    train = spark.createDataFrame(
        [("the cat and the dog went to the house with that man", "en"), ("thing with the other one", "en"),
         ("der hund und die katze gingen in das haus mit einem mann", "de"), ("ein ding mit der anderen", "de")],
        "text string, lang string")
    profiles = language.learn_profiles(train)
    asked = spark.createDataFrame([("the man with the other dog",), ("der mann und das ding",), (None,),
                                   ("12 ...",), ("",)], "text string")
    found = [tuple(r) for r in language.identify_language(asked, profiles)
             .select("lang_pred", "lang_score").collect()]
    assert [f[0] for f in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= f[1] <= 1 for f in found)
    unlearned = language.learn_profiles(nothing)
    assert {r.lang_pred for r in language.identify_language(docs, unlearned).collect()} == {"und"}


def test_model_probabilities_sum_to_one_and_scores_cover_all_rows(spark, docs, nothing):
    stream = ppm.token_stream(b"the theory of the thing is that the other thing there".split()) * 3
    keys, counts = np.unique(ppm.grams(stream), return_counts=True)
    pairs = np.zeros((256, 256), np.int64)
    for triple in set((keys & 0xFFFFFF).tolist()):
        pairs[triple >> 8 & 255, triple & 255] += 1
    for context in (b"o the", b"xyzth", b"xxxxx"):
        asked = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        every = np.union1d(keys, asked)
        known = np.zeros(len(every))
        known[np.searchsorted(every, keys)] = counts
        logs = ppm.log_probabilities(every, known, pairs)
        assert (10 ** logs[np.searchsorted(every, asked)]).sum() == pytest.approx(1)
    found = {r.doc_id: r for r in ppm.score_texts(docs, "doc_id % 3 > 0").collect()}
    assert len(found) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in found.values())
    assert found[36].n_tokens == 1 and found[36].n_known == 1
    assert ppm.score_texts(nothing, "true").count() == 0


def test_quality_of_unseen_texts(spark, nothing):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choices("the of and thing over river house tree".split(), k=40))
    bad = lambda: " ".join(rnd.choices("BUY!! NOW!! $$$ CLICK!! WIN!!".split(), k=40))
    rows = [(i, bad() if i % 5 == 0 else good()) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id long, quality int")
    model = quality.learn_quality(docs.filter("doc_id < 200"), labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 5 > 0) for i in range(200, 300))
    assert found[300] == found[301]
    assert quality.learn_quality(nothing, labels) is None


def test_quality_is_the_same_for_any_samples_and_partitions(spark):
    for seed in range(20):
        rnd = random.Random(seed)
        good = lambda: " ".join(rnd.choices("the of and thing over river house tree".split(), k=40)).encode()
        bad = lambda: " ".join(rnd.choices("BUY!! NOW!! $$$ CLICK!! WIN!!".split(), k=40)).encode()
        rows = np.array([quality.features(good() if i % 5 else bad()) for i in range(300)])
        marks = np.arange(300) % 5 > 0
        model = quality.fit_non_negative(rows[:150][marks[:150]], rows[:200], 0.8)
        assert ((model.score(rows[200:]) >= 0.5) == marks[200:]).all()
    docs = spark.createDataFrame([(i, " ".join(rnd.choices(["a b", "c!", "the", "$$"], k=30 + i % 7))) for i in range(200)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    found = []
    for parts in (1, 3, 7):
        dealt = docs.repartition(parts, F.hash("text"))
        scores = quality.score_quality(dealt, quality.learn_quality(dealt, labels)).collect()
        found.append({r["doc_id"]: r["score"] for r in scores})
    assert found[0] == found[1] == found[2]


def test_fingerprints_agree_on_equal_parts(spark, docs, rows, nothing):
    text = " ".join(str(i * i) for i in range(2000)).encode()
    whole, moved, other, empty = phrases.fingerprints([text, b"shifted by this" + text, text[::-1], b""])
    assert phrases.likeness(whole, moved) > 0.9 > 0.2 > phrases.likeness(whole, other)
    assert phrases.likeness(empty, empty) == 1
    assert (phrases.fingerprints([b"x", text])[1] == whole).all()

    pairs = lambda rows_: pa.RecordBatch.from_pydict({
        "doc_id": [r[0] for r in rows_], "text": [r[1] for r in rows_], "after": [r[2] for r in rows_]})
    found = {r.doc_id: (r.text, r.after) for r in ordered.map_with_next(
        docs, pairs, "doc_id long, text string, after string").collect()}
    texts = [r[1] or "" for r in rows]
    assert found == {i: (t, texts[i - 1]) for i, t in enumerate(texts)}
    assert ordered.map_with_next(nothing, pairs, "doc_id long, text string, after string").count() == 0


def test_fingerprints_of_long_unrelated_texts_differ():
    random_ = np.random.default_rng(8)
    a, b = phrases.fingerprints([random_.integers(0, 256, 8_000_000, np.uint8).tobytes() for _ in range(2)])
    assert phrases.likeness(a, b) < 0.02


def test_nearest_vectors_find_the_true_ones(spark):
    random_ = np.random.default_rng(2)
    data = random_.standard_normal((600, 16))
    data[100:160] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] + [1.0] * 15), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_vectors(vectors, "vec_id % 20 = 0", cell_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want = np.lexsort((np.arange(600), far))[:10].tolist()
        hits += len(set(want) & set(found[q]))
        if 100 <= q < 160:
            assert found[q] == want
    assert len(found) == 30 and hits >= 0.9 * 300
    assert nearest.nearest_vectors(vectors.limit(0), "true").count() == 0


def test_tokens_equal_the_library_and_joins_of_long_words_do_too(spark, docs, rows, nothing):
    library = Tokenizer.from_file(word_tokenizer())
    want = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    found = bpe.decode_ids(bpe.encode_texts(docs, word_tokenizer()), word_tokenizer()).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == want
    assert {r.doc_id: r.decoded for r in found} == {
        i: library.decode(w, skip_special_tokens=False) for i, w in want.items()}
    encoder = bpe.TextEncoder(bpe.read_tokenizer(word_tokenizer()), long_word=16)
    rnd = random.Random(4)
    parts = ["the", "'re", "é", "中文", "12", "!!", "<|endoftext|>", "\xa0", "😀", "ing", "q", "'"]
    for _ in range(300):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 80)))
        ids = np.frombuffer(encoder.encode_all([text.encode()])[0], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_texts(nothing, word_tokenizer()).count() == 0


def test_plain_texts_are_encoded_by_distinct_pieces():
    library = Tokenizer.from_file(word_tokenizer())
    encoder = bpe.TextEncoder(bpe.read_tokenizer(word_tokenizer()))
    rnd = random.Random(5)
    parts = ["The", "river's", "WE'LL", "Éric", "señor", "ß", "2024", "!?", " ", "\n", "\t", "'", "d", "-"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 60))) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode_all([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    encoder = bpe.TextEncoder(bpe.read_tokenizer(word_tokenizer()))
    encoder.encode_all([b"River, river. RIVER", b"(river)"])
    assert set(encoder.pieces) == {"river", ",", ".", "(", ")"} and not encoder.known


def test_id_blocks_keep_their_bytes():
    block = idcoder.encode_block(np.arange(3000) ** 2 % 977 % 300, 49408)
    assert (len(block), zlib.crc32(block)) == (1960, 384590885)


def test_id_blocks_and_files_give_back_every_id(spark, docs, rows):
    random_ = np.random.default_rng(6)
    for n in (0, 1, 300, 5000):
        for ids in (random_.integers(0, 49408, n), np.full(n, 7)):
            block = idcoder.encode_block(ids, 49408)
            assert (idcoder.decode_block(block) == ids).all()
    with pytest.raises(ValueError):
        idcoder.decode_block(block[:-40] + bytes(40))
    path = work_folder(spark, "ids")
    idfiles.write_id_files(docs, path, word_tokenizer(), end_id=1)
    library, at = Tokenizer.from_file(word_tokenizer()), 0
    found = idfiles.read_id_files(spark, path).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for row, (_, text, *_) in zip(found, rows):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)


def test_pipeline_stages_keep_the_columns_and_drop_what_they_should(spark, docs):
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = table.count()
        table = corpus_pipeline.materialize(stage(spark, table, ""), name)
        assert table.columns == docs.columns and 0 < table.count()
        if name == "language":
            assert before - table.count() == 4  # two null texts, an empty one, one of dots
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() == table.count()


def test_pipeline_scans_less_text_at_once_than_the_operator_alone(spark, monkeypatch):
    sizes, store = [], repeats.store_chunks
    monkeypatch.setattr(repeats, "store_chunks", lambda rows, **options: sizes.append(
        options["bytes_per_chunk"]) or store(rows, **options))
    passage = "a made-up passage that is a little longer than fifty bytes"
    docs = spark.createDataFrame([(1, passage, 0), (2, f"{passage}, twice", 0)], "doc_id long, text string, n_chars int")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage, 2: ", twice"}
    assert sizes[0] <= repeats.BYTES_PER_CHUNK // 2


def test_cuts_never_join_parts_of_two_characters(spark):
    # The second text is "é", a passage of the first and "Ĩ"; the cut takes half of each character.
    passage = "© a passage that both of these made-up texts hold, long enough to be cut Ġ"
    docs = spark.createDataFrame([(1, f"x{passage}y"), (2, f"é{passage[1:-1]}Ĩ")], "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: f"x{passage}y", 2: ""}


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    rnd = random.Random(9)
    text = lambda: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(60))
    one, two, three = text(), text(), text()
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three + " "), (None, two), (3, None), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, copy int")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    left = sorted(((r["doc_id"], (r["text"] or "").strip()) for r in found.collect()), key=str)
    assert left == sorted([(1, one), (2, two), (None, three), (3, "")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []


def test_repeats_are_cut_and_decoded_in_one_python_step(spark, capsys):
    passage = "a made-up passage é that is a little longer than fifty bytes"
    texts = [passage, f"é{passage}é", passage[:-1] + "è"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert [r.text for r in left.orderBy("doc_id").collect()] == [passage, "éé", "è"]
    left.explain()
    assert "EvalPython" not in capsys.readouterr().out

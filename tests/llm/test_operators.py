"""Each operator against a plain version of itself, over small rows made up for the tests.

The rows include null and empty texts, texts of one word, long texts, exact and near copies, repeated
rows, a null id, and extra columns whose names an operator uses itself.
"""

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers
from xxhash import xxh64_intdigest

import corpus_pipeline
from starfold.llm import jobs, minhash, packing, quality, segmentation, sharding, simhash, substrings, token_counts, token_files, vectors
from starfold.llm.tokens import TokenEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, n_chars long, print string, repeats int, shard int"


def made_up_texts():
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("th", "er", "on", "Ké", "ß") for b in ("an", "in", "y,", "es.", "o")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long_one = text(70), text(4000)
    texts = [None, "", "  \n ", "one", "One", "two words", long_one, long_one + " end", "again " * 300, "日本語 and\ttabs\n\n here  is",
             "<|endoftext|> a  b", "x" * 300]
    texts += [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [text(rng.randint(0, 60)) + " " + passage + " " + text(rng.randint(0, 60)) for _ in range(12)]
    return texts + texts[20:26]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if t is None else len(t), "p", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def with_odd_rows(docs, spark):
    return docs.union(docs.where("doc_id = 130")).union(spark.createDataFrame([(None, "no id", 5, None, None, None)], SCHEMA))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable(prints, linked)
    for cell in (4096, 3):
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs, rows_per_cell=cell).collect()}
        assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == {i for i in want if want[i] == i}


def test_every_near_fingerprint_meets_at_an_anchor():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in one], np.uint64)
    (r1, k1, h1), (r2, k2, _) = simhash.anchors(one), simhash.anchors(one ^ flips)
    homes, visits = set(zip(r1[h1], k1[h1])), set(zip(r2, k2))
    assert {r for r, _ in homes & visits} == set(range(300))


def test_shards_are_exact_and_whole(with_odd_rows, spark):
    got = sharding.shuffle_into_shards(with_odd_rows, 7, rows_per_cell=4).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == with_odd_rows.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    assert sharding.shuffle_into_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    drawn = [sharding.draw_without_replacement(rng, 300, 700, 200) for _ in range(4000)]
    assert abs(np.mean(drawn) - 60) < 0.5 and abs(np.var(drawn) - 200 * 0.3 * 0.7 * 800 / 999) < 2.5


def test_fingerprints_estimate_shared_shingles(docs, texts):
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [t.encode().split()] for i in range(max(1, len(w) - 4))}
    got = {r.doc_id: r for r in minhash.compare_with_next(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == order
    for i, n in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[n] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        a, b = shingles(text), shingles(edited)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i].near_edited - len(a & b) / len(a | b)) < 0.2 or len(a | b) < 40
    alone = minhash.compare_with_next(docs.where("doc_id = 130")).first()
    assert alone.near_next == 1 and minhash.compare_with_next(docs.where("false")).count() == 0


def test_repeated_passages_match_all_windows(docs, texts, with_odd_rows):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    for most in (2000, 2):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs, most_in_bucket=most).collect()}
        assert got == want
    cut = substrings.cut_repeats(with_odd_rows)
    assert cut.columns == with_odd_rows.columns and cut.count() == with_odd_rows.count()
    for r in cut.collect():
        if r.doc_id is not None:
            assert r.text == (want[r.doc_id][2] if want[r.doc_id][1] else texts[r.doc_id])
            assert r.n_chars == (None if r.text is None else len(r.text)) and r["print"] == "p"


def test_token_files_round_trip(docs, texts, spark, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/ids", path)
    stored = token_files.read_token_files(spark, f"{scratch}/ids")
    sums = {r.doc_id: r for r in token_files.with_checksums(stored).collect()}
    start = 0
    for r in sorted(stored.collect(), key=lambda r: r.doc_id):
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert sums[r.doc_id].ids_crc32 == zlib.crc32(array("I", ids).tobytes())
        start += len(ids)
    assert stored.where("doc_id = 130").count() == 1


def test_white_space_at_the_end_is_encoded_as_the_library_does(scratch):
    letters = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    joined = [("\u010a", "\u0120"), ("\u0120", "\u0120")]  # a line feed and a space, two spaces
    library = Tokenizer(models.BPE(letters | {a + b: 256 + i for i, (a, b) in enumerate(joined)}, joined))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.save(f"{scratch}/joins_white_space.json")
    texts = ["x ", "x  ", "x\n ", "x\n", "a x  ", "a x\n ", " ", "  ", "a  b"]
    want = [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert TokenEncoder(f"{scratch}/joins_white_space.json").encode(texts) == want


def test_packing_places_each_id_once(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack(packing.token_pieces(docs, path, 64), 64).collect()
    library = Tokenizer.from_file(path)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == list(range(0, len(ids), 64)) and sum(p.length for p in own) == len(ids)
        assert all(ids[p.start:p.start + p.length] == p.ids for p in own)
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64 and sum(used.values()) > 0.95 * 64 * len(used)


def test_packed_sequences_have_the_checksums_of_their_ids(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    stored = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    want = [(r.doc_id, r.start, r.length, zlib.crc32(array("I", r.ids).tobytes()), r.doc_tokens, r.sequence_id, r.offset) for r in stored]

    def sequences(rows):  # numbers only tell sequences apart
        found = defaultdict(set)
        for *piece, sequence, offset in rows:
            found[sequence].add((*piece, offset))
        return Counter(map(frozenset, found.values()))
    got = [tuple(r) for r in jobs.packed_sequences(spark, scratch).collect()]
    assert sequences(got) == sequences(want) and len(got) == len(want) == len(set(want))


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 100) for _ in range(200)), reverse=True)
    bins, want = [], []
    for n in sizes:
        at = next((i for i, b in enumerate(bins) if b + n <= 100), len(bins))
        bins += [0] * (at == len(bins))
        want.append((at, bins[at]))
        bins[at] += n
    placed = packing.Bins(100)
    assert [placed.place(n) for n in sizes] == want


def test_packing_of_long_texts_and_odd_rows(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {1: "very long words here. " * 200_000, 2: None, 3: "", 4: "  \n  x  ", 5: "same", 6: "same"}
    docs = spark.createDataFrame([*texts.items(), (None, "same"), (5, "same")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, path).withColumns({"group": F.lit("g"), "offset": F.lit("o"), "piece": F.lit(None).cast("int"), "a.b": F.lit(1)})
    placed = packing.pack(pieces)
    rows = placed.collect()
    assert placed.columns == [c for c in pieces.columns if c != "offset"] + ["sequence_id", "offset"] and {r.group for r in rows} == {"g"}
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for r in own for t in r.ids] == ids * (2 if i == 5 else 1)
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert len(used) == len([r for r in rows if r.length == 1024]) + 1 and max(used.values()) == 1024
    assert packing.pack(pieces.where("false")).count() == 0


def test_token_counts_and_cuts_match_the_library(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(docs, path, 20).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text))) and r.over_limit == (r.n_tokens > 20)
        assert len(library.encode(text[:r.chars_in_limit])) <= 20
        assert all(len(library.encode(text[:k])) > 20 for k in range(r.chars_in_limit + 1, min(len(text), r.chars_in_limit + 40) + 1))


def test_stored_counts_answer_any_limit(docs, texts, spark, scratch):
    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    token_counts.count_tokens(docs, path).write.parquet(f"{scratch}/counted")
    stored = spark.read.parquet(f"{scratch}/counted")
    for r in stored.where("n_bytes < 300").collect():
        text = texts[r.doc_id] or ""
        assert np.cumsum(r.steps).tolist() == [len(library.encode(text[:k])) for k in range(1, len(text) + 1)]
    for limit in (0, 7, 50):
        again = {tuple(r)[:1] + tuple(r)[2:5] for r in token_counts.count_tokens(docs, path, limit).collect()}
        assert {tuple(r) for r in token_counts.cut_to_limit(stored, limit).collect()} == again


def test_segmentations_match_enumeration(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    pieces = segmentation.lattice(path)
    library = SentencePieceProcessor(model_file=path)
    vocabulary = {library.id_to_piece(i): library.get_score(i) for i in range(259, library.get_piece_size())}

    def every(word):
        return [0.0] if not word else [vocabulary[word[:n]] + rest for n in range(1, len(word) + 1) if word[:n] in vocabulary for rest in every(word[n:])]

    for text in ("theater", "an internal", "at the inn", "on"):
        want = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:6]
        found = pieces.segment(text, 6)
        assert [s for s, _ in found] == pytest.approx(want) and len({i for _, i in found}) == len(found)
        assert all(pieces.decode(i) == text for _, i in found)
    got = segmentation.best_segmentations(docs, path, with_ids=True).collect()
    assert len(got) == len(texts) and all(r.decodes and len(r.ids) == 1 + len(r.others) for r in got)


def test_decoding_is_tried_on_the_ids(monkeypatch):
    pieces = segmentation.PieceLattice(tokenizer_path("piece_bpe_32k.model"))
    assert [segmentation._told(pieces, text, 2)[0]["decodes"] for text in ("at the inn", "", "at▁inn")] == [True, True, False]
    monkeypatch.setattr(pieces, "_text", [b"?"] * len(pieces._text))  # ids that stand for something else
    assert not segmentation._told(pieces, "at the inn", 2)[0]["decodes"]


def test_stored_segmentations_decode_to_the_texts(docs, texts, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    jobs.document_segmentations(spark, scratch).write.parquet(f"{scratch}/segmentations")
    stored = spark.read.parquet(f"{scratch}/segmentations")
    for r in stored.collect():
        told = [(r.n_pieces, r.ids_crc32), *((o.n_pieces, o.ids_crc32) for o in r.others)]
        assert told == [(len(ids), zlib.crc32(array("I", ids).tobytes())) for ids in r.ids]
    path = tokenizer_path("piece_bpe_32k.model")
    decoded = {r.doc_id: r.texts for r in segmentation.decode_segmentations(stored, path).collect()}
    assert decoded.keys() == texts.keys() and all(found and set(found) == {texts[i] or ""} for i, found in decoded.items())


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 32))
    near = base[:60] + rng.normal(size=(60, 32)) * 0.15
    crowd = base[0] + rng.normal(size=(80, 32)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, crowd, base[5:9], base[5:9] * 2]))]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [1.0, None]), (9005, [1.0, 2.0]), (None, [1.0] * 32)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = {(a, b) for a, b in zip(*np.nonzero(x @ x.T >= 0.95)) if a != b}
    for cell in (4096, 40):
        got = {r.vec_id: r for r in vectors.vector_groups(df, rows_per_cell=cell).collect()}
        assert sum(r.n_links for r in got.values()) >= 0.95 * len(want)
        assert all(r.n_links <= sum(a == i for a, _ in want) for i, r in got.items() if i is not None and i < 9000)
        assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd) and len(got) == len(rows + odd)
    everything = {r.vec_id: r for r in vectors.vector_groups(df, nearest=32, shared=1, apart=32, pivots=32).collect()}
    label = smallest_reachable(range(len(rows)), want)
    assert all((everything[i].component_id, everything[i].n_links) == (label[i], sum(a == i for a, _ in want)) for i in range(len(rows)))
    assert vectors.vector_groups(df.where("vec_id >= 9000 and vec_id <> 9005")).count() == 5


def test_links_inside_a_large_group_of_unequal_vectors_are_found(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2400, 48))
    x[:1200] = x[0] / np.linalg.norm(x[0]) + rng.normal(size=(1200, 48)) * 0.2 / 48 ** 0.5
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in vectors.vector_groups(rows).collect()}
    assert want.sum() > 1_000_000 and sum(got.values()) >= 0.999 * want.sum()
    assert all(got[i] <= n for i, n in enumerate(want))


def test_vectors_of_each_length_are_linked(spark):
    rows = [(i, [1.0, i / 100, 0.5]) for i in range(5)] + [(10, [2.0, 1.0]), (11, [4.0, 2.0]), (12, [2.0, 1.0]), (13, [-1.0, 2.0]), (14, [3.0])]
    got = vectors.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == (
        {i: (4, 0) for i in range(5)} | {10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13), 14: (0, 14)})


def test_shared_pivots_need_similar_ranks():
    x = np.array([[4, 7, 9], [1, 2, 3]])
    y = np.array([[7, 4, 8], [9, 7, 4], [4, 7, 9], [2, 1, 7]])
    for apart, count in ((2, [[2, 3, 3, 1], [0, 0, 0, 2]]), (1, [[2, 1, 3, 1], [0, 0, 0, 2]]), (0, [[0, 1, 3, 0], [0, 0, 0, 0]])):
        assert vectors.shared_pivots(x, y, 4, apart)[0].tolist() == count
    assert vectors.shared_pivots(x, y, 4, 1)[1].tolist() == [[True, False, True, False], [False] * 4]
    assert vectors.shared_pivots(x, y, 7, 1)[1].tolist() == [[False, True, False, True], [False] * 4]
    rng = np.random.default_rng(2)
    units, pivots = rng.normal(size=(50, 8)), vectors.directions(8, 40)
    assert (vectors.nearest_pivots(units, pivots, 5) == np.argsort(-units @ pivots.T, axis=1)[:, :5]).all()


def test_near_vectors_share_pivots_in_any_number_of_dimensions():
    for width in (1, 2, 3, 8, 768):
        n = vectors.most_pivots(width, 2001, 10, 2, 0.95)
        assert 10 <= n <= 2001 and (width < 768 or n == 2001)


def test_quality_scores_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = quality.score_quality(docs, labels, ~held).join(labels, "doc_id").where(held).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.97


def test_quality_without_texts_or_labels(spark, docs, with_odd_rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(with_odd_rows, none).collect()} == {0.5}
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 160)] + [(160, None), (None, 1)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(with_odd_rows, labels).collect()]
    assert len(scores) == with_odd_rows.count() and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs.where("false"), labels).count() == 0


def test_odd_rows_keep_their_place(with_odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n = with_odd_rows.count()
    for job in (simhash.simhash_groups, minhash.compare_with_next, minhash.fingerprints, substrings.remove_repeats,
                lambda d: token_counts.count_tokens(d, path), lambda d: segmentation.best_segmentations(d, path)):
        assert job(with_odd_rows).count() == n and job(with_odd_rows.where("false")).count() == 0


@pytest.mark.parametrize("change", ["user-defined", "no bytes"])
def test_models_that_join_words_are_refused(scratch, change):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = ModelProto.FromString(file.read())
    kinds = ModelProto.SentencePiece
    if change == "user-defined":
        model.pieces.add(piece="<|end|>", score=0.0, type=kinds.USER_DEFINED)
    else:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            if piece.type == kinds.BYTE:
                piece.type = kinds.UNUSED
    with open(f"{scratch}/changed.model", "wb") as file:
        file.write(model.SerializeToString())
    for use in (token_counts.PrefixCounter, segmentation.PieceLattice):
        with pytest.raises(ValueError, match=change.split()[-1]):
            use(f"{scratch}/changed.model")

"""Packing, token counts, mixing, sharding and the text models; texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstats.llm import language, mixing, packing, quality, samples, sharding, tokens
from gridstats.llm.tables import read
from tests.helpers import data_dir

SCHEMA = "size int, doc_id bigint, text string, source string, shard string"
TEXTS = [None, "", " ", "don't stop", "a  b\n\nc ", "été ２ 12 !?", "word " * 3000, "x" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return tokens.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(1, i, t, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(2)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, ranks):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_documents(documents(spark), ranks).collect()
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
    assert packing.packed_documents(documents(spark).limit(0), ranks).count() == 0


def test_special_tokens_and_very_long_white_space(ranks):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.Encoder(ranks)
    ends = ["", "a", "\n", "\x1c", " <|endoftext|> b", "'s"]
    for before in ends:
        for after in ends:
            text = before + " " * (tokens.LONG + 5) + "\t " + after + "\n" * tokens.LONG
            assert encoder.encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert encoder.encode("a<|endoftext|>") == [64, 50256] and 50256 not in encoder.encode("a<|endoftext|>", special=False)
    assert sum(len(encoder._texts.decode([i])) for i in encoder.encode(" " * 2_000_000 + "end")) == 2_000_003
    assert tokens.TokenTree(" " * 2_000_000 + "end", encoder).count == len(encoder.encode(" " * 2_000_000 + "end"))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(0).integers(1, 1500, 3000)
    for capacities in ((2048, 2048, 2048**2), (2048, 3, 2048**2), (2048, 5, 2_500_000)):
        bins = packing.best_fit(lengths, capacities, rule=rule)
        used = [np.bincount(bins, lengths), np.bincount(bins), np.bincount(bins, lengths.astype(float) ** 2)]
        assert all(u.max() <= c for u, c in zip(used, capacities))
        assert len(used[0]) <= 1.25 * max(u.sum() / c for u, c in zip(used, capacities)) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_kind_of_room_takes_part_in_the_choice(rule):
    # The last piece meets 80 tokens in one piece, with less attention left, or 90 in two, with fewer tokens left.
    lengths, capacities = np.array([80, 45, 45, 10]), (100, 10, 10_000)
    by_tokens, by_attention = (packing.best_fit(lengths, capacities, w, rule)[-1] for w in ((1, 0, 0), (0, 0, 1)))
    assert (by_tokens, by_attention) == ((1, 0) if rule == "norm" else (0, 1))


def test_copies_never_share_a_sequence():
    same = np.repeat(np.arange(300), np.arange(300) % 7 + 1)
    lengths = np.random.default_rng(2).integers(1, 700, 300)[same]
    bins = packing.best_fit(lengths, (2048, 2048, 2048**2), same=same)
    assert len(set(zip(bins, same))) == len(same) and np.bincount(bins, lengths).max() <= 2048
    assert bins.max() + 1 <= lengths.sum() / 2048 * 1.05
    assert packing.best_fit(np.full(5, 3), (2048, 2048, 2048**2), same=np.zeros(5, int)).tolist() == [0, 1, 2, 3, 4]


def test_packing_keeps_the_order_of_a_mix(spark, tmp_path):
    # Two sources take turns; the second has only nine texts, which come again and again.
    mix = spark.range(0, 4000, 1, 2).selectExpr("if(id % 2 = 0, id, id % 18) as doc_id", "0 as piece", "100 + doc_id % 9 as length", "id as place")
    mix.write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    rows = packing.pack_pieces(pieces, block_rows=500, in_order=True, apart=("doc_id", "piece")).toPandas()
    assert len(rows) == 4000 and not rows.duplicated(["sequence_id", "doc_id"]).any()
    blocks = rows.groupby(rows["sequence_id"] // 500)["place"]
    assert (blocks.max() - blocks.min() == blocks.size() - 1).all()


def test_edited_counts_equal_counting_anew(spark, ranks):
    encoder, rng = tokens.Encoder(ranks), random.Random(1)
    parts = ["a", " ", "  ", "'s", "'", "\n", "12", "!", "é ", "word more", " x"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        tree = tokens.TokenTree(text, encoder, leaf=3)
        for _ in range(6):
            at, length, new = rng.randrange(len(text) + 2), rng.randrange(8), "".join(rng.choice(parts) for _ in range(rng.randrange(4)))
            text = text[:at] + new + text[at + length :]
            tree.edit(at, length, new)
            assert tree.text == text and tree.count == len(encoder.encode(text, special=False))
    edits = F.expr("array(named_struct('start', 2, 'length', 1, 'new', ' new '), null, named_struct('start', 0, 'length', 0, 'new', null))")
    rows = {r.doc_id: r for r in tokens.edited_token_counts(documents(spark).withColumn("edits", edits), ranks).collect()}
    for i, text in enumerate(TEXTS):
        after = (text or "")[:2] + " new " + (text or "")[3:]
        assert (rows[i].tokens_before, rows[i].tokens_after) == tuple(len(encoder.encode(t, special=False)) for t in (text or "", after))
    assert rows[6].chars_encoded < 1000 < rows[6].chars_after


def test_sources_keep_less_than_a_block_from_their_weight(spark):
    sizes = {"a": 700, "b": 40, None: 111}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(s, k, 0) for k, (s, i) in enumerate(rows)], "source string, doc_id bigint, slot int")
    weights = {"a": 0.5, "b": 0.2, None: 0.3}
    mixed = mixing.mix_sources(df, ["doc_id"], weights=weights, block_rows=4, period=1000).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(len(mixed))) and {r.doc_id for r in mixed} == set(range(len(rows)))
    for source, weight in weights.items():
        shown = np.cumsum([r.source == source for r in mixed])[3::4] / 4
        assert np.abs(shown - weight * np.arange(1, len(shown) + 1)).max() < 1
        times = np.unique([r.doc_id for r in mixed if r.source == source], return_counts=True)[1]
        assert times.max() - times.min() <= 1
    assert mixing.in_mixed_order(df, ["doc_id"]).columns == df.columns
    assert mixing.in_mixed_order(df.limit(0), ["doc_id"]).count() == 0


def test_weights_that_fit_no_period_are_met_over_the_whole_output(spark):
    df = spark.range(3010).selectExpr("id as doc_id", "if(id < 3000, 'large', 'small') as source")
    weights = {"large": 0.987, "small": 0.013}
    mixed = mixing.mix_sources(df, ["doc_id"], weights=weights, block_rows=1, period=50).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(len(mixed))) and len({r.doc_id for r in mixed}) == 3010
    for source, weight in weights.items():
        shown = np.cumsum([r.source == source for r in mixed])
        assert np.abs(shown - weight * np.arange(1, len(shown) + 1)).max() < 1


def test_long_schedules_are_written_in_pieces(spark, monkeypatch):
    df = spark.range(900).selectExpr("id as doc_id", "concat('s', id % 7 % 3) as source")
    whole = sorted(mixing.mix_sources(df, ["doc_id"], block_rows=1, period=20).collect())
    monkeypatch.setattr(mixing, "HELD", 200)
    monkeypatch.setattr(mixing, "SMALL", 0)
    assert sorted(mixing.mix_sources(df, ["doc_id"], block_rows=1, period=20).collect()) == whole


def test_shards_are_exact_and_uniform(spark):
    rows = sharding.document_shards(documents(spark, [f"t{i % 90}" for i in range(1003)]), shards=24).collect()
    sizes = np.bincount([r.shard for r in rows])
    assert len(rows) == 1003 and len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    for shard in range(24):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    one = next(r for r in rows if r.doc_id == 5)
    assert (one.size, one.text_crc32, one.law, one.grown_shard) == (10, zlib.crc32(b"t5"), "rows", None)
    assert {r.size for r in sharding.document_shards(documents(spark)).where("doc_id < 2").collect()} == {8}
    assert sharding.document_shards(documents(spark).limit(0)).count() == 0
    # Each partition's share of a shard is random around its part of the rows.
    drawn = np.array([sharding.shard_counts([600, 300, 0, 99], 3, seed) for seed in range(400)])
    assert (drawn.sum(axis=1) == 333).all() and (drawn.sum(axis=2) == [600, 300, 0, 99]).all()
    assert np.abs(drawn.mean(axis=0)[:, 0] - np.array([600, 300, 0, 99]) / 3).max() < 1.5


def test_languages_of_held_out_documents(spark):
    table = read(spark, data_dir("sf0.01"), "documents")
    found = language.document_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.97 and np.mean([r.accepted for r in found]) >= 0.99
    odd = {r.doc_id: r for r in language.predict_languages(documents(spark, [None, "", "12 !", "Ελλάδα είναι μια χώρα " * 20, "Aé"]), language.learn_languages(table)).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3
    assert [odd[i].lang_accepted for i in range(5)] == [False, False, False, False, True]
    assert language.document_languages(table.limit(0)).count() == 0


def test_languages_never_learned_are_rejected(spark):
    table = read(spark, data_dir("sf0.1"), "documents")
    model = language.learn_languages(table)
    foreign = [
        "Lapset menivät aamulla kouluun ja palasivat kotiin vasta illalla, kun aurinko oli jo laskenut metsän taakse.",
        "Dzieci poszły rano do szkoły i wróciły do domu dopiero wieczorem, kiedy słońce zaszło już za lasem.",
        "Çocuklar sabah okula gittiler ve ancak akşam güneş ormanın arkasında battıktan sonra eve döndüler.",
    ]
    known = [
        "The children went to school in the morning and only came home when the sun had already set behind the forest.",
        "Die Kinder gingen morgens zur Schule und kamen erst nach Hause, als die Sonne schon untergegangen war.",
    ]
    found = language.predict_languages(documents(spark, foreign + known), model).collect()
    assert {r.doc_id: r.lang_accepted for r in found} == {0: False, 1: False, 2: False, 3: True, 4: True}
    clean = language.predict_languages(table.where(samples.held_out()), model).agg(F.avg(F.col("lang_accepted").cast("int"))).first()[0]
    assert clean >= 0.99


def test_labels_found_only_in_long_texts_are_learned(spark):
    rows = [(i, "short words " * 3, "a") for i in range(40)] + [(i, "långa ord " * 3000, "b") for i in range(40, 80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert set(language.learn_languages(docs).languages) == {"a", "b"}
    labels = docs.selectExpr("doc_id", "if(lang = 'a', 1, 0) as quality")
    assert quality.learn_quality(docs, labels).weights.any()
    # Texts are drawn until the bytes are used up, a few in any case.
    drawn = samples.labelled_sample(docs, "lang", per_label=40, max_bytes=400)["lang"].value_counts()
    assert drawn["a"] == 400 // 36 and drawn["b"] == samples.FEW


def test_quality_of_held_out_documents(spark):
    table, labels = read(spark, data_dir("sf0.1"), "documents"), read(spark, data_dir("sf0.1"), "labels")
    found = quality.document_quality(table, labels).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.97
    assert np.mean([r.predicted == r.quality for r in found]) >= 0.95
    scores = [r.score for r in quality.document_quality(documents(spark), labels.limit(0)).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)


def test_long_texts_score_as_a_whole():
    import pyarrow as pa

    from gridstats.llm.textbytes import text_bytes

    model = quality.fit_quality(["plain words in a row " * 20, "!!## $$ %% " * 40] * 30, np.array([1.0, 0.0] * 30, np.float32), 0.5, epochs=4)
    long = "plain words in a row " * 80_000
    both = model.score(*text_bytes(pa.array([long, "!! ", long[:900]], pa.string())))
    alone = model.score(*text_bytes(pa.array([long], pa.string())))
    assert both[0] == pytest.approx(alone[0], abs=1e-5)
